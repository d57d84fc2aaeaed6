"""Idempotent job that geocodes batches of monthly files and writes their address files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, when

from skyledger.operators import addresses, csv_records
from skyledger.operators.addresses import ADDRESS_COLUMNS, STATION_POINT
from skyledger.plans.geocoding.station_addresses import COORDINATES_SCHEMA
from skyledger.plans.ingest import monthly_load
from skyledger.preset import CODE
from skyledger.sources.exports import read_csv, write_csv
from skyledger.workspace import materialize


def geocode_batches(lines: DataFrame, replies: DataFrame, output: str) -> DataFrame:
    """Write `error_log`, `coordinates` and `addresses` under `output`, partitioned by batch.

    Returns every point of an accepted batch as `addressed` or `unanswered`. Any other batch gets
    one `rejected` row and exports nothing. A rerun overwrites all three outputs for its batches.
    """
    files = csv_records.check_files(lines)
    batch_ids = monthly_load.collect_batch_ids(files)
    log = monthly_load.write_error_log(
        lines, files, monthly_load.error_log_path(output)
    )

    points = monthly_load.get_accepted_records(lines, files).select(
        "batch_id", *STATION_POINT
    )
    write_csv(points.distinct(), f"{output}/coordinates", "overwrite", batch_ids)
    schema = f"{COORDINATES_SCHEMA}, batch_id bigint"
    exported = read_csv(lines.sparkSession, f"{output}/coordinates", schema)

    geocoded = addresses.to_addresses(
        addresses.latest_reply_parts(replies), keep=STATION_POINT
    )
    outcome = when(isnull(CODE), "rejected").when(isnull("locality"), "unanswered")
    results = materialize(
        files.select("batch_id")
        .distinct()
        .join(
            log.groupBy("batch_id").agg(count("*").alias("logged_faults")),
            "batch_id",
            "left",
        )
        .fillna({"logged_faults": 0})
        .join(exported.join(geocoded, list(STATION_POINT), "left"), "batch_id", "left")
        .withColumn("outcome", outcome.otherwise("addressed"))
        .select(
            "batch_id", "outcome", "logged_faults", *STATION_POINT, *ADDRESS_COLUMNS
        )
    )
    matched = results.filter("outcome = 'addressed'").select(
        "batch_id", CODE, *ADDRESS_COLUMNS
    )
    write_csv(matched, f"{output}/addresses", "overwrite", batch_ids)
    return results
