"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.catalog import with_shared_ctes
from skyledger.preset import FEED_SCHEMA, SOURCE_COLUMNS
from skyledger.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 3, 25)
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
HEADER = (
    "ForecastSiteCode,ObservationTime,ObservationDate,WindDirection,WindSpeed,WindGust,Visibility,"
    "ScreenTemperature,Pressure,SignificantWeatherCode,SiteName,Latitude,Longitude,Region,Country"
)

_report_ids = count(10_000_000)


def make_report(
    site_code: int = 2000, hour: int = 0, delay_minutes: float = 5, **values
) -> dict:
    """Build a valid report with a unique ID, `hour` hours after `START`. `values` override columns."""
    observed_at = START + timedelta(hours=hour)
    return {
        "report_id": next(_report_ids),
        "forecast_site_code": site_code,
        "observation_time": observed_at.hour,
        "observation_date": f"{observed_at.date()}T00:00:00",
        "wind_direction": 4,
        "wind_speed": 10.0,
        "wind_gust": None,
        "visibility": 20000.0,
        "screen_temperature": 8.0,
        "pressure": 1010.0,
        "significant_weather_code": 7.0,
        "site_name": f"TEST SITE ({site_code})",
        "latitude": 10.0,
        "longitude": 10.0,
        "region": "Westrow",
        "country": "WESTROW",
        "received_at": observed_at + timedelta(minutes=delay_minutes),
    } | values


def make_feed(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return make_df(spark, FEED_SCHEMA, [tuple(row.values()) for row in reports])


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so reading it starts no Python workers."""
    table = make_arrow_table(schema, rows)
    spark_schema = StructType.fromDDL(schema)
    if not table.num_rows:
        return spark.createDataFrame([], spark_schema).limit(0)
    return spark.createDataFrame(table, spark_schema)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_series(
    column: str, values: Iterable | dict, site_code: int = 2000, **overrides
) -> list[dict]:
    """Build one report per value of `column`. Hours are the dict keys, or otherwise count from 0."""
    by_hour = values.items() if isinstance(values, dict) else enumerate(values)
    return [
        make_report(site_code, hour, **{column: value}, **overrides)
        for hour, value in by_hour
    ]


def make_temperature_series(
    values: Iterable | dict, site_code: int = 2000, **overrides
) -> list[dict]:
    return make_series("screen_temperature", values, site_code, **overrides)


def timestamp_at(hour: float) -> datetime:
    return START + timedelta(hours=hour)


def date_at(day_offset: int) -> date:
    return timestamp_at(24 * day_offset).date()


def make_csv_record(site_code: int = 2000, hour: int = 0, **values) -> str:
    """Build a valid CSV line. `values` override fields and are written without escaping."""
    row = make_report(site_code, hour, **values)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in SOURCE_COLUMNS
    )


def write_file(path: Path, *lines: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"\n".join(map(as_bytes, lines)))
    return str(path)


def as_bytes(line: str | bytes) -> bytes:
    return line.encode() if isinstance(line, str) else line


def read_csv_text(directory: Path) -> list[str]:
    """Return the shared header followed by the sorted data lines of a directory's CSV files."""
    parts = [path.read_text("utf-8").splitlines() for path in directory.glob("*.csv")]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *sorted(line for lines in parts for line in lines[1:])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def duckdb_on(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_duckdb(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Query DuckDB to prepare input for a brute-force check independently of Spark."""
    return duckdb_on(data_dir).sql(with_shared_ctes(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        equal = (
            equal
            & pc.equal(pc.is_null(actual_col), pc.is_null(expected_col)).to_numpy()
        )
        mismatches = np.flatnonzero(~equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} for {expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
