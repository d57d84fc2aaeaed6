"""Write pages to WARC archives with payload deduplication, and read the archives back.

Tasks stream the files through PyArrow, which takes its credentials from the executors' environment
rather than the Hadoop configuration.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    left,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import iter_slices
from skyledger.llm.warc_format import decode_record, encode_record, iter_gzip_members
from skyledger.operators.joins import join_lookup
from skyledger.sources.storage import Storage

NO_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1)

_RECORD_FIELDS = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "url": pa.string(),
    "timestamp": pa.string(),
    "page_id": pa.int64(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_BATCH_BYTES = 1 << 23


def write_warc(
    pages: DataFrame,
    output_dir: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new or empty directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. `time_column` holds the capture times as
    timezone-naive UTC. Each task writes one archive to a temporary file and renames it on
    completion, so retries are safe.

    Null html is treated as empty, a null or empty URL becomes `about:blank`, and a missing time
    defaults to the Unix epoch. Spaces and control characters in URLs are percent-encoded. Null ids
    sort last. Rows with the same id, URL, time and html produce identical records. Other columns
    are ignored, and empty input produces no archive.
    """
    storage = Storage(pages.sparkSession)
    if storage.names_in(output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    uri = quote(storage.make_folder(output_dir), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _file_system(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        archive_path = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for batch in chain([first_batch], batches):
                for row_slice in iter_slices(batch["payload"]):
                    stream.write(
                        b"".join(map(encode_record, batch[row_slice].to_pylist()))
                    )
        fs.move(temp_path, archive_path)
        yield pa.record_batch({"archive": [archive_path]})

    archives = _prepare_records(pages, time_column, min_revisit_bytes).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").save(mode="append")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records, one per gzip member, from the `.warc.gz` files at `path`.

    Each row has the record's location (`archive`, `offset`, `length`), its header fields, the size
    and SHA-256 of the full payload and, if `payloads` is set, the `payload` (null for revisits).
    The read fails on a truncated archive or a payload digest mismatch.
    """
    schema = pa.schema(_RECORD_FIELDS | ({"payload": pa.binary()} if payloads else {}))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_uri in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, archive_path = _file_system(archive_uri)
            with fs.open_input_stream(archive_path, compression=None) as stream:
                for offset, length, member in iter_gzip_members(stream):
                    if record := decode_record(member):
                        rows.append(
                            dict(
                                record,
                                archive=archive_uri,
                                offset=offset,
                                length=length,
                            )
                        )
                        buffered_bytes += len(member)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    uris = files.select(col("_metadata.file_path").alias("path"))
    return uris.mapInArrow(read_partition, from_arrow_schema(schema))


def _prepare_records(
    pages: DataFrame, time_column: str | None, min_revisit_bytes: int
) -> DataFrame:
    """Build the input rows for `encode_record`. Only digests are shuffled to find the originals."""
    timestamp = col(time_column) if time_column else lit(None)
    default_time = lit(UNKNOWN_TIME.isoformat())
    timestamp = coalesce(
        timestamp.cast("timestamp_ntz"), default_time.cast("timestamp_ntz")
    ).cast("string")
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif("url", lit("")), lit(NO_URL)).alias("url"),
        concat(translate(left(timestamp, lit(19)), " ", "T"), lit("Z")).alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    pages = pages.withColumns(
        {
            "url": make_valid_utf8("url"),
            "payload_bytes": F.length("payload"),
            "digest": unhex(sha2("payload", 256)),
        }
    )
    record_key = to_json(struct("page_id", "url", "date", "digest"))
    pages = pages.withColumn("record_id", unhex(md5(record_key)))

    first_record = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "record_id")
    )
    originals = (
        pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record.alias("original"), count("*").alias("key_rows"))
        .where("key_rows > 1")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    return join_lookup(pages, originals, "digest", "record_id", "left").withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
