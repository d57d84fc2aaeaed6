"""Read archived CSV lines directly or restore the original files from them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    regexp_replace,
    sha1,
    substr,
    substring,
    when,
)

from skyledger.functions.exact import floor_div
from skyledger.operators.csv_records import parse_lines
from skyledger.sources.csv_files import BYTE_ORDER_MARK, NAME_FILE, CHUNK_FOLDER_SUFFIX
from skyledger.sources.storage import Storage
from skyledger.sources.tables import read_csv_lines
from skyledger.workspace import materialize, new_folder


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines and strip byte order marks, matching a text scan of the original files."""
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = (col("line_no") == 1) & (
        substring("raw_line", 1, bom_length) == BYTE_ORDER_MARK
    )
    line = when(has_bom, substr("raw_line", lit(bom_length + 1))).otherwise(
        col("raw_line")
    )
    return read_csv_lines(spark, data_dir).withColumn("raw_line", line)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same parsed lines as `read_inbox` without restoring the files first."""
    return materialize(parse_lines(read_archived_lines(spark, data_dir)))


def restore_inbox(spark: SparkSession, data_dir: str) -> str:
    """Unpack the full archive into a temporary inbox and return its path."""
    inbox = new_folder(spark, "inbox")
    unpack_archive(read_csv_lines(spark, data_dir), inbox)
    return inbox


def unpack_archive(
    lines_df: DataFrame, inbox: str, lines_per_piece: int = 1_000_000
) -> None:
    """Restore each archived file byte for byte as a directory of chunks in `<inbox>/<batch_id>/`.

    Spark's text writer adds a trailing newline to every file, so tasks write chunks with PyArrow
    instead. PyArrow reads credentials from the executor environment, not the Hadoop configuration.
    Each chunk is renamed to its final path only once complete, so task retries are safe. A later
    stage writes each file's `name` marker, which commits all of its chunks at once.
    """
    inbox_dir = Storage(lines_df.sparkSession).make_folder(inbox)
    uri = quote(inbox_dir, safe=":/@").replace("s3a://", "s3://", 1)

    def write_file(path: str, content: Iterable[bytes]) -> None:
        fs, root = FileSystem.from_uri(uri)
        parent_dir = f"{root}/{path.rpartition('/')[0]}"
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path) as stream:
            stream.writelines(content)
        fs.move(temp_path, f"{root}/{path}")

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                (chunk,) = (
                    batch.select(["path", "file_name"]).slice(start, 1).to_pylist()
                )
                yield chunk, b"\n".join(batch["raw_line"][start:end].to_pylist())

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, segments in groupby(
            iter_segments(batches), key=lambda segment: segment[0]
        ):
            indexed_segments = enumerate(
                segments, start=not chunk["path"].endswith("/line1")
            )
            write_file(
                chunk["path"],
                (
                    b"\n" + data if index else data
                    for index, (_, data) in indexed_segments
                ),
            )
            yield pa.RecordBatch.from_pylist([chunk])

    def write_name_markers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for marker in batch.to_pylist():
                write_file(
                    marker["path"],
                    [quote(marker["file_name"], safe="").encode(), b"\n"],
                )
            yield batch

    chunk_index = floor_div(greatest(col("line_no") - 1, lit(0)), lines_per_piece)
    first_line = chunk_index * lines_per_piece + 1
    path = format_string(
        f"%d/%s{CHUNK_FOLDER_SUFFIX}/line%d", "batch_id", sha1("file_name"), first_line
    )
    markers_df = (
        lines_df.select(path.alias("path"), "file_name", "line_no", "raw_line")
        .repartition("path")
        .sortWithinPartitions("path", "line_no")
        .mapInArrow(write_chunks, "path string, file_name string")
        .withColumn("path", regexp_replace("path", "[^/]+$", NAME_FILE))
        .distinct()
        .mapInArrow(write_name_markers, "path string, file_name string")
    )
    markers_df.write.format("noop").save(mode="append")
