"""Read delivered CSV files as parsed lines with `batch_id`, `file_name` and `line_no`.

Files are read in splits as binary lines, so large files are processed in parallel and malformed
files can still be audited. An *inbox* has one directory per batch: `<inbox>/<batch_id>/<file>`.

A file written by multiple tasks is a directory of *chunks*, split just before a newline and named
after their first line number. It is considered delivered once the directory has a `name` marker
containing the percent-encoded file name:

    <anything>.pieces/line1
    <anything>.pieces/line1001
    <anything>.pieces/name

Spark skips files whose names start with `_` or `.`. This module reports each such file as a single
blank line with `decodable` set to null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from skyledger.errors import FileRejectedError
from skyledger.operators.csv_records import FILE_KEY, parse_lines
from skyledger.sources.storage import Storage
from skyledger.workspace import materialize

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
CHUNK_FOLDER_SUFFIX = ".pieces"
NAME_FILE = "name"

_CHUNK_PATH_PATTERN = rf"(?<={re.escape(CHUNK_FOLDER_SUFFIX)})/[^/]+$"
_HIDDEN_NAME = re.compile(r"(^|/)(_[^/]*|\.(?!\.?$)[^/]+)$")
_HADOOP_MARKER = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")

LineParser = Callable[[DataFrame], DataFrame]


class _FileIdentifiers(NamedTuple):
    """Column expressions for the batch ID and file name of a `file_path`."""

    batch_id: Column
    file_name: Column


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    batch_id: int = 1,
    parse: LineParser = parse_lines,
) -> DataFrame:
    """Read files as one batch, using their paths as file names. A missing path raises an error."""
    if not paths:
        raise ValueError("A batch needs at least one file.")
    if hidden_paths := [path for path in paths if _HIDDEN_NAME.search(path)]:
        raise FileRejectedError(
            f"Spark would silently skip {hidden_paths}; rename them."
        )
    identifiers = _FileIdentifiers(lit(batch_id).cast("long"), col("file_path"))
    return _read_paths(spark, paths, identifiers, parse)


def read_inbox(
    spark: SparkSession,
    inbox: str,
    batch_ids: Sequence[int] | None = None,
    parse: LineParser = parse_lines,
) -> DataFrame:
    """Read the given batches from an inbox, or all batches by default."""
    paths = (
        [inbox]
        if batch_ids is None
        else [f"{inbox}/{batch_id}" for batch_id in batch_ids]
    )
    return _read_paths(spark, paths, _inbox_file_identifiers(), parse)


def read_arrivals(streamed_lines_df: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Read newly delivered files from a watched inbox, given all of its new lines and URIs.

    Unchunked files come from the stream. Chunks can span multiple micro-batches, so they are read
    together when their `name` marker arrives.
    """
    spark = streamed_lines_df.sparkSession
    identifiers = _inbox_file_identifiers()
    chunks_df = _scan(spark, map(unquote, _find_delivered_chunk_folders(uris)))
    batch_dirs = {
        unquote(re.sub(_CHUNK_PATH_PATTERN, "", uri).rpartition("/")[0]) for uri in uris
    }
    manifest_df = _build_file_manifest(chunks_df, uris, batch_dirs, identifiers)
    return _parse_and_number(
        streamed_lines_df.union(_with_split_metadata(chunks_df)),
        manifest_df,
        identifiers,
        parse_lines,
    )


def filter_unchunked_lines(scan_df: DataFrame) -> DataFrame:
    """Select streamed lines of unchunked files for `read_arrivals`, without opening any chunks."""
    return _with_split_metadata(
        scan_df.filter(~col("_metadata.file_path").rlike(_CHUNK_PATH_PATTERN))
    )


def list_batch_ids(spark: SparkSession, inbox: str) -> list[int]:
    return sorted(int(name) for name in Storage(spark).names_in(inbox))


def _with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a text scan."""
    return scan_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw_line"),
    )


def _scan(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.read.options(**TEXT_OPTIONS).text(list(paths))


def _uri_to_file_path(uri: str) -> str:
    """Convert a URI from a file listing to the format of a scan's `file_path`."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def _find_delivered_chunk_folders(uris: Iterable[str]) -> list[str]:
    """Return the chunk directories whose `name` marker is in `uris`."""
    marker = f"/{NAME_FILE}"
    return [
        uri.removesuffix(marker)
        for uri in uris
        if uri.endswith(CHUNK_FOLDER_SUFFIX + marker)
    ]


def _read_paths(
    spark: SparkSession,
    paths: Sequence[str],
    identifiers: _FileIdentifiers,
    parse: LineParser,
) -> DataFrame:
    scan_df = _scan(spark, paths)
    uris = scan_df.inputFiles()
    chunk_paths = [
        _uri_to_file_path(uri) for uri in uris if re.search(_CHUNK_PATH_PATTERN, uri)
    ]
    delivered_dirs = set(_find_delivered_chunk_folders(chunk_paths))
    pending_paths = [
        path for path in chunk_paths if path.rpartition("/")[0] not in delivered_dirs
    ]
    raw_lines_df = _with_split_metadata(scan_df).filter(
        ~col("file_path").isin(pending_paths)
    )
    return _parse_and_number(
        raw_lines_df,
        _build_file_manifest(scan_df, uris, paths, identifiers),
        identifiers,
        parse,
    )


def _inbox_file_identifiers() -> _FileIdentifiers:
    path_suffixes = (substring_index("file_path", "/", -depth) for depth in (1, 2, 3))
    name, parent, grandparent = (
        substring_index(suffix, "/", 1) for suffix in path_suffixes
    )
    batch_dir = when(parent.endswith(CHUNK_FOLDER_SUFFIX), grandparent).otherwise(
        parent
    )
    # Hidden entries at the inbox root, such as in-progress uploads, do not belong to a batch.
    batch_id = when(col("decodable"), batch_dir.cast("long")).otherwise(
        batch_dir.try_cast("long")
    )
    decoded_name = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return _FileIdentifiers(batch_id, coalesce(decoded_name, name))


def _build_file_manifest(
    scan_df: DataFrame,
    uris: Iterable[str],
    paths: Iterable[str],
    identifiers: _FileIdentifiers,
) -> DataFrame:
    """Return one row per delivered file, with its path or chunk directory in `source`."""
    spark = scan_df.sparkSession
    unchunked_paths = [
        _uri_to_file_path(uri)
        for uri in uris
        if not re.search(_CHUNK_PATH_PATTERN, uri)
    ]
    hidden_paths = [
        quote(path, ":/")
        for path in _find_hidden_paths(spark, paths, set(map(unquote, unchunked_paths)))
    ]
    decodable = pa.array(
        [True] * len(unchunked_paths) + [None] * len(hidden_paths), pa.bool_()
    )
    file_listing = pa.table(
        {
            "source": pa.array(unchunked_paths + hidden_paths, pa.string()),
            "decodable": decodable,
        }
    )

    path = col("_metadata.file_path")
    marker_pattern = f"[^/]*{re.escape(CHUNK_FOLDER_SUFFIX)}/{NAME_FILE}$"
    chunked_files_df = scan_df.filter(path.rlike(marker_pattern)).select(
        regexp_replace(path, _CHUNK_PATH_PATTERN, ""),
        lit(True),
        concat(regexp_replace(path, marker_pattern, ""), "value"),
    )
    manifest_df = (
        spark.createDataFrame(file_listing)
        .withColumn("file_path", col("source"))
        .union(chunked_files_df)
    )
    return (
        manifest_df.withColumns(identifiers._asdict())
        .drop("file_path")
        .dropna(subset="batch_id")
    )


def _find_hidden_paths(
    spark: SparkSession, paths: Iterable[str], known_files: set[str]
) -> Iterator[str]:
    storage = Storage(spark)
    entries = [entry for path in paths for entry in storage.matches(path)]
    while entries:
        entry = entries.pop()
        if (
            entry in known_files
            or entry.endswith(CHUNK_FOLDER_SUFFIX)
            or _HADOOP_MARKER.search(entry)
        ):
            continue
        if _HIDDEN_NAME.search(entry):
            yield entry
        else:
            entries += storage.entries_in(entry)


def _parse_and_number(
    raw_lines_df: DataFrame,
    manifest_df: DataFrame,
    identifiers: _FileIdentifiers,
    parse: LineParser,
) -> DataFrame:
    """Parse lines into a temporary table and assign per-file line numbers without sorting them.

    Each task numbers the lines in its own splits. The numbers are materialized so retries cannot
    change them, then offset by the line counts of the file's preceding splits. A blank placeholder
    line is added for every file so that empty files still appear in the result.
    """
    parsed_df = parse(
        raw_lines_df.filter(
            ~col("file_path").endswith(f"{CHUNK_FOLDER_SUFFIX}/{NAME_FILE}")
        )
    )
    id_columns = {
        "batch_id": identifiers.batch_id,
        "position": monotonically_increasing_id(),
    }
    lines_df = materialize(parsed_df.withColumns(id_columns)).filter(
        isnotnull("batch_id")
    )

    split_key = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    # Every chunk after the first starts with a newline, which is read as an extra empty line.
    first_line = regexp_extract(
        "file_path", rf"{re.escape(CHUNK_FOLDER_SUFFIX)}/line(\d+)$", 1
    )
    chunk_offset = greatest(first_line.try_cast("long") - 2, lit(0))
    offsets_df = (
        lines_df.groupBy(split_key)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .withColumn(
            "shift", chunk_offset + F.sum("lines").over(cumulative_window) - col("last")
        )
        .select(
            *split_key,
            "shift",
            regexp_replace("file_path", _CHUNK_PATH_PATTERN, "").alias("source"),
        )
    )
    splits_df = materialize(manifest_df.join(offsets_df, "source", "left"))
    # An outer join on distinct keys can be optimized away if file names and line numbers are unused.
    return (
        lines_df.join(
            splits_df.select(*split_key, "file_name", "shift").dropDuplicates(
                split_key
            ),
            split_key,
            "left",
        )
        .withColumn("line_no", col("position") + col("shift"))
        .drop(*split_key, "position", "shift")
        .unionByName(splits_df.select(*FILE_KEY, "decodable"), allowMissingColumns=True)
    )
