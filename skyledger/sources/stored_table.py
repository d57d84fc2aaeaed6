"""A versioned, partitioned Parquet table with atomic updates on a plain file system.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses data. Every
change is therefore written to a new folder, and committed by a small version file that references
that folder:

    <path>/data/<random>/part=<value>/*.parquet
    <path>/versions/<number>.json

Commits are atomic. A table supports one writer at a time. That writer compacts a partition's small
folders once there are too many, and deletes its own replaced folders after a set number of
versions. It never deletes data written by an earlier run; `unused_folders` lists those folders for
a retention job.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from skyledger.operators.joins import join_null_safe
from skyledger.sources.storage import Storage
from skyledger.workspace import materialize

_PARTITION_COLUMN = "part"
_SINGLE_PARTITION_VALUE = "all"
UNPARTITIONED = f"'{_SINGLE_PARTITION_VALUE}'"

MAX_FOLDERS = 8
RETAINED_VERSIONS = 8
_MAX_OPEN_FILES = 8


def partition_by_day(timestamp_col: str) -> str:
    """Return a daily partition expression, for tables that grow with the feed."""
    return f"date({timestamp_col})"


def partition_by_month(timestamp_col: str) -> str:
    """Return a monthly partition expression, to avoid small files in summary or sparse tables."""
    return f"trunc(date({timestamp_col}), 'month')"


@dataclass(frozen=True)
class _Version:
    schema: dict
    partition_by: str
    folders: dict[str, list[str]]
    step: int | None


class StoredTable:
    """A table at `path`, partitioned by an SQL expression that gives a date or a whole number.

    The partitions are listed in the version file, so choose something coarse such as the day.
    Updates read and write only the partitions that they touch. Rows are gathered into files of a
    good size, unless `arrange(rows, partition)` lays them out; it must sort by the partition first.
    Rows that are added as `gathered` lie together by partition already, and are not shuffled again.

    A write may carry a `step`, such as a micro-batch id. It is skipped if the table has already
    taken that step, which makes any update safe to repeat.

    When a partition has over `max_folders` folders, its small ones are merged, through `reduce` if
    rows can supersede one another. A reader has `kept_versions` further writes in which to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = UNPARTITIONED,
        arrange: Callable[[DataFrame, Column], DataFrame] | None = None,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_folders: int = MAX_FOLDERS,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._arrange = arrange
        self._reduce = reduce
        self._max_folders = max_folders
        self._kept_versions = kept_versions
        self._storage = Storage(spark)
        self._number = 0
        self._version: _Version | None = None
        # Maps each folder this instance wrote to its full path and the last version referencing it.
        self._own: dict[str, tuple[str, int]] = {}
        # Maps each scan returned by `missing` since the last commit to its staged folders.
        self._unlisted: dict[DataFrame, dict[str, list[str]]] = {}

    def exists(self) -> bool:
        return self._current() is not None

    def partitions(self) -> list[str]:
        return sorted(self._folders())

    def partitions_since(self, start_date: str) -> list[str]:
        """Return the partitions from an ISO date on, plus the previous one, which may cover it."""
        partitions = self.partitions()
        return partitions[max(bisect_left(partitions, start_date) - 1, 0) :]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`."""
        if self.partition_by == UNPARTITIONED:
            return [_SINGLE_PARTITION_VALUE]
        return sorted(
            row[0] for row in df.select(self._partition()).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        selected = version.folders if partitions is None else set(partitions)
        folders = {part: version.folders.get(part, []) for part in sorted(selected)}
        return self._scan(folders, StructType.fromJson(version.schema))

    def read_by_file(self, partitions: Iterable[str]) -> DataFrame:
        """Read with at most one file per task, for rows that are written back as `gathered`.

        A task sorts the rows that it writes, and a full multi-file split would hold millions.
        """
        return StoredTable(_file_per_task_session(self.spark), self.path).read(
            partitions
        )

    def overwrite(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table. `verify` checks the staged data and may raise to abort."""
        written = self._write(df)
        if verify:
            verify(self._scan(written, df.schema))
        self._publish(df, written)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str] = (),
        step: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others in `partitions`."""
        if self._accepts(step):
            cleared = set(partitions)
            retained = {
                part: old
                for part, old in self._folders().items()
                if part not in cleared
            }
            self._publish(df, retained | self._write(df, gathered), step)

    def append(
        self, df: DataFrame, step: int | None = None, gathered: bool = False
    ) -> list[str]:
        """Append rows without modifying existing files, and return the partitions written."""
        return self._add(df, {}, step, gathered)

    def replace(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        keys: Sequence[str],
        step: int | None = None,
    ) -> None:
        """Atomically delete the rows that match `old_df` on `keys` and insert `new_df`.

        Only the partitions of `old_df` are rewritten.
        """
        stored = self._folders()
        affected = (
            {part: stored.get(part, []) for part in self.partitions_of(old_df)}
            if stored
            else {}
        )
        if affected:
            retained_df = join_null_safe(
                self.read(affected), old_df.select(*keys), keys, "left_anti"
            )
            new_df = new_df.unionByName(retained_df)
        self._add(new_df, affected, step)

    def missing(
        self, df: DataFrame, keys: Sequence[str], gathered: bool = False
    ) -> DataFrame:
        """Eagerly compute the rows whose key does not yet exist in their partition.

        `df` must be unique on `keys`. Stored keys are first filtered with a semi join, so that a
        small input can be broadcast and the stored partitions are only scanned, not shuffled. Rows
        in new partitions skip the comparison.

        `gathered` rows are staged directly in uncommitted folders of the table. If the result is
        appended next, those folders are committed without reading or writing any row again.
        """
        if gathered:
            with _use_concurrent_writers(df.sparkSession):
                written = self._write(df, gathered)
            folders = self._keep_missing(written, df.schema, keys, gathered)
            new_df = self._scan(folders, df.schema)
            self._unlisted[new_df] = folders
            return new_df
        df = materialize(df)
        if not self.partitions():
            return df
        overlap = sorted(set(self.partitions_of(df)).intersection(self.partitions()))
        may_be_duplicate = coalesce(self._partition().isin(overlap), lit(False))
        new_df = materialize(
            self._missing(materialize(df.filter(may_be_duplicate)), keys, overlap)
        )
        return df.filter(~may_be_duplicate).union(new_df)

    def add_missing(
        self, df: DataFrame, keys: Sequence[str], gathered: bool = False
    ) -> list[str]:
        """Append the rows whose key is new to their partition, and return all partitions of `df`.

        All rows are staged first. Folders of new partitions are committed as is; only those of
        existing partitions are deduplicated against the table and rewritten.
        """
        self._accepts(None)
        written = self._write(df, gathered)
        self._swap(df, self._keep_missing(written, df.schema, keys), {})
        self._merge_crowded(df.schema)
        return sorted(written)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        df = materialize(df) if self.partitions() else df
        self.replace(df, df, keys)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        step: int | None = None,
    ) -> list[str]:
        """Merge new and existing rows using `combine`, and return the rewritten partitions.

        `df` must already be combined, because it is written as is when the table is empty.
        """
        if not self.partitions():
            return self.append(df, step)
        df = materialize(df)
        affected = self.partitions_of(df)
        self.overwrite_partitions(
            combine(self.read(affected).unionByName(df)), affected, step
        )
        return affected

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by replaced partitions and interrupted writes."""
        referenced = {
            folder for folders in self._folders().values() for folder in folders
        }
        return [
            f"{self.path}/data/{write_id}/{name}"
            for write_id in self._storage.names_in(f"{self.path}/data")
            for name in self._storage.names_in(f"{self.path}/data/{write_id}")
            if f"{write_id}/{name}" not in referenced
        ]

    def _accepts(self, step: int | None) -> bool:
        version = self._current()
        if version and version.partition_by != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {version.partition_by}.")
        return (
            version is None
            or step is None
            or version.step is None
            or step > version.step
        )

    def _partition(self) -> Column:
        return expr(f"string({self.partition_by})")

    def _missing(
        self, df: DataFrame, keys: Sequence[str], partitions: list[str]
    ) -> DataFrame:
        matched = join_null_safe(
            self.read(partitions).select(*keys), df.select(*keys), keys, "semi"
        )
        return join_null_safe(df, matched, keys, "anti")

    def _keep_missing(
        self,
        written: dict[str, list[str]],
        schema: StructType,
        keys: Sequence[str],
        gathered: bool = False,
    ) -> dict[str, list[str]]:
        """Return the staged folders, rewriting those of existing partitions to drop stored keys."""
        stored, staged = self._folders(), dict(written)
        overlap = {part: staged.pop(part) for part in sorted(written) if part in stored}
        if overlap:
            new_df = self._missing(self._scan(overlap, schema), keys, list(overlap))
            staged |= self._write(new_df, gathered)
            for (folder,) in overlap.values():
                self._remove(folder)
        return staged

    def _add(
        self,
        df: DataFrame,
        replaced: dict[str, list[str]],
        step: int | None,
        gathered: bool = False,
    ) -> list[str]:
        if not self._accepts(step):
            return []
        written = self._unlisted.get(df) or self._write(df, gathered)
        self._swap(df, written, replaced, step)
        self._merge_crowded(df.schema)
        return sorted(written)

    def _merge_crowded(self, schema: StructType) -> None:
        to_compact = {
            part: self._small_ones(folders)
            for part, folders in self._folders().items()
            if len(folders) > self._max_folders
        }
        if to_compact:
            compacted_df = self._reduce(self._scan(to_compact, schema))
            self._swap(compacted_df, self._write(compacted_df), to_compact)

    def _swap(
        self,
        df: DataFrame,
        written: dict[str, list[str]],
        replaced: dict[str, list[str]],
        step: int | None = None,
    ) -> None:
        """Commit a version that adds the `written` folders and drops the `replaced` ones."""
        stored, folders = self._folders(), {}
        for part in stored | written:
            retained = [
                old for old in stored.get(part, []) if old not in replaced.get(part, [])
            ]
            if part_folders := retained + written.get(part, []):
                folders[part] = part_folders
        self._publish(df, folders, step)

    def _small_ones(self, folders: list[str]) -> list[str]:
        """Select folders to compact, skipping dominant ones to limit write amplification."""
        sizes = {
            folder: self._storage.size_of(f"{self.path}/data/{folder}")
            for folder in folders
        }
        small = sorted(folders, key=sizes.get)
        while len(small) > 2 and sizes[small[-1]] > sum(
            sizes[folder] for folder in small[:-1]
        ):
            small.pop()
        return small

    def _write(self, df: DataFrame, gathered: bool = False) -> dict[str, list[str]]:
        df = df.withColumn(_PARTITION_COLUMN, self._partition())
        if self._arrange:
            df = self._arrange(df, col(_PARTITION_COLUMN))
        elif self.partition_by != UNPARTITIONED and not gathered:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        folder = self._storage.make_own_folder(f"{self.path}/data")
        df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(folder)
        write_id = folder.rpartition("/")[2]
        names = self._storage.names_in(folder)
        if not names:
            self._storage.remove_own(folder)
        self._own |= {
            f"{write_id}/{name}": (f"{folder}/{name}", self._number) for name in names
        }
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{write_id}/{name}"]
            for name in names
        }

    def _scan(self, folders: dict[str, list[str]], schema: StructType) -> DataFrame:
        paths = [
            f"{self.path}/data/{folder}"
            for group in folders.values()
            for folder in group
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _publish(
        self, df: DataFrame, folders: dict[str, list[str]], step: int | None = None
    ) -> None:
        previous = self._current()
        if step is None and previous:
            step = previous.step
        version = _Version(df.schema.jsonValue(), self.partition_by, folders, step)
        version_json = json.dumps(asdict(version))
        self._storage.publish_text(self._version_file(self._number + 1), version_json)
        self._number, self._version = self._number + 1, version
        self._unlisted.clear()
        self._expire({folder for group in folders.values() for folder in group})

    def _expire(self, referenced: set[str]) -> None:
        for folder, (path, last_version) in list(self._own.items()):
            if folder in referenced:
                self._own[folder] = (path, self._number)
            elif self._number - last_version > self._kept_versions:
                self._remove(folder)

    def _remove(self, folder: str) -> None:
        path, _ = self._own.pop(folder)
        self._storage.remove_own(path)
        if not self._storage.names_in(parent := path.rpartition("/")[0]):
            self._storage.remove_own(parent)

    def _folders(self) -> dict[str, list[str]]:
        version = self._current()
        return version.folders if version else {}

    def _current(self) -> _Version | None:
        """Return the latest version, found by exponential search over the version files."""
        latest, stride = self._number, 1
        while stride:
            found = self._storage.exists(self._version_file(latest + stride))
            latest, stride = (
                (latest + stride, stride * 2) if found else (latest, stride // 2)
            )
        if latest != self._number:
            version_json = self._storage.read_text(self._version_file(latest))
            self._number, self._version = latest, _Version(**json.loads(version_json))
        return self._version

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table at `path`, falling back to a plain Parquet file or folder."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let a task that writes only a few partitions keep a file open for each."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _file_per_task_session(spark: SparkSession) -> SparkSession:
    """Copy the session, setting the file open cost to a full split so each task reads one file."""
    session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(conf_key, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return session
