"""Scratch space on the cluster's shared storage, for results that are read more than once."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch data this thread creates within the block. Required for long-running jobs."""
    with Storage(spark).temporary_folder(
        _scratch_folder(spark), prefix="scope-"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the table only if it really is small. A DataFrame
    previously returned by this function is returned unchanged.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = new_folder(spark, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def _scratch_folder(spark: SparkSession) -> str:
    if scope_folder := _scope.get():
        return scope_folder
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared = f"file:{tempfile.gettempdir()}"
    return _session_folder(spark, shared)


@lru_cache(maxsize=16)
def _session_folder(spark: SparkSession, shared: str) -> str:
    return Storage(spark).make_session_folder(shared, prefix="skyledger-")
