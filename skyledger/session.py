"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Other settings passed to `spark-submit` still apply.
SETTINGS = {
    # The jobs run many stages, which would overflow the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow one split per core for inputs of only a few MB. Large inputs are unaffected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    spark_conf = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("skyledger").config(map=spark_conf).getOrCreate()
    )
