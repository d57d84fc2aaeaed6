"""Join helpers for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.functions.columns import sql_name
from skyledger.workspace import materialize

# Only tables with a few narrow columns are broadcast, so this limit amounts to tens of MB.
BROADCAST_ROWS = 200_000
# Keys with at most this many rows never need salting.
RARE_KEY_ROWS = 128
_KEY_CELLS = 1 << 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's key columns."""
    aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    cond = " AND ".join(
        f"{sql_name(key)} <=> {sql_name(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(cond), how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to a lookup table with bounded-width columns and a unique `key`.

    Broadcast the table if it has at most `BROADCAST_ROWS` rows; otherwise use `join_salted`.
    """
    table = materialize(table)
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table.drop("key_rows")), key, how)
    return join_salted(rows, table, key, spread_by, how)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to a table with one row per `key`, salting skewed keys.

    Each key's salt count is proportional to its row count, including null and unmatched keys.
    The salt is a hash of `spread_by`, so partitioning is deterministic across task retries.

    Counting the keys takes an extra pass over `rows`. A table with a `key_rows` column avoids that
    pass, but must then include every key with more than `RARE_KEY_ROWS` rows.
    """
    rows, table, salt_col = _with_salts(rows, table, key, spread_by)
    return rows.join(table, [key, salt_col], how).drop(salt_col)


def fan_out_join(
    table: DataFrame, rows: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Join a wide table with one row per `key` to bounded-width `rows` (one-to-many).

    Broadcast `rows` up to `BROADCAST_ROWS`; otherwise salt skewed keys to spread them across tasks.
    """
    rows = materialize(rows)
    if rows.count() <= BROADCAST_ROWS:
        return table.join(broadcast(rows), key)
    rows, table, salt_col = _with_salts(rows, table, key, spread_by)
    return table.join(rows.hint("shuffle_hash"), [key, salt_col]).drop(salt_col)


def hint_build_side(table: DataFrame) -> DataFrame:
    """Hint a bounded-width table as the hash join build side to avoid sorting the probe side.

    Triggers a count, and broadcasts the table if it has at most `BROADCAST_ROWS` rows.
    """
    table = materialize(table)
    return table.hint(
        "broadcast" if table.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to `count - 1`. `count` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def _with_salts(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column | str
) -> tuple[DataFrame, DataFrame, str]:
    """Return the salted rows, the table replicated once per salt, and the salt column name.

    Keys are counted in a fixed number of hash buckets, bounding the counts and their broadcast.
    Each salt covers twice the mean bucket size, so the table grows by at most about 50%.
    """
    key_type = table.schema[key].dataType.simpleString()
    bucket = pmod(xxhash64(col(key).try_cast(key_type)), _KEY_CELLS)
    bucket_col, salt_col = (
        unique_column_name(table, unique_column_name(rows, name))
        for name in ("key_cell", "salt")
    )
    weighted = (
        table if "key_rows" in table.columns else rows.withColumn("key_rows", lit(1))
    )
    counts = materialize(
        weighted.groupBy(bucket.alias(bucket_col)).agg(F.sum("key_rows").alias("n"))
    )
    total_rows = counts.agg(F.sum("n")).first()[0] or 0
    num_salts = ceil(col("n") / max(2 * total_rows / _KEY_CELLS, RARE_KEY_ROWS))
    skewed = broadcast(
        counts.filter(num_salts > 1).select(bucket_col, num_salts.alias(salt_col))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(bucket_col, bucket)
            .join(skewed, bucket_col, "left")
            .drop(bucket_col)
        )

    salt_count = coalesce(salt_col, lit(1))
    return (
        with_salt_count(rows).withColumn(
            salt_col, pmod(xxhash64(spread_by), salt_count)
        ),
        with_salt_count(table.drop("key_rows")).withColumn(
            salt_col, explode_range(salt_count)
        ),
        salt_col,
    )
