import pytest
from pyspark.sql.functions import count, spark_partition_id
from support import collect_sorted_tuples

from skyledger.operators import joins


@pytest.mark.parametrize("broadcast_rows", [50, 5000])
def test_salted_and_broadcast_lookups_return_same_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key", "7 AS salt")
    lookup_df = df.filter("key != 1").groupBy("key").agg(count("*").alias("key_rows"))
    joined_df = joins.join_lookup(
        df, lookup_df.withColumn("twice", 2 * lookup_df.key), "key", "id", "left"
    )
    expected_df = df.selectExpr("key", "id", "salt", "nullif(2 * key, 2)")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(expected_df)


@pytest.fixture
def shuffled_joins(monkeypatch, setting):
    """Force shuffle joins, as for large tables, so neither broadcasting nor AQE masks key skew."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")


def get_partition_row_counts(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, shuffled_joins):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = df.groupBy("key").agg(count("*").alias("key_rows"))
    partition_sizes = get_partition_row_counts(
        joins.join_lookup(df, lookup_df, "key", "id")
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_unmatched_hot_key_is_distributed_across_partitions(
    spark, shuffled_joins, hot_key
):
    df = spark.range(30_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "2 * id AS twice")
    joined_df = joins.join_lookup(df, lookup_df, "key", "id", "left")
    partition_sizes = get_partition_row_counts(joined_df)
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000
    assert joined_df.filter("twice = 2 * key").count() == 20_000


def test_salted_keys_match_across_integer_types(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS key", "'mine' AS key_cell")
    joined_df = joins.join_salted(
        df, spark.sql("SELECT 1 AS key, 'odd' AS name"), "key", "id"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.filter("key = 1").selectExpr("1", "id", "'mine'", "'odd'")
    )
    assert joins.join_salted(
        df.limit(0), spark.sql("SELECT 1 AS key"), "key", "id"
    ).isEmpty()


def test_fan_out_join_distributes_hot_key_across_partitions(spark, shuffled_joins):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS text")
    partition_sizes = get_partition_row_counts(
        joins.fan_out_join(lookup_df, df, "key", "id").filter("text = string(key)")
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000
