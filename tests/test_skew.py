"""Test that the skew helpers match plain Spark results while spreading hot keys over partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal, make_df
from therapyflow.operators import skew

NUM_ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are duplicates with key 0; a tenth of the rest have null keys."""
    return spark.range(0, NUM_ROWS, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 500 END AS key",
        "if(id % 3 = 0, 1, id % 7) AS weight",
    )


@pytest.fixture
def lookup(spark):
    keys = [None, 0, *range(0, 500, 2)]
    return make_df(spark, "key long, label long", list(zip(keys, range(len(keys)))))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(rows, lookup, as_if_large, how):
    assert_df_equal(
        skew.salted_join(rows, lookup, ["key"], how), rows.join(lookup, ["key"], how)
    )


def test_salted_join_spreads_duplicate_hot_rows_across_partitions(
    rows, lookup, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = skew.salted_join(rows, lookup, ["key"], "left_semi")
    hot_key_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(key = 0)"))
        .collect()
    )
    assert max(count for _, count in hot_key_counts) < NUM_ROWS / 3 / 2


def test_hot_key_predicate_matches_only_high_frequency_keys(rows, as_if_large):
    hot_keys_df = (
        rows.filter(skew.build_hot_key_predicate(rows, ["key"]))
        .select("key")
        .distinct()
    )
    assert {row.key for row in hot_keys_df.collect()} == {0, None}


def test_hot_key_predicate_is_none_for_uniform_keys(spark, as_if_large):
    assert skew.build_hot_key_predicate(spark.range(NUM_ROWS), ["id"]) is None


def test_group_aggregates_equal_window_aggregates(rows, as_if_large):
    totals_df = skew.with_group_aggregates(rows, ["key"], total=F.sum("weight"))
    assert_df_equal(
        totals_df,
        rows.withColumn("total", F.sum("weight").over(Window.partitionBy("key"))),
    )


def test_heavier_row_count_equals_window_rank_minus_one(rows, as_if_large):
    non_null_df = rows.dropna()
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("weight")))
    expected_df = non_null_df.withColumn("heavier_rows", (rank - 1).cast("long"))
    assert_df_equal(
        skew.with_heavier_row_count(non_null_df, "key", "weight"), expected_df
    )


@pytest.mark.parametrize("keys, is_broadcast", [(5, True), (100_000, False)])
def test_broadcast_uses_actual_lookup_size(
    spark, configure, capsys, keys, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(skew.BROADCAST_BYTES_CONF, "50000")
    lookup_df = (
        spark.range(100_000).selectExpr(f"xxhash64(id % {keys}) AS id").distinct()
    )
    spark.range(10).join(skew.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("keys, is_broadcast", [(5, True), (100_000, False)])
def test_broadcast_uses_lookup_size_after_explode(
    spark, configure, capsys, keys, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(skew.BROADCAST_BYTES_CONF, "50000")
    exploded_df = spark.range(1).selectExpr(f"explode(sequence(1, {keys})) AS id")
    skew.salted_join(
        spark.range(10), exploded_df.selectExpr("xxhash64(id) AS id"), ["id"]
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
