"""Ranks and running totals within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.llm.documents import unnest_columns, nest_columns
from therapyflow.llm.tasks import partition_count, store
from therapyflow.operators.skew import SALTS_PER_PARTITION, build_hot_key_predicate


def _assign_blocks(keyed_df: DataFrame) -> DataFrame:
    """Add a `block` struct whose `number` splits each group into even ranges of `order`.

    Rows with a hot sort key, such as those without an id, are salted into dedicated blocks that
    sort between the neighbouring rows. The salts are materialized so that every read agrees.
    """
    num_blocks = partition_count(keyed_df)
    order = F.col("order")
    block_number = F.floor(order["position"] * num_blocks)
    is_hot_key = build_hot_key_predicate(keyed_df, ["order"])
    if is_hot_key is None:
        return keyed_df.withColumn(
            "block", F.struct("group", block_number.alias("number"))
        )

    hot_keys_df = store(
        keyed_df.filter(is_hot_key).agg(F.collect_set("order").alias("orders")),
        "crowds",
    )
    hot_keys_before = F.size(F.filter("crowds", lambda hot_key: hot_key < order))
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(SALTS_PER_PARTITION * num_blocks),
    )
    block_number = F.struct(
        block_number,
        hot_keys_before,
        F.when(F.array_contains("crowds", order), salt).otherwise(-1),
    )
    salted_df = keyed_df.withColumn("crowds", hot_keys_df.scalar())
    salted_df = salted_df.withColumn(
        "block", F.struct("group", block_number.alias("number"))
    )
    return store(salted_df.drop("crowds"), "blocks")


def with_exclusive_prefix_sums(
    df: DataFrame,
    group: Column,
    position: Column,
    *tiebreakers: Column,
    **weights: Column
) -> DataFrame:
    """Add the sum of each of `weights` over the preceding rows in the same `group`.

    Rows are ordered by `position`, which should be uniformly distributed from 0 to 1, and then by
    `tiebreakers`. Remaining ties are ordered arbitrarily. A weight of 1 gives a consecutive,
    zero-based row number. Null is treated as a regular group.

    No task sorts an entire group: each group is split by position into one block per partition, and
    only the block totals are combined. `df` is read more than once.
    """
    keyed_df = nest_columns(
        df,
        group=group,
        order=F.struct(position.alias("position"), *tiebreakers),
        **{name: weight.cast("long") for name, weight in weights.items()},
    )
    keyed_df = _assign_blocks(keyed_df)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = (
        Window.partitionBy("block.group")
        .orderBy("block.number")
        .rowsBetween(*running_frame)
    )
    block_window = (
        Window.partitionBy("block").orderBy("order").rowsBetween(*running_frame)
    )
    block_totals_df = keyed_df.groupBy("block").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offset_cols = [
        (F.sum(name).over(group_window) - F.col(name)).alias(name) for name in weights
    ]
    block_offsets_df = block_totals_df.select(
        "block", F.struct(*offset_cols).alias("block_start")
    )
    prefix_sums = {
        name: F.col("block_start")[name] + F.sum(name).over(block_window) - F.col(name)
        for name in weights
    }
    return unnest_columns(keyed_df.join(block_offsets_df, "block"), **prefix_sums)


def with_global_row_number(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add `place`, the zero-based row number by ascending `order_by`, using range partitioning."""
    num_partitions = partition_count(df)
    partitioned_df = nest_columns(df, order=F.struct(*order_by)).repartitionByRange(
        num_partitions, "order"
    )
    partitioned_df = store(
        partitioned_df.withColumn(
            "position", (F.spark_partition_id() + 0.5) / num_partitions
        ),
        "ranges",
    )
    numbered_df = with_exclusive_prefix_sums(
        partitioned_df, F.lit(0), F.col("position"), F.col("order"), place=F.lit(1)
    )
    return unnest_columns(numbered_df, place=F.col("place"))
