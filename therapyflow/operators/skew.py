"""Skew-aware joins, group aggregates and ranks that stay parallel when a key is hot.

Real feeds have hot keys, such as a placeholder token for unidentified patients, a leading brand or
a crowded market. Each helper returns the same rows as the equivalent plain Spark operation, and
falls back to that operation when the stored input is small enough for a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.operators.bloom import build_bloom_predicate
from therapyflow.sources.scratch import materialize

# Session config keys for the size limits, and their defaults.
BROADCAST_BYTES_CONF = "spark.therapyflow.broadcastBytes"
SINGLE_TASK_BYTES_CONF = "spark.therapyflow.singleTaskBytes"
PARTITION_BYTES_CONF = "spark.therapyflow.partitionBytes"
PARTITION_ROWS_CONF = "spark.therapyflow.partitionRows"
DEFAULT_LIMITS = {
    BROADCAST_BYTES_CONF: 10 * 2**20,
    SINGLE_TASK_BYTES_CONF: 32 * 2**20,
    PARTITION_BYTES_CONF: 128 * 2**20,
    PARTITION_ROWS_CONF: 400_000,
}
# The size Spark reports for an input without size statistics.
UNKNOWN_BYTES = 2**63 - 1

# Keys outside the top MAX_HOT_KEYS each hold under 0.2% of the rows and get no skew handling.
MAX_HOT_KEYS = 512
# Salts are hash-partitioned, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 4


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the stored input sizes of `rows` without executing it. Unknown sizes count as huge."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _get_limit(rows: DataFrame, conf_key: str) -> int:
    return int(rows.sparkSession.conf.get(conf_key, str(DEFAULT_LIMITS[conf_key])))


def _is_within_limit(rows: DataFrame, conf_key: str) -> bool:
    return _estimate_input_bytes(rows) <= _get_limit(rows, conf_key)


def get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _has_explode(rows: DataFrame) -> bool:
    """Return whether `rows` explodes arrays, which can make it far larger than its inputs."""
    patterns = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    return rows._jdf.queryExecution().analyzed().containsPattern(patterns.GENERATE())


def _sized(lookup: DataFrame, measure: bool = False) -> tuple[DataFrame, bool]:
    """Return the lookup and whether it is small enough to broadcast.

    If its inputs are large or `measure` is set, the lookup is materialized to measure its size.
    """
    if not measure and _is_within_limit(lookup, BROADCAST_BYTES_CONF):
        return lookup, True
    materialized = materialize(lookup, "lookup")
    return materialized, _is_within_limit(materialized, BROADCAST_BYTES_CONF)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup within the size limit; a larger one uses Spark's adaptive shuffle join.

    Spark's own estimate multiplies the sizes of joined tables. Without this hint it would shuffle
    the claims just to join a few thousand codes.
    """
    lookup, can_broadcast = _sized(lookup)
    return F.broadcast(lookup) if can_broadcast else lookup


def is_large(rows: DataFrame) -> bool:
    """Return whether the input size of `rows` exceeds the single-task limit."""
    return not _is_within_limit(rows, SINGLE_TASK_BYTES_CONF)


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` for reuse if its input is large."""
    return materialize(rows, label) if is_large(rows) else rows


def num_tasks_by_bytes(rows: DataFrame) -> int:
    """Derive the task count from input size and `PARTITION_BYTES_CONF`, at least one per core."""
    input_bytes = _estimate_input_bytes(rows)
    if input_bytes >= UNKNOWN_BYTES:
        return get_shuffle_partitions(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, input_bytes // _get_limit(rows, PARTITION_BYTES_CONF))


def num_tasks_by_rows(rows: DataFrame) -> int:
    """Derive the task count from row count and `PARTITION_ROWS_CONF`, at least one per core.

    Triggers a count. Sort and aggregation memory scales with rows, regardless of file compression.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        num_cores, math.ceil(rows.count() / _get_limit(rows, PARTITION_ROWS_CONF))
    )


def repartition_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys` before work that is expensive relative to its input size.

    The partition count is explicit so that adaptive execution does not coalesce by byte size.
    """
    return rows.repartition(num_tasks_by_bytes(rows), *keys)


def build_hot_key_predicate(
    rows: DataFrame, keys: list[str], num_partitions: int = 0
) -> Column | None:
    """Build a predicate for keys that each fill over half a shuffle partition, if there are any.

    Hot keys are found in one pass with a frequent-items sketch and matched by hash; a collision
    only causes a cold key to be treated as hot. Pass `num_partitions` when using more partitions
    than the session default.
    """
    if not is_large(rows):
        return None
    key_hash = F.xxhash64(*keys)
    top_keys = F.call_function("approx_top_k", key_hash, F.lit(MAX_HOT_KEYS))
    total_rows, candidates = rows.agg(F.count("*"), top_keys).first()
    threshold = total_rows / (2 * max(num_partitions, get_shuffle_partitions(rows)))
    hot_hashes = [hash_value for hash_value, count in candidates if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _join_with_salt(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, is_hot: Column | None
) -> DataFrame:
    """Join with hot keys salted across all partitions, replicating only their lookup rows."""
    if is_hot is None:
        return rows.join(lookup, keys, how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    # The partition ID separates exact duplicates. Unlike a random salt, it is stable on retry.
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(num_salts))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_rows = rows.withColumn("salt", F.when(is_hot, salt).otherwise(0))
    replicated_lookup = lookup.withColumn("salt", F.explode(salt_values))
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `lookup` of any size with few rows per key.

    A small lookup is broadcast; one that explodes its inputs is materialized to measure its size.
    Otherwise hot keys are salted. Detecting them takes an extra scan of the keys of `rows`, or of
    `keys_from` if given as a cheaper source of the same keys. `how` is 'inner', 'left', 'left_semi'
    or 'left_anti'.
    """
    lookup, can_broadcast = _sized(lookup, measure=_has_explode(lookup))
    if can_broadcast:
        return rows.join(F.broadcast(lookup), keys, how)
    is_hot = build_hot_key_predicate(rows if keys_from is None else keys_from, keys)
    return _join_with_salt(rows, lookup, keys, how, is_hot)


def bloom_filtered_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Run an inner `salted_join` where few rows match `lookup`, such as claims against a cohort.

    If the lookup is too large to broadcast, a Bloom filter on its keys drops nearly all unmatched
    rows before the shuffle. The join keys must have the same types on both sides.
    """
    if rows.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(f"the keys {keys} differ in type between the two sides")
    lookup, can_broadcast = _sized(lookup, measure=_has_explode(lookup))
    if can_broadcast:
        return rows.join(F.broadcast(lookup), keys)
    candidates = rows.filter(build_bloom_predicate(lookup, keys))
    return _join_with_salt(
        candidates, lookup, keys, "inner", build_hot_key_predicate(candidates, keys)
    )


def anti_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Run a 'left_anti' `salted_join` without shuffling a large table to remove a few rows.

    If the lookup has fewer than half as many rows, those ruled out by a Bloom filter on its keys
    skip the shuffle. `rows` is read several times and should be materialized.
    """
    lookup, can_broadcast = _sized(lookup, measure=_has_explode(lookup))
    if can_broadcast:
        return rows.join(F.broadcast(lookup), keys, "left_anti")
    if rows.select(keys).dtypes != lookup.select(keys).dtypes:
        # The Bloom filter and salting rely on hashes, which differ between data types.
        return rows.join(lookup, keys, "left_anti")
    might_match = (
        build_bloom_predicate(lookup, keys)
        if 2 * lookup.count() < rows.count()
        else F.lit(True)
    )
    candidates = rows.filter(might_match)
    unmatched = _join_with_salt(
        candidates, lookup, keys, "left_anti", build_hot_key_predicate(candidates, keys)
    )
    return unmatched.unionByName(rows.filter(~might_match))


def _with_window_aggregates(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def with_group_aggregates(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, equivalent to a window partitioned by `keys`.

    Large groups are never shuffled to a single task. They are partially aggregated, and only the
    narrow result is materialized and joined back; its counts identify the hot keys. `rows` is then
    read twice, so it should be materialized or cheap to compute.
    """
    if not is_large(rows):
        return _with_window_aggregates(rows, keys, **aggregates)
    keyed = rows.withColumn("group_key", F.struct(*keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = keyed.groupBy("group_key").agg(
        F.count("*").alias("group_rows"), *agg_exprs
    )
    groups = materialize(groups, "group-totals")
    totals = groups.drop("group_rows")
    if _is_within_limit(totals, BROADCAST_BYTES_CONF):
        return keyed.join(F.broadcast(totals), "group_key").drop("group_key")
    key_hash = F.xxhash64("group_key")
    threshold = groups.agg(F.sum("group_rows")).scalar() / (
        2 * get_shuffle_partitions(rows)
    )
    hot_hashes = (
        groups.filter(F.col("group_rows") > threshold)
        .agg(F.collect_set(key_hash))
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else None
    return _join_with_salt(keyed, totals, ["group_key"], "inner", is_hot).drop(
        "group_key"
    )


def with_small_group_aggregates(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates when most groups are small, so joining their totals back is expensive.

    Uses a single window, or `with_group_aggregates` if any key is hot. `rows` is read twice and
    should be materialized.
    """
    if build_hot_key_predicate(rows, keys) is None:
        return _with_window_aggregates(rows, keys, **aggregates)
    return with_group_aggregates(rows, keys, **aggregates)


def with_heavier_row_count(
    rows: DataFrame, group_col: str, weight_col: str
) -> DataFrame:
    """Add `heavier_rows`, the number of rows in the same group with a greater integer weight.

    This supports a descending rank without sorting a whole group in one task: only a histogram of
    the weights is sorted, and weights summing to n have fewer than sqrt(2n) distinct values.
    `rows` is read twice and should be materialized.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc(weight_col))
    histogram = rows.groupBy(group_col, weight_col).count()
    ranked = histogram.select(
        group_col,
        weight_col,
        (F.sum("count").over(window) - F.col("count")).alias("heavier_rows"),
    )
    return salted_join(rows, ranked, [group_col, weight_col])
