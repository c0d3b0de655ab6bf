"""Weighted rendezvous hashing of records to shards.

Each record is assigned to the shard with the highest score `weight / -ln(u)`, where u is a hash of
the record key and the shard index. Shards receive records in proportion to their weights. Scores
are independent, so adding, draining or reweighting a shard only moves records to or from it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.llm.documents import uniform
from therapyflow.llm.ranks import with_exclusive_prefix_sums
from therapyflow.llm.tasks import partition_count


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for `key` as an index into `weights`. Zero-weight shards get no records.

    Keys are hashed as strings so that widening an integer type does not move any records. Null is
    treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("shard weights must be finite, not negative and not all zero")
    weights_col = F.lit([float(weight) for weight in weights])

    def score_shard(key_hash: Column, shard: Column) -> Column:
        score = weights_col[shard] / -F.log(uniform(key_hash, shard))
        return F.struct(score.alias("amount"), shard.alias("shard"))

    key_hashes = F.array_repeat(F.xxhash64(key.cast("string")), len(weights))
    return F.array_max(F.transform(key_hashes, score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    record_id: str = "doc_id",
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, the zero-based row number within that shard.

    Slots are ordered by a hash of `record_id`, which randomizes the order within a shard and
    spreads the ranking of a hot key across tasks. Duplicate rows, and rows with equal or null ids,
    are all retained and get adjacent slots in arbitrary order.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), weights))
    id_col = F.col(record_id).cast("string")
    return with_exclusive_prefix_sums(
        sharded_df, F.col("shard"), uniform(id_col), id_col, slot=F.lit(1)
    )


def find_moved_records(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by a change of shard weights, with `from_shard` and `to_shard`.

    Rows with the same key, including null, move together. Duplicate rows are preserved.
    """
    shard_cols = {
        "from_shard": shard_for_key(F.col(key), old_weights),
        "to_shard": shard_for_key(F.col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with file names in slot order.

    All rows are written, including duplicates and nulls. Empty shards have no `shard=N` directory.
    """
    partitioned_df = sharded_df.repartitionByRange(
        partition_count(sharded_df), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
