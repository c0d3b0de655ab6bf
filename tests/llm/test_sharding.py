"""Tests for rendezvous hashing: load balance, minimal data movement and contiguous slots."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    sort_rows,
    reference_uniform,
    spark_xxhash64,
)
from tests.support.frames import values
from therapyflow.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)

NUM_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def test_assigns_highest_scoring_shard_and_orders_slots_by_id_hash(spark):
    weights = [1, 0, 2.5, 6, 1]
    rows = EDGE_CASE_ROWS + make_doc_rows([""] * 500)

    def to_key(doc_id: int | None) -> str | None:
        return None if doc_id is None else str(doc_id)

    def expected_shard(doc_id: int | None) -> int:
        uniforms = [
            reference_uniform(np.int64(spark_xxhash64(to_key(doc_id))), np.int32(i))
            for i in range(5)
        ]
        return max(
            range(5), key=lambda shard: weights[shard] / -math.log(uniforms[shard])
        )

    ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: reference_uniform(to_key(doc_id))
    )
    ids_by_shard = [
        [doc_id for doc_id in ids if expected_shard(doc_id) == shard]
        for shard in range(5)
    ]
    expected = [
        (shard, *slot)
        for shard, shard_ids in enumerate(ids_by_shard)
        for slot in enumerate(shard_ids)
    ]
    actual = values(
        assign_shards(documents(spark, rows), weights), "shard", "slot", "doc_id"
    )
    assert actual == sort_rows(expected)


def test_shard_sizes_are_proportional_to_weights(records):
    counts = dict(
        records.groupBy(shard_for_key(F.col("doc_id"), [1, 0, 3, 6])).count().collect()
    )
    assert counts == pytest.approx({0: 2000, 2: 6000, 3: 12_000}, rel=0.06)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1, 1, 1, 1, 1], "to_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "from_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_minimizes_data_movement(records, after, side, shard, share):
    moved_counts = dict(
        find_moved_records(records, [1] * 4, after).groupBy(side).count().collect()
    )
    assert moved_counts == pytest.approx({shard: share * NUM_RECORDS}, rel=0.06)


def test_shard_is_independent_of_key_type(records):
    int_shard, long_shard = (
        shard_for_key(F.col("doc_id").cast(dtype), [1] * 7) for dtype in ("int", "long")
    )
    assert records.filter(int_shard != long_shard).isEmpty()


def test_edge_case_rows_get_contiguous_slots(spark):
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    assigned_df = assign_shards(documents(spark, EDGE_CASE_ROWS), [1, 1, 1])
    for shard, slot, doc_id, extra in values(
        assigned_df, "shard", "slot", "doc_id", "`a.b`"
    ):
        slots_by_shard[shard].append(slot)
        shards_by_doc[doc_id].add(shard)
        assert extra == "extra"
    assert sum(map(len, slots_by_shard.values())) == len(EDGE_CASE_ROWS)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert assign_shards(documents(spark, []), [1]).isEmpty()


def test_written_shards_colocate_keys_and_are_sorted_by_slot(records, tmp_path):
    df = records.withColumn("site", F.greatest(F.col("doc_id") % 30, F.lit(10)))
    write_shards(assign_shards(df, [1, 1], key="site"), str(tmp_path / "shards"))
    sites = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        shard = pq.read_table(sorted(shard_dir.glob("*.parquet")))
        assert shard["slot"].to_pylist() == list(range(len(shard)))
        sites += shard["site"].unique().to_pylist()
    assert sorted(sites) == list(range(10, 30))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.lit(1), weights)
