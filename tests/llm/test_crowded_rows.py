"""Data skew tests: heavily duplicated rows and rows with null ids are spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    make_doc_rows,
    random_text,
    token_ids,
)
from tests.llm.test_jaccard import expected_components
from tests.support.frames import make_df, values
from therapyflow.llm import shingles
from therapyflow.llm.jaccard import JaccardJoin
from therapyflow.llm.packing import assign_pieces_to_sequences
from therapyflow.llm.queries import TOKENIZER_FILE, build_standard_mix
from therapyflow.llm.ranks import with_global_row_number, with_exclusive_prefix_sums
from therapyflow.llm.sharding import assign_shards
from therapyflow.llm.token_files import TokenFiles
from therapyflow.llm.tokenizing import Encoder

NUM_ROWS = 3000
SKEWED_ID_EXPR = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1500 ELSE id END AS doc_id"
DUPLICATE_HEAVY_ROWS = [(7, random_text(7, 30), "a")] * 400 + make_doc_rows(
    [random_text(seed, 30) for seed in range(100)]
)


@pytest.fixture
def crowded(spark, as_if_large, configure):
    """Return a skewed DataFrame: a third of the ids are null and another third are one hot key."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(NUM_ROWS).selectExpr(SKEWED_ID_EXPR)


def max_partition_share(df: DataFrame, partition_key) -> float:
    counts = [
        count
        for _, count in df.select(partition_key)
        .toDF("key")
        .groupBy("key")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def test_prefix_sums_preserve_sort_order_with_hot_keys(crowded):
    position = F.coalesce("doc_id", F.lit(1502)) / NUM_ROWS
    ranked_df = with_exclusive_prefix_sums(
        crowded, F.lit(0), position, F.col("doc_id"), rank=F.lit(1)
    )
    expected_ids = [
        *range(2, 1500, 3),
        *[1500] * 1000,
        *[None] * 1000,
        *range(1502, NUM_ROWS, 3),
    ]
    assert values(ranked_df, "rank", "doc_id") == list(enumerate(expected_ids))


def test_sharding_splits_hot_keys_across_partitions(crowded):
    sharded_df = assign_shards(crowded, [1])
    assert values(sharded_df, "slot") == [(slot,) for slot in range(NUM_ROWS)]
    assert (
        max_partition_share(sharded_df.filter("slot >= 0"), F.spark_partition_id())
        < 0.3
    )


def test_duplicate_pieces_get_distinct_slots(crowded):
    pieces = crowded.selectExpr("doc_id", "0 AS piece", "30L AS length")
    expected_slots = [
        (sequence_id, offset)
        for sequence_id in range(NUM_ROWS // 3)
        for offset in (0, 30, 60)
    ]
    assert (
        values(assign_pieces_to_sequences(pieces, 100), "sequence_id", "offset")
        == expected_slots
    )


def test_sample_cutoff_can_split_identical_rows(crowded):
    docs = crowded.selectExpr("1500L AS doc_id", "'two words' AS text", "'a' AS source")
    mix = build_standard_mix(docs)
    assert Counter(values(mix.plan(docs), "copies")) == {
        (1,): NUM_ROWS // 2,
        (2,): NUM_ROWS // 2,
    }
    assert mix.apply(docs).count() == NUM_ROWS * 3 // 2


def test_duplicates_split_across_chunks_share_a_component(spark, monkeypatch):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 10_000)
    docs = documents(spark, DUPLICATE_HEAVY_ROWS)
    assert max_partition_share(shingles.assign_chunks(docs)[0], "chunk") < 0.2
    assert values(JaccardJoin(docs, 4, 85).components()) == expected_components(
        DUPLICATE_HEAVY_ROWS, 4, 85
    )


def test_duplicates_are_written_by_multiple_tasks(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(
        documents(spark, DUPLICATE_HEAVY_ROWS).repartition(8),
        Encoder(spark, TOKENIZER_FILE, end_id=2),
    )
    assert max(values(token_files.manifest(), "documents")) < (
        len(DUPLICATE_HEAVY_ROWS) / 2,
    )
    written_rows = [
        row[1:] for row in values(token_files.documents(), "start", "doc_id", "ids")
    ]
    assert written_rows == [
        (doc_id, token_ids_to_bytes(token_ids(text, 2)))
        for doc_id, text, _ in DUPLICATE_HEAVY_ROWS
    ]


def test_global_row_number_orders_by_code_point_with_nulls_last(spark):
    names = [*sorted(["", "Z", "a", "é", "\uffff", "😀", *map(str, range(200))]), None]
    sources_df = make_df(spark, "source string", [(name,) for name in reversed(names)])
    numbered_df = with_global_row_number(
        sources_df, F.isnull("source"), F.col("source")
    )
    assert values(numbered_df, "place", "source") == list(enumerate(names))
