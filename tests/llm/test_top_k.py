"""Tests for pruned top-k inner product search against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.frames import make_df, values
from therapyflow.llm import top_k
from therapyflow.llm.top_k import INT64_MAX, NormIndex
from therapyflow.sources.scratch import scratch_scope

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings_df(spark, rows: list[tuple], element_type: str = "long"):
    extra_columns = dict.fromkeys(
        ["row", "vector", "length", "shard", "query", "cell"], F.lit("extra")
    )
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).withColumns(extra_columns)


def reference_top_k(
    queries: list, rows: list, k: int, skip_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [row for row in rows if row[0] != query_id or not skip_own]
        scores = (sum(a * b for a, b in zip(query, vector)) for _, vector in candidates)
        ranked = sorted(
            (-max(-INT64_MAX, min(s, INT64_MAX)), row[0])
            for s, row in zip(scores, candidates)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def assert_single_task_top_k(queries: np.ndarray, vectors: np.ndarray, k: int) -> None:
    def make_table(matrix: np.ndarray, **extra_columns) -> pa.Table:
        vector_columns = {
            "vector": list(matrix),
            "length": np.linalg.norm(matrix, axis=1),
        }
        return pa.table({"vec_id": range(len(matrix))} | vector_columns | extra_columns)

    nulls = pa.nulls(len(queries), pa.int64())
    query_table = make_table(
        queries, query=range(len(queries)), floor=nulls, floor_id=nulls
    )
    actual = top_k._search_shard(
        query_table, make_table(vectors), k, is_integral=True, skip_own=False
    )
    scores = queries @ vectors.T
    top_indices = np.argsort(-scores, kind="stable")[:, :k]
    assert actual["vec_id"].tolist() == top_indices.ravel().tolist()
    assert (
        actual["score"].tolist()
        == np.take_along_axis(scores, top_indices, 1).ravel().tolist()
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.sampled_from([1, 3, 100]),
    st.integers(1, 9),
)
def test_pruned_search_is_exact_with_ties_and_zeros(seed, dim, max_abs, k):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (700, dim))
    assert_single_task_top_k(vectors[:40], vectors[20:], k)


@pytest.fixture
def work(monkeypatch):
    """Count query-vector pairs in searched buckets, and pairs entering and passing coordinate pruning."""
    pair_counts = Counter()
    original_matches = top_k._bucket_matches
    original_candidates = top_k._coordinate_candidates

    def count_matches(queries, thresholds, bucket):
        pair_counts["in reach"] += len(thresholds) * len(bucket.ids)
        return original_matches(queries, thresholds, bucket)

    def count_candidates(queries, bucket, *bounds):
        use_pruning, query_indices, vector_indices = original_candidates(
            queries, bucket, *bounds
        )
        pair_counts.update(
            {
                "by coordinates": use_pruning.sum() * len(bucket.ids),
                "left": len(query_indices),
            }
        )
        return use_pruning, query_indices, vector_indices

    monkeypatch.setattr(top_k, "_bucket_matches", count_matches)
    monkeypatch.setattr(top_k, "_coordinate_candidates", count_candidates)
    return pair_counts


def test_norm_pruning_skips_low_norm_vectors(work):
    rng = np.random.default_rng(0)
    vectors = (
        100 * rng.normal(size=(20_000, 32)) * rng.lognormal(size=(20_000, 1))
    ).astype(int)
    assert_single_task_top_k(vectors[:100], vectors, 5)
    assert work["in reach"] < 0.1 * 100 * 20_000


def test_coordinate_pruning_filters_equal_norm_vectors(work):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(200, 32))[rng.integers(200, size=20_000)]
    directions += 0.02 * rng.normal(size=directions.shape)
    vectors = (1000 * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(
        int
    )
    assert_single_task_top_k(vectors[:100], vectors, 5)
    assert work["by coordinates"] > work["in reach"] / 2
    assert work["left"] < 0.02 * work["by coordinates"]


def test_partial_products_prune_candidates_within_coordinate_bounds():
    vectors = np.random.default_rng(0).normal(size=(2000, 6))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    bucket = top_k._Vectors(np.arange(2000), np.ones(2000), vectors)
    bounds = np.full(200, 0.95), np.full(200, 2000)
    use_pruning, *pairs = top_k._coordinate_candidates(bucket[:200], bucket, *bounds)
    matches = set(
        zip(*np.nonzero((vectors[:200] @ vectors.T >= 0.95) & use_pruning[:, None]))
    )
    assert use_pruning.mean() > 0.5 and matches <= set(zip(*pairs))
    assert len(pairs[0]) < 3 * len(matches)


def test_search_matches_reference_across_shard_waves_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "SHARD_BYTES", 4000)
    monkeypatch.setattr(top_k, "BLOCK_BYTES", 4000)
    rng = random.Random(0)
    rows = [
        (i, [rng.randint(-9, 9) * (1 + i % 4) for _ in range(5)]) for i in range(600)
    ]
    rows += [(i, [20, 20, 0, 0, -20]) for i in range(-300, 0)]
    index = NormIndex.of(make_embeddings_df(spark, rows))
    assert index.shards > 1 + top_k.WAVE_GROWTH
    assert max(values(index.vectors.groupBy("shard").count(), "count")) < (100,)
    assert values(
        index.search(make_embeddings_df(spark, rows[::9]), 5)
    ) == reference_top_k(rows[::9], rows, 5)


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_handles_edge_case_rows(spark, skip_own):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-5]),
        (2, []),
        (3, [0, 0, 0]),
        (2**62, [1, 1, 7]),
    ]
    valid_rows += [
        (4, [2**30 + 1, 1]),
        (5, [2**30 + 1, 0]),
        (6, [2**62, 2**62]),
        (7, [-(2**62)]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (8, None), (9, [1, None]), (None, [9, 9])]
    )
    result_df = NormIndex.of(df).search(df, 20, skip_own=skip_own)
    assert values(result_df) == reference_top_k(valid_rows, valid_rows, 20, skip_own)


def test_float_vectors_produce_double_scores(spark):
    valid_rows = [
        (1, [0.5, 0.25]),
        (2, [-1.5, 2.0]),
        (3, [0.5, 0.25]),
        (4, [0.125, -8.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (5, [NAN, 1.0]), (6, [1.0, -INFINITY])], "float"
    )
    result_df = NormIndex.of(df).search(df, 2)
    assert dict(result_df.dtypes)["score"] == "double" and values(
        result_df
    ) == reference_top_k(valid_rows, valid_rows, 2)


def test_search_handles_empty_and_single_vector_inputs(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(1, [1])])
    for vectors, queries in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert values(NormIndex.of(vectors).search(queries, 3)) == []
    with pytest.raises(ValueError, match="k must"):
        NormIndex.of(single_df).search(single_df, 0)


@pytest.mark.parametrize(
    "rows", [[], [(1, [3, 4]), (2, [-1, 9]), (3, [3, 4]), (4, [0, 0])]]
)
def test_saved_index_loads_after_scratch_table_cleanup(spark, tmp_path, rows):
    with pytest.raises(Exception, match="_commit.json"):
        NormIndex.load(spark, str(tmp_path))
    with scratch_scope():
        NormIndex.of(make_embeddings_df(spark, rows)).save(str(tmp_path))
    queries = [(1, [1, 1]), (9, [-2, 0])]
    result_df = NormIndex.load(spark, str(tmp_path)).search(
        make_embeddings_df(spark, queries), 2
    )
    assert values(result_df) == reference_top_k(queries, rows, 2)
