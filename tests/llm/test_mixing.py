"""Tests for weighted per-source targets and the Pareto sampling used to reach them."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_uniform,
    random_text,
    words,
)
from tests.support.frames import make_df, values
from tests.support.plans import shuffled
from therapyflow.llm.documents import uniform
from therapyflow.llm.mixing import SourceMix
from therapyflow.sources.scratch import materialize

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget_ratio: float) -> dict:
    """Cap targets at twice the source size, redistributing the excess until none exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source for source in uncapped_weights if targets[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        capped_targets |= {source: 2.0 * sizes[source] for source in over_cap}


def reference_mix(rows: list[tuple], weights: dict, budget_ratio: float) -> list[tuple]:
    """Return the expected (id, size, sampled word count, source target) for each row."""
    docs_by_source = {
        source: [(r[0], len(words(r[1]))) for r in rows if r[2] == source]
        for source in weights
    }
    sizes = {
        source: sum(size for _, size in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    result = []
    for source, target in reference_targets(sizes, weights, budget_ratio).items():
        full_copies, remainder = divmod(target, max(sizes[source], 1))
        scale = remainder / max(sum(size**1.5 for _, size in docs_by_source[source]), 1)
        ranked = []
        for doc_id, size in docs_by_source[source]:
            typed_id = None if doc_id is None else np.int64(doc_id)
            draw = reference_uniform(np.int32(0), typed_id, np.int64(size))
            inclusion_prob = scale * size**0.5
            odds_ratio = (
                draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
                if inclusion_prob
                else math.inf
            )
            ranked.append(((max(odds_ratio, 0), draw), doc_id, size))
        cumulative_size = 0
        for _, doc_id, size in sorted(ranked, key=lambda entry: entry[0]):
            result.append(
                (
                    doc_id,
                    size,
                    size * int(full_copies + (cumulative_size + size / 2 < remainder)),
                    target,
                )
            )
            cumulative_size += size
    return sort_rows(result)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "small": 10,
        "middle": 30,
        None: 200,
        "large": 150,
        "unweighted": 10,
        "empty": 0,
    }
    rows = [
        (10 * i, random_text(i, size), source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    weights = [("small", 4), ("middle", 0.5), ("middle", 0.5), (None, 3), ("large", 1)]
    weights += [("empty", 9), ("absent", 5)]
    plan = SourceMix(make_df(spark, WEIGHTS_SCHEMA, weights), 1.2).plan(
        documents(spark, rows)
    )
    assert values(plan, "doc_id", "source_size", "target", "taken") == [
        (0, 10, 20.0, 20),
        (10, 30, 60.0, 60),
        (20, 200, 300.0, 200),
        (30, 150, 100.0, 150),
        (40, 10, 0.0, 0),
        (50, 0, 0.0, 0),
    ]


def test_samples_top_rows_by_pareto_rank(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + id % 3 AS quality"
    )
    mix = SourceMix(
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1)]),
        1.5,
        size=F.lit(1),
        preference=F.col("quality"),
    )
    draw = uniform(F.lit(0), "doc_id", "size")
    actual = values(mix.plan(docs).select("doc_id", "copies", draw))

    def pareto_sort_key(row: tuple) -> float:
        inclusion_prob = (1 + row[0] % 3) / 4
        return row[2] / (1 - row[2]) / (inclusion_prob / (1 - inclusion_prob))

    assert [copies for _, copies, _ in sorted(actual, key=pareto_sort_key)] == [
        2
    ] * 3000 + [1] * 3000
    sampled_by_quality = Counter(
        1 + doc_id % 3 for doc_id, copies, _ in actual if copies == 2
    )
    assert sampled_by_quality == pytest.approx({1: 500, 2: 1000, 3: 1500}, abs=60)


def test_mix_is_within_half_a_document_of_target_on_edge_cases(spark, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, random_text(seed, 1 + seed % 50), "c") for seed in range(900)
    ]
    docs = documents(spark, rows)
    weights = {None: 1, "a": 1, "b": 5, "c": 3}
    mix = SourceMix(make_df(spark, WEIGHTS_SCHEMA, list(weights.items())), 1.1)
    plan = mix.plan(docs).collect()
    actual = sort_rows((row.doc_id, row.size, row.taken, row.target) for row in plan)
    assert actual == list(map(pytest.approx, reference_mix(rows, weights, 1.1)))
    assert sorted(row.size for row in plan) == sorted(
        len(words(row[1])) for row in rows
    )
    for source in (None, "a", "b", "c"):
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )

    mixed_df = mix.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id")) == expected_copies
    )
    assert max(row.copies for row in plan) == 2


def test_mixing_does_not_shuffle_texts(spark):
    rows = [
        (seed, random_text(seed, 500 + seed), "abc"[seed % 3]) for seed in range(600)
    ]
    weights = {"a": 1, "b": 2, "c": 3}
    docs = materialize(documents(spark, rows), "documents")
    with shuffled(spark) as shuffle_metrics:
        mixed_rows = (
            SourceMix(make_df(spark, WEIGHTS_SCHEMA, list(weights.items())), 1.2)
            .apply(docs)
            .collect()
        )
    assert shuffle_metrics["bytes"] < sum(len(text) for _, text, _ in rows) / 5
    expected = reference_mix(rows, weights, 1.2)
    expected_copies = Counter(
        {doc_id: sampled_words // size for doc_id, size, sampled_words, _ in expected}
    )
    assert Counter(row.doc_id for row in mixed_rows) == expected_copies
