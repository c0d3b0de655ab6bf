"""Tests for the distributed suffix tree against a dict-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    make_doc_rows,
    sort_rows,
    words,
)
from tests.support.frames import values
from therapyflow.llm import suffix_tree, tree_branches, tree_trunk
from therapyflow.llm.routing import Routes
from therapyflow.llm.suffix_tree import SuffixTreeModel
from therapyflow.sources.scratch import scratch_scope

END_TOKEN = " "
DEPTH, TRUNK_SHARE, MIN_DIVERGENCE = 3, 2e-4, 3.0


def context_token_pairs(text: str | None) -> list[tuple[tuple, str]]:
    tokens = [END_TOKEN] * DEPTH + words(lower(text)) + [END_TOKEN]
    return [
        (tuple(tokens[i - DEPTH : i]), tokens[i]) for i in range(DEPTH, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None]) -> None:
        self.counts = defaultdict(Counter)
        for history, token in (
            pair for text in texts for pair in context_token_pairs(text)
        ):
            for start in range(DEPTH + 1):
                self.counts[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        self.states = {()} | set(filter(self.is_retained, self.counts))

    def is_retained(self, context: tuple) -> bool:
        gains = (
            count
            * math.log(
                self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            )
            for token, count in self.counts[context].items()
        )
        return self.totals[context] > 1 and sum(gains) >= MIN_DIVERGENCE

    def chance(self, token: str, context: tuple, held_out: int = 0) -> float:
        count = self.counts[context][token] - held_out
        total = self.totals[context] - held_out
        if not context:
            return (count + 1) / (total + len(self.counts[()]) + 1)
        num_distinct = len(self.counts[context]) - (held_out and not count)
        backoff_context = context[1:] if held_out else self.state(context[1:])
        return (
            max(count - 1, 0)
            + num_distinct * self.chance(token, backoff_context, held_out)
        ) / total

    def state(self, history: tuple) -> tuple:
        return history if history in self.states else self.state(history[1:])

    def sums(self, texts: list[str | None]) -> tuple:
        pairs = [pair for text in texts for pair in context_token_pairs(text)]
        states = [self.state(history) for history, _ in pairs]
        tokens = [token for _, token in pairs]
        return (
            len(tokens),
            sum(token in self.counts[()] for token in tokens),
            sum(math.log10(self.chance(token, ())) for token in tokens),
            sum(map(math.log10, map(self.chance, tokens, states))),
        )


def phrases(seed: int) -> str:
    """Generate text in which the word after 'of' or 'of the' depends on the preceding word."""
    rng = random.Random(seed)
    fixed_phrases = ["Cup of tea", "piece of cake", "top of the hill", "end of the day"]
    return " ".join(
        rng.choice([*fixed_phrases, f"w{rng.randrange(400)}"]) for _ in range(30)
    )


def assert_scores_match_reference(
    spark, model: SuffixTreeModel, reference: ReferenceSuffixTree, rows: list[tuple]
) -> list:
    actual = values(model.score(documents(spark, rows)))
    expected = sort_rows((doc_id, *reference.sums([text])) for doc_id, text, _ in rows)
    assert actual == list(map(pytest.approx, expected))
    return actual


@pytest.mark.parametrize("trunk_share", [TRUNK_SHARE, 0.1, 1.0])
def test_scores_match_reference_tree(spark, trunk_share):
    train_rows = make_doc_rows([phrases(seed) for seed in range(80)]) + EDGE_CASE_ROWS
    reference = ReferenceSuffixTree([text for _, text, _ in train_rows])
    assert {("of",), ("cup", "of"), ("top", "of", "the")} < reference.states
    assert ("tea", "cup", "of") not in reference.states
    vocabulary = [*reference.counts[()], "unknown"]
    assert sum(
        reference.chance(token, ("of", "the")) for token in vocabulary
    ) == pytest.approx(1)

    docs = documents(spark, train_rows).repartition(3)
    model = SuffixTreeModel.train(docs, DEPTH, trunk_share, MIN_DIVERGENCE)
    assert model.train_tokens == reference.totals[()]
    assert model.states == len(reference.states) - 1

    reordered_text = " ".join(sorted(words(phrases(500))))
    rows = (
        make_doc_rows([phrases(500), reordered_text, "never seen"], first=500)
        + EDGE_CASE_ROWS
    )
    scores = {
        doc_id: sums
        for doc_id, *sums in assert_scores_match_reference(
            spark, model, reference, rows
        )
    }
    assert scores[500][3] > scores[500][2] > scores[501][3]


def test_retains_rare_context_when_training_spans_multiple_task_waves(
    spark, monkeypatch
):
    texts = [phrases(seed) for seed in range(6000)] + ["hocus pocus"] * 3
    reference = ReferenceSuffixTree(texts)
    assert ("hocus",) in reference.states and reference.totals[
        ("hocus",)
    ] < 1e-5 * reference.totals[()]

    num_routes = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(suffix_tree, "ROUTE_BYTES", sum(map(len, texts)) // num_routes)
    model = SuffixTreeModel.train(documents(spark, make_doc_rows(texts)), DEPTH)

    unseen_texts = ["hocus pocus", "hocus tea", *map(phrases, range(7000, 7040))]
    monkeypatch.setattr(
        suffix_tree, "ROUTE_BYTES", sum(map(len, unseen_texts)) // (2 * num_routes)
    )
    assert_scores_match_reference(spark, model, reference, make_doc_rows(unseen_texts))
    assert model.states == len(reference.states) - 1


def test_skewed_branch_is_split_across_buckets_by_earlier_tokens(spark):
    texts = [f"a{i % 300} hub b{i % 300}" for i in range(1500)]
    reference = ReferenceSuffixTree(texts)
    model = SuffixTreeModel.train(
        documents(spark, make_doc_rows(texts)), DEPTH, trunk_share=1.0
    )
    tokens = tree_trunk.TokenBatch(pa.array(texts), DEPTH)
    trunk = replace(model.frequent.trunk, depth=DEPTH)
    num_buckets = suffix_tree.BRANCH_BUCKETS_PER_ROUTE * model.buckets
    emitted = tree_branches._emit_training_steps(
        tokens, tokens.places, trunk, num_buckets
    )
    bucket_sizes = [
        len(np.frombuffer(row, np.uint64)) for row in emitted["token"].to_pylist()
    ]
    assert ("a7", "hub") in reference.states and model.states == len(
        reference.states
    ) - 1
    assert max(bucket_sizes) < reference.totals[("hub",)] / 2
    assert_scores_match_reference(
        spark, model, reference, make_doc_rows(["a7 hub b7", "a7 hub b8", "hub b7"])
    )


def test_terms_with_common_suffix_are_balanced_across_buckets(spark):
    texts = [f"a{i % 400} bye" for i in range(2400)] + ["bye now " * 2000]
    model = SuffixTreeModel.train(
        documents(spark, make_doc_rows(texts)), DEPTH, trunk_share=1.0
    )
    sizes = [len(row.gram) for row in model.terms.collect()]
    assert max(sizes) < 1.5 * sum(sizes) / model.buckets
    assert_scores_match_reference(
        spark,
        model,
        ReferenceSuffixTree(texts),
        make_doc_rows(["a7 bye", "a7 bye now", "bye"]),
    )


@pytest.mark.parametrize("max_depth", [1, 5])
def test_probabilities_of_all_texts_sum_to_one(spark, max_depth):
    train_texts = ["", "a", "a b", "b a"] * 50 + ["b"] * 9
    model = SuffixTreeModel.train(
        documents(spark, make_doc_rows(train_texts)), max_depth, 0.1
    )
    texts = [
        " ".join(text) for size in range(9) for text in product("ab?", repeat=size)
    ]
    scores = values(model.score(documents(spark, make_doc_rows(texts))), "score")
    assert 0.999 < sum(10**score for (score,) in scores) < 1 + 1e-9


def test_trunk_node_limit_and_text_chunking_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(tree_trunk, "MAX_NODES", 5)
    texts = [
        *map(phrases, range(50)),
        "tick tock " * (tree_trunk.MAX_CHUNK_TOKENS // 2 + 9),
    ]
    model = SuffixTreeModel.train(documents(spark, make_doc_rows(texts)), DEPTH)
    assert len(model.frequent.trunk.contexts) == 1 + 5
    assert_scores_match_reference(
        spark, model, ReferenceSuffixTree(texts), make_doc_rows(texts[-3:])
    )


def test_hot_token_is_salted_across_routes_in_proportion_to_frequency(spark):
    texts = [f"hot hot w{i} v{i} u{i}" for i in range(3000)]
    routes = Routes.balanced(
        documents(spark, make_doc_rows(texts)), tree_trunk.token_hashes, 20, 40
    )
    tokens = tree_trunk.token_hashes(pa.array(texts))
    salts = np.random.default_rng(0).integers(-(2**62), 2**62, len(tokens))
    route_counts = Counter(routes.route(tokens, salts).tolist())
    assert max(route_counts.values()) < 1.5 * len(tokens) / 40
    replicated_rows = values(
        routes.serve(spark.range(20).selectExpr("id", "id AS bucket")), "route", "id"
    )
    assert replicated_rows == [(route, route % 20) for route in sorted(route_counts)]


@pytest.mark.parametrize("options", [{}, {"trunk_share": 0.1}])
def test_saved_model_loads_after_scratch_table_cleanup(spark, tmp_path, options):
    unseen_df = documents(spark, make_doc_rows([phrases(500), "never seen", None]))
    with scratch_scope():
        docs = documents(spark, make_doc_rows(list(map(phrases, range(40)))))
        model = SuffixTreeModel.train(docs, **options)
        expected = values(model.score(unseen_df))
        model.save(str(tmp_path))
    loaded = SuffixTreeModel.load(spark, str(tmp_path))
    assert loaded.train_tokens == model.train_tokens
    assert values(loaded.score(unseen_df)) == list(map(pytest.approx, expected))


def test_load_rejects_uncommitted_model(spark, tmp_path):
    with pytest.raises(Exception, match="_commit.json"):
        SuffixTreeModel.load(spark, str(tmp_path))


def test_empty_corpus_yields_empty_vocabulary(spark):
    model = SuffixTreeModel.train(documents(spark, []))
    scores = model.score(documents(spark, [(1, "two words"), (2, None)]))
    assert values(scores) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert model.train_tokens == 0 and model.score(documents(spark, [])).isEmpty()


@given(st.lists(st.tuples(st.sampled_from([0, 2**63, 2**64 - 8]), st.integers(0, 7))))
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(parts):
    hashes = np.array([high + low for high, low in parts], np.uint64)
    codes, unique_indices = tree_trunk.factorize_hashes(hashes)
    assert hashes[unique_indices].tolist() == sorted(set(hashes.tolist()))
    assert hashes[unique_indices[codes]].tolist() == hashes.tolist()
