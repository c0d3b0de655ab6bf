"""Test the run-length grammar and run detection against brute-force pairwise word comparison."""

import hashlib
import os
import random
import tracemalloc
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    sort_rows,
    random_text,
    words,
)
from tests.support.frames import values
from therapyflow.llm import periodic_runs
from therapyflow.llm.periodic_runs import (
    BACKWARD,
    FORWARD,
    RunLengthGrammar,
    RunThresholds,
)
from therapyflow.llm.queries import run_digests

REPEATED_PHRASES_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 7)), max_size=5
)


def expand_phrases(repeated_phrases: list[tuple[list[int], int]]) -> list[int]:
    return [
        symbol for phrase, repeats in repeated_phrases for symbol in phrase * repeats
    ]


def reference_runs(
    found: list[str], limits: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(found, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(found) // limits.min_repeats + 1):
        match_positions = np.flatnonzero(
            word_ids[:-period] == word_ids[period:]
        ).tolist()
        for _, consecutive_matches in groupby(
            enumerate(match_positions), lambda pair: pair[1] - pair[0]
        ):
            (_, start), *rest = consecutive_matches
            length = len(rest) + 1 + period
            if length >= max(limits.min_words, limits.min_repeats * period):
                run = found[start : start + length]
                if not any(
                    run[:-shorter_period] == run[shorter_period:]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_collapsed(found: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(found) if i not in dropped_positions)


def reference_digests(found: list[str]) -> tuple:
    runs = reference_runs(found)
    longest_run = min(runs, key=lambda run: -run[1], default=(None,) * 3)
    exponent = 1000 * longest_run[1] // longest_run[2] if runs else None
    hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), plain_collapsed(
        found, runs
    )
    return (
        len(runs),
        *longest_run,
        exponent,
        *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
    )


@settings(deadline=None, database=None)
@given(REPEATED_PHRASES_STRATEGY)
def test_longest_common_extensions_match_reference_in_both_directions(repeated_phrases):
    symbols = [3, *expand_phrases(repeated_phrases), 4]
    pairs = list(permutations(range(len(symbols)), 2))
    grammar = RunLengthGrammar(np.array(symbols))
    for direction in (FORWARD, BACKWARD):
        slice_pairs = ([symbols[start::direction] for start in pair] for pair in pairs)
        actual = grammar.extensions(*np.array(pairs).T, direction)
        assert actual.tolist() == [
            len(os.path.commonprefix(pair)) for pair in slice_pairs
        ]


def test_grammar_has_bounded_depth_and_linear_size():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 100_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    layers = RunLengthGrammar(np.array([2, *fibonacci, 3])).layers
    assert len(layers) < 100 and sum(len(layer.symbols) for layer in layers) < 10 * len(
        fibonacci
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(REPEATED_PHRASES_STRATEGY, st.integers(1, 5)), min_size=1, max_size=4
    ),
    st.booleans(),
)
def test_finds_all_runs_without_crossing_document_boundaries(texts, include_squares):
    thresholds = RunThresholds(1, 2) if include_squares else RunThresholds()
    texts = [
        list(map(str, expand_phrases(repeated_phrases) * repeats))
        for repeated_phrases, repeats in texts
    ]
    metrics = periodic_runs._compute_batch_metrics(
        pa.array(map(" ".join, texts)), thresholds
    )
    expected = [reference_runs(text, thresholds) for text in texts]
    assert [
        [tuple(run.values()) for run in runs] for runs in metrics["runs"].to_pylist()
    ] == expected
    assert metrics["collapsed"].to_pylist() == list(
        map(plain_collapsed, texts, expected)
    )


def test_handles_thresholds_nested_runs_and_ties(spark):
    cases = [
        ("a " * 5, [], "a a a a a"),
        ("x " + "a " * 6 + "A", [(1, 6, 1)], "x a A"),
        ("a b " * 3 + "a", [], "a b a b a b a"),
        ("a\tb\n" * 4 + "a c", [(0, 9, 2)], "a b c"),
        ("a " * 6 + "b " * 6, [(0, 6, 1), (6, 6, 1)], "a b"),
        (
            "a a a a a a b " * 4,
            [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)],
            "a b",
        ),
        (None, [], ""),
    ]
    docs = documents(spark, make_doc_rows([text for text, *_ in cases], first=0))
    actual = values(
        periodic_runs.find_runs(docs), "doc_id", "runs", "collapsed", "found"
    )
    assert actual == [(doc_id, *case[1:], "extra") for doc_id, case in enumerate(cases)]
    collapsed_df = periodic_runs.collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    expected = [
        collapsed_text if runs else text for text, runs, collapsed_text in cases
    ]
    assert values(collapsed_df, "doc_id", "text") == list(enumerate(expected))


def test_digests_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(seed, 9)} " + f"{random_text(seed, seed % 9, 2)} " * 7
        for seed in range(60)
    ]
    texts += [" ".join(rng.choices("ab", [5, 1], k=200)) for _ in range(20)]
    rows = EDGE_CASE_ROWS + make_doc_rows(texts)
    expected = sort_rows(
        (doc_id, *reference_digests(words(text))) for doc_id, text, _ in rows
    )
    assert values(run_digests(documents(spark, rows))) == expected
    assert run_digests(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("period", [1, 7, 250_000])
def test_million_word_run_uses_linear_memory(period):
    batch = pa.array([f"{random_text(1, period)} " * (1_000_000 // period)])
    tracemalloc.start()
    (runs,) = periodic_runs._compute_batch_metrics(batch, RunThresholds())[
        "runs"
    ].to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs == [
        {"start": 0, "length": 1_000_000 // period * period, "period": period}
    ]
    assert peak_bytes < 150 * 1_000_000


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="min_repeats"):
        RunThresholds(min_repeats=1)
