"""Test suffix-array repetition metrics against brute-force n-gram counting."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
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
from therapyflow.llm import repetition
from therapyflow.llm.repetition import (
    drop_repetitive,
    evaluate_repetition,
    build_suffix_array,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_lcp_array_match_reference(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def flag_repeated_words(tokens: list[str], width: int) -> list[bool]:
    ngrams = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    counts = Counter(ngrams)
    is_repeated = [False] * len(tokens)
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            is_repeated[start : start + width] = [True] * width
    return is_repeated


def reference_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = list(filter(words, (text or "").split("\n")))
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    num_repeated = sum(flag_repeated_words(tokens, 5))
    failed = len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def reference_coverage(text: str | None) -> tuple:
    tokens = words(text)
    is_repeated = flag_repeated_words(tokens, 3)
    spans = [
        list(span)
        for is_covered, span in groupby(range(len(tokens)), is_repeated.__getitem__)
        if is_covered
    ]
    covered_chars = sum(len(tokens[i]) for span in spans for i in span)
    return covered_chars / max(len("".join(tokens)), 1), [
        (span[0], span[-1] + 1) for span in spans
    ]


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(0), ["a ", "A ", "é# ", "bb\n", "\n", " "]
    rows = EDGE_CASE_ROWS + make_doc_rows(
        ["".join(rng.choices(fragments, k=size % 70)) for size in range(300)]
    )
    base_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    metrics_df = evaluate_repetition(documents(spark, rows))
    expected = sort_rows(
        (doc_id, *reference_base_metrics(text), *reference_coverage(text))
        for doc_id, text, _ in rows
    )
    assert (
        values(metrics_df, "doc_id", *base_columns, "covered_fraction", "spans")
        == expected
    )


def test_rejects_documents_just_past_each_threshold(spark):
    def make_text_with_repeat(phrase_length: int, num_filler_words: int) -> str:
        return f"{random_text(1, phrase_length)} between {random_text(1, phrase_length)} {random_text(2, num_filler_words - 1)}"

    short_repeats = " ".join(f"buy it now {i}" for i in range(9))
    cases = [
        (random_text(1, 10), 0, False, True),
        (random_text(1, 9), 0, True, False),
        (make_text_with_repeat(5, 40), 5, False, True),
        (make_text_with_repeat(5, 39), 5, True, False),
        (make_text_with_repeat(200, 3000), 200, False, True),
        (make_text_with_repeat(201, 3000), 201, False, False),
        (short_repeats, 3, False, False),
        ("la " * 3000, 2999, True, False),
        (None, 0, True, False),
    ]
    docs = documents(spark, make_doc_rows([text for text, *_ in cases], first=0))
    actual = values(
        evaluate_repetition(docs), "doc_id", "longest_repeat", "base_failed", "kept"
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "kept") == [
        (0, "extra"),
        (2, "extra"),
        (4, "extra"),
    ]


def test_millions_of_identical_words_use_linear_memory():
    num_words = 3_000_000
    batch = pa.array(["la " * num_words])
    tracemalloc.start()
    metrics = repetition._compute_batch_metrics(batch, repetition.RepetitionRules())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (metrics["n_repeat_words"][0], metrics["longest_repeat"][0]) == (
        num_words,
        num_words - 1,
    )
    assert peak_bytes < 100 * num_words
