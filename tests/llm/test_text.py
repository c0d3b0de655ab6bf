"""Tests for word splitting, hashing, batching and prefix sums."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, words
from tests.support.frames import make_df, values
from therapyflow.llm import tasks
from therapyflow.llm.ranks import with_exclusive_prefix_sums
from therapyflow.llm.text import hash_words, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1f\x85 é", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    flat_words, runs = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert runs.lists(flat_words).to_pylist() == [words(text) for text in texts]


def test_hash_covers_whole_word_and_ignores_array_position():
    distinct_words = {word for text in EDGE_CASE_TEXTS for word in words(text)}
    distinct_words |= {
        "a" * size + suffix for size in range(40) for suffix in ("", "\x00", "b")
    }
    distinct_words |= {"12345678abcdefgh", "abcdefgh12345678"}
    word_array = pa.array(sorted(distinct_words))
    hashes = hash_words(word_array)
    assert len(set(hashes)) == len(word_array)
    assert np.array_equal(hash_words(word_array[7:]), hashes[7:])
    assert np.array_equal(hash_words(word_array[::-1]), hashes[::-1])


def test_slices_cover_all_rows_and_stay_near_byte_limit():
    sizes = np.array([10, 5000, 0, 0, 300, 300, 300, 300])
    assert list(tasks.slice_by_bytes(sizes, 1000)) == [(0, 1), (1, 6), (6, 8)]
    assert list(tasks.slice_by_bytes(sizes[:0])) == []


def test_prefix_sums_span_blocks_within_each_group(spark):
    rows = [(None, 0.9, 1, 5), (None, 0.1, 2, 7)]
    rows += [("a", 0.5, 4, 1), ("a", 0.5, 3, 2), ("a", 1, 0, 9)]
    totals_df = with_exclusive_prefix_sums(
        make_df(spark, "block string, position double, tie int, weight int", rows),
        *map(F.col, ["block", "position", "tie"]),
        rank=F.lit(1),
        before=F.col("weight"),
    )
    expected = [(0, 2, 3), (1, 1, 7), (2, 0, 0), (3, 0, 0), (4, 1, 2)]
    assert values(totals_df, "tie", "rank", "before") == expected


def test_concurrent_stores_restore_session_config(spark, monkeypatch):
    started, released = ({"first": Event(), "second": Event()} for _ in range(2))

    def blocking_write(_, label: str) -> None:
        started[label].set()
        released[label].wait(30)

    monkeypatch.setattr(tasks, "materialize", blocking_write)
    with ThreadPoolExecutor() as pool:
        futures, conf_values = {}, []
        for label in started:
            futures[label] = pool.submit(tasks.store, spark.range(1), label)
            started[label].wait(30)
        for label in started:
            released[label].set()
            futures[label].result()
            conf_values.append(spark.conf.get(tasks.SHUFFLE_CLEANUP_CONF))
    assert conf_values == ["true", "false"]
