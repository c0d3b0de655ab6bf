"""Quality rules on repetition within a text, measured with a word-level suffix array.

Suffixes with a common prefix are adjacent in the array, and each longest common prefix (LCP)
interval corresponds to a repeated phrase. The deepest interval containing a suffix gives the
longest repeat starting at that word. A repeat is maximal if it cannot be extended to the left. The
rules limit the longest repeat and the fraction of the text covered by maximal repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.documents import unnest_columns, nest_columns
from therapyflow.llm.text import Runs, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, covered_fraction double, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words, which are compared verbatim.

    The base rules require at least `min_words` words, with at most `max_window_percent` of them in
    a repeated phrase of `window_words`. In addition, repeats of at least `min_repeat` words may
    cover at most `max_covered_fraction` of the word characters, and none may exceed `max_repeat`.
    """

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    min_repeat: int = 3
    max_covered_fraction: float = 0.5
    max_repeat: int = 200


def _sort_suffixes(keys: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size, prefix_length = len(keys), 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.full(size + 1, -1, np.int32)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (size + 1)
            + rank[suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _find_first_mismatches(
    padded_keys: np.ndarray, starts: np.ndarray, other_starts: np.ndarray
) -> np.ndarray:
    """Return the index where each suffix in `starts` first differs from its pair in `other_starts`.

    The comparison window doubles each round, capped so that the combined size of all windows never
    exceeds the number of keys.
    """
    ends = starts.copy()
    shifts = other_starts - starts
    pending, width = np.arange(len(starts)), 1
    while len(pending):
        window = ends[pending, None] + np.arange(width)
        other_keys = padded_keys.take(window + shifts[pending, None], mode="clip")
        matches = padded_keys.take(window, mode="clip") == other_keys
        all_match = matches.all(axis=1)
        ends[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending = pending[all_match]
        width = min(2 * width, len(padded_keys) // max(len(pending), 1))
    return ends


def build_suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative `keys` and each suffix's LCP with its predecessor.

    If two adjacent suffixes are preceded by the same key, their common prefix ends at the same
    index as that of the suffixes one key longer. Only the remaining pairs are compared, which takes
    O(n log n) time (Kärkkäinen, Manzini and Puglisi, 2009) and O(n) memory.
    """
    suffix_array = _sort_suffixes(keys)
    padded_keys = np.append(keys, -1)
    same_first_key = np.flatnonzero(np.diff(keys[suffix_array]) == 0)
    previous = suffix_array[same_first_key]
    current = suffix_array[same_first_key + 1]
    irreducible = np.flatnonzero(padded_keys[previous - 1] != padded_keys[current - 1])
    ends = np.arange(len(keys))
    ends[current[irreducible]] = _find_first_mismatches(
        padded_keys, current[irreducible] + 1, previous[irreducible] + 1
    )
    return suffix_array, np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _longest_repeat_lengths(word_ids: np.ndarray, text_runs: Runs) -> np.ndarray:
    """Return the length of the longest phrase starting at each word that repeats within its text.

    The same word gets a different key in each text, so one suffix array covers the whole batch.
    """
    suffix_array, lcp = build_suffix_array(text_runs.owner * len(word_ids) + word_ids)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths


def _coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of covered words, given the length of the phrase starting at each word."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def _mask_to_spans(is_covered: np.ndarray, text_runs: Runs) -> pa.ListArray:
    continues_span = is_covered & np.roll(is_covered, 1) & (text_runs.place > 0)
    is_start = is_covered & ~continues_span
    is_end = is_covered & ~np.roll(continues_span, -1)
    bounds = [text_runs.place[is_start], text_runs.place[is_end] + 1]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return Runs.of_sizes(text_runs.sums(is_start)).lists(spans)


def _count_duplicate_lines(batch: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(batch, "\n")
    lines = line_lists.flatten()
    text_runs = Runs.of_sizes(pc.list_value_length(line_lists).to_numpy())
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = text_runs.owner * len(lines) + lines.dictionary_encode().indices.to_numpy()
    return text_runs.sums(is_nonblank & pd.Index(keys).duplicated())


def _compute_batch_metrics(
    batch: pa.Array, rules: RepetitionRules
) -> tasks.ColumnBatch:
    words, text_runs = split_words(batch)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    char_counts = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    symbol_counts = pc.count_substring_regex(
        words.dictionary, SYMBOL_PATTERN
    ).to_numpy()[word_ids]

    repeat_lengths = _longest_repeat_lengths(word_ids, text_runs)
    maximal_lengths = np.where(
        repeat_lengths >= np.roll(repeat_lengths, 1), repeat_lengths, 0
    )
    is_covered = _coverage_mask(
        np.where(maximal_lengths >= rules.min_repeat, maximal_lengths, 0)
    )
    in_repeated_window = _coverage_mask(
        np.where(maximal_lengths >= rules.window_words, maximal_lengths, 0)
    )
    longest_repeat = np.zeros(len(batch), np.int64)
    np.maximum.at(longest_repeat, text_runs.owner, maximal_lengths)
    word_chars = text_runs.sums(char_counts)
    return {
        "n_words": text_runs.sizes,
        "word_chars": word_chars,
        "n_symbols": text_runs.sums(symbol_counts),
        "n_dup_lines": _count_duplicate_lines(batch),
        "n_repeat_words": text_runs.sums(in_repeated_window),
        "longest_repeat": longest_repeat,
        "covered_fraction": text_runs.sums(char_counts * is_covered)
        / np.maximum(word_chars, 1),
        "spans": _mask_to_spans(is_covered, text_runs),
    }


def _with_metrics(docs: DataFrame, rules: RepetitionRules) -> DataFrame:
    metrics = tasks.text_metrics_column(
        docs.sparkSession, partial(_compute_batch_metrics, rules=rules), METRICS_SCHEMA
    )
    return nest_columns(docs, found=metrics).select("row", "found.*")


def _build_verdict_columns(rules: RepetitionRules) -> dict[str, Column]:
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat
    )
    return {"base_failed": base_failed, "kept": ~base_failed & within_limits}


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the `base_failed` and `kept` flags, without a shuffle.

    `word_chars` counts code points in words, `n_symbols` counts matches of `SYMBOL_PATTERN`, and
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `spans` is the union of the
    repeats as zero-based, half-open word ranges. Occurrences may overlap, and the first occurrence
    is included.

    Each row is evaluated independently of its id. A null or empty text has zero metrics and fails.
    A task needs about 100 bytes per word of its longest text, however repetitive that text is.
    """
    metrics_df = _with_metrics(docs, rules)
    metric_cols = {name: F.col(name) for name in metrics_df.columns[1:]}
    return unnest_columns(metrics_df, **metric_cols, **_build_verdict_columns(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of `docs` that pass the repetition rules."""
    return unnest_columns(
        _with_metrics(docs, rules).where(_build_verdict_columns(rules)["kept"])
    )
