"""Detect periodic runs (repeated phrases), as produced by looping generators and broken scrapers.

Recompression (Jeż, 2015) builds a run-length grammar over the words by alternately replacing blocks
of equal symbols and left-right symbol pairs with nonterminals. Equal passages are parsed the same
way except at their ends, so the grammar answers longest common extension (LCE) queries exactly, in
one step per layer and without a suffix array (I, 2017).

In a run of period q, many consecutive words equal the word q positions later. The run must
therefore cover a point of a sampling grid whose stride grows with q, and all periods together need
a harmonic number of points per word. Each matching point is extended both ways to the full run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.documents import unnest_columns, nest_columns
from therapyflow.llm.text import Runs, splitmix64_finalize, split_words

FORWARD, BACKWARD = 1, -1
RUN_COLUMNS = ["start", "length", "period"]
RUN_FIELDS = "start: long, length: long, period: long"
RESULT_SCHEMA = f"n_words long, runs array<struct<{RUN_FIELDS}>>, collapsed string"


@dataclass(frozen=True)
class RunThresholds:
    """A run has at least `min_words` words and repeats its phrase at least `min_repeats` times."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


@dataclass(frozen=True)
class _GrammarLayer:
    """One derivation layer, split at `bounds` into phrases that become the next layer's symbols.

    `positions` arguments have two rows, one for each side of a comparison.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool

    def agree(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions[0]] == self.symbols[positions[1]]

    def phrases(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(positions.astype(np.int32), "right") - 1

    def entrances(self, phrases: np.ndarray, direction: int) -> np.ndarray:
        return (
            self.bounds[phrases]
            if direction == FORWARD
            else self.bounds[phrases + 1] - 1
        )

    def passed(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Advance past matching symbols: by one in a pair layer, or past the nearer block end."""
        steps = self.agree(positions)
        if self.of_blocks:
            block_ends = self.entrances(self.phrases(positions), -direction)
            steps = steps * (np.abs(block_ends - positions).min(axis=0) + 1)
        return positions + direction * steps


class RunLengthGrammar:
    """A run-length grammar for a sequence of non-negative integers, stored as derivation layers.

    The first and last symbols must be unique sentinels so that every comparison terminates.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.layers: list[_GrammarLayer] = []
        self._symbol_count = int(symbols.max()) + 1
        symbols = symbols.astype(np.int32)
        for phase in count(1):
            symbols = self._compressed(
                symbols, symbols[:-1] == symbols[1:], of_blocks=True
            )
            if len(symbols) == 1:
                return
            is_left = (
                splitmix64_finalize(symbols.astype(np.uint64) + (phase << 32)) < 2**63
            )
            symbols = self._compressed(
                symbols, is_left[:-1] & ~is_left[1:], of_blocks=False
            )

    def _compressed(
        self, symbols: np.ndarray, merge_mask: np.ndarray, of_blocks: bool
    ) -> np.ndarray:
        """Merge adjacent symbols into phrases, giving each distinct block or pair a new symbol."""
        if not merge_mask.any():
            return symbols
        bounds = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]])).astype(
            np.int32
        )
        self.layers.append(_GrammarLayer(symbols, bounds, of_blocks))
        compressed = symbols[bounds[:-1]]
        sizes = np.diff(bounds)
        merged_indices = np.flatnonzero(sizes > 1)
        second_keys = (
            sizes[merged_indices] if of_blocks else symbols[bounds[merged_indices] + 1]
        )
        rule_ids, rules = pd.factorize(
            compressed[merged_indices].astype(np.int64) << 32 | second_keys
        )
        compressed[merged_indices] = self._symbol_count + rule_ids
        self._symbol_count += len(rules)
        return compressed

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension in `direction` of each pair of distinct positions.

        Where symbols match, one step aligns both positions to a phrase boundary and the comparison
        continues in the layer above. Where two phrases differ, one step within them locates the
        mismatching symbols.
        """
        positions, stack = np.stack([first, second]), []
        for layer in self.layers:
            is_aligned = (
                positions == layer.entrances(layer.phrases(positions), direction)
            ).all(axis=0)
            layer_positions = np.where(
                is_aligned, positions, layer.passed(positions, direction)
            )
            match_indices = np.flatnonzero(layer.agree(layer_positions))
            stack.append((layer, layer_positions, match_indices))
            positions = layer.phrases(layer_positions[:, match_indices])
            if not len(match_indices):
                break
        for layer, layer_positions, match_indices in reversed(stack):
            layer_positions[:, match_indices] = layer.passed(
                layer.entrances(positions, direction), direction
            )
            positions = layer_positions
        return direction * (positions[0] - first)


def _grid(
    texts: Runs, limits: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the grid's text indices, word positions and periods, per power-of-two period range."""
    max_periods = texts.sizes // limits.min_repeats
    for exponent in range(int(max_periods.max(initial=0)).bit_length()):
        min_period = 2**exponent
        periods_by_text = Runs.of_sizes(
            (max_periods - min_period + 1).clip(0, min_period)
        )
        text_indices = periods_by_text.owner
        periods = min_period + periods_by_text.place
        strides = limits.shortest(periods) - periods
        points = Runs.of_sizes((texts.sizes[text_indices] - periods) // strides)
        text_indices = text_indices[points.owner]
        offsets = (points.place + 1) * strides[points.owner] - 1
        yield text_indices, texts.bounds[text_indices] + offsets, periods[points.owner]


def _find_batch_runs(
    word_ids: np.ndarray, texts: Runs, limits: RunThresholds
) -> np.ndarray:
    """Return all runs as three rows (batch offset, length, period), sorted by offset and period."""
    sentinels = len(word_ids) + np.arange(len(texts.bounds))
    grammar = RunLengthGrammar(np.insert(word_ids, texts.bounds, sentinels))
    runs = np.empty((3, 0), np.int64)
    for text_indices, word_indices, periods in _grid(texts, limits):
        matches = np.flatnonzero(
            word_ids[word_indices] == word_ids[word_indices + periods]
        )
        word_indices, periods, positions = (
            word_indices[matches],
            periods[matches],
            word_indices[matches] + text_indices[matches] + 1,
        )
        backward_lce = grammar.extensions(
            positions - 1, positions + periods - 1, BACKWARD
        )
        forward_lce = grammar.extensions(
            positions + 1, positions + periods + 1, FORWARD
        )
        candidates = np.stack(
            [
                word_indices - backward_lce,
                backward_lce + 1 + periods + forward_lce,
                periods,
            ]
        )
        runs = np.hstack(
            [runs, candidates[:, candidates[1] >= limits.shortest(periods)]]
        )
        # Deduplicate spans, keeping the first: multiples of a period yield the same span later.
        runs = runs[:, ~pd.Index(runs[0] << 32 | runs[1]).duplicated()]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _compute_batch_metrics(batch: pa.Array, limits: RunThresholds) -> tasks.ColumnBatch:
    words, texts = split_words(batch)
    starts, lengths, periods = _find_batch_runs(
        words.dictionary_encode().indices.to_numpy(), texts, limits
    )
    runs_by_text = Runs(starts.searchsorted(texts.bounds))
    runs = pa.StructArray.from_arrays(
        [starts - texts.bounds[runs_by_text.owner], lengths, periods], RUN_COLUMNS
    )
    drop_until = np.zeros(len(words), np.int64)
    np.maximum.at(drop_until, starts + periods, starts + lengths)
    keep_mask = np.maximum.accumulate(drop_until) <= np.arange(len(words))
    retained_words = Runs.of_sizes(texts.sums(keep_mask)).lists(words.filter(keep_mask))
    collapsed = pc.binary_join(retained_words, " ")
    return {
        "n_words": texts.sizes,
        "runs": runs_by_text.lists(runs),
        "collapsed": collapsed,
    }


def _with_metrics(docs: DataFrame, limits: RunThresholds) -> DataFrame:
    metrics = tasks.text_metrics_column(
        docs.sparkSession, partial(_compute_batch_metrics, limits=limits), RESULT_SCHEMA
    )
    return nest_columns(docs, found=metrics).select("row", "found.*")


def find_runs(docs: DataFrame, limits: RunThresholds = RunThresholds()) -> DataFrame:
    """Add `n_words`, all `runs` and the text `collapsed` to one copy of each repeated phrase.

    A run is a maximal periodic span, described by its zero-based word offset `start`, its `length`
    and its smallest `period`. Words are compared without normalisation. Runs may overlap and are
    sorted by start and period. `collapsed` drops the words of each run after its first period and
    joins the remaining words with spaces.

    Rows are processed independently, regardless of id, with no shuffle. A null or empty text has no
    runs and collapses to an empty string. Memory use is proportional to the longest text.
    """
    metrics_df = _with_metrics(docs, limits)
    return unnest_columns(
        metrics_df, **{name: F.col(name) for name in metrics_df.columns[1:]}
    )


def collapse_runs(
    docs: DataFrame, limits: RunThresholds = RunThresholds()
) -> DataFrame:
    """Collapse the runs in each row's `text`. Null texts and texts without runs are unchanged."""
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("row.text"))
    return unnest_columns(_with_metrics(docs, limits), text=text)
