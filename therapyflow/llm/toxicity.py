"""Detect toxic passages as maximal-scoring segments.

Each word is scored by its log-odds of appearing in a toxic versus a clean text, under a Dirichlet
prior (Monroe, Colaresi and Quinn, 2008). A linear scan finds all maximal segments of these scores
(Ruzzo and Tompa, 1999). A random text of n words is expected to have E = K * n * exp(-rate * score)
segments with at least a given score (Karlin and Altschul, 1990), so its maximum segment score
follows a Gumbel distribution. K and the rate are fitted on out-of-fold scores.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.documents import (
    select_id_and_text,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from therapyflow.llm.text import Runs, hash_words, splitmix64_finalize, split_words
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import is_large, salted_join
from therapyflow.sources.files import COMMIT_MARKER, Location

NUM_FOLDS = 5
# Maximum E-value of a significant passage: a score this high occurs by chance at most half the time.
SIGNIFICANCE_THRESHOLD = math.log(2)
OUTER_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"
PASSAGE_SCHEMA = "struct<start: long, end: long, log_odds: double, e_value: double>"
LEXICON_SCHEMA = "token string, log_odds double"

Segment = tuple[int, int, float]
# The word count and maximal segments of each text in a batch.
ScanResults = list[tuple[int, list[Segment]]]


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order as (start, end, score). Runs in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each candidate also stores the index of the nearest earlier one starting at a lower prefix sum.
    stack: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, end, lower_idx = position, position + 1, len(stack) - 1
        while True:
            while (
                lower_idx >= 0
                and prefix_sums[stack[lower_idx][0]] >= prefix_sums[start]
            ):
                lower_idx = stack[lower_idx][2]
            if lower_idx < 0 or prefix_sums[stack[lower_idx][1]] >= prefix_sums[end]:
                break
            start, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, end, lower_idx))
    return [
        (start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in stack
    ]


def _tokenize(batch: pa.Array) -> tuple[pa.Array, np.ndarray, Runs]:
    """Return the vocabulary, each word's index into it, and the run of words for each text.

    Tokens are lowercased and stripped of leading and trailing punctuation.
    """
    words, text_runs = split_words(batch)
    words = words.dictionary_encode()
    vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), OUTER_PUNCTUATION_PATTERN, ""
    )
    return vocabulary, words.indices.to_numpy(), text_runs


def _scan_batch(
    batch: pa.Array, tokens: pa.Array, log_odds: pa.Array, other_log_odds: float
) -> ScanResults:
    vocabulary, token_ids, text_runs = _tokenize(batch)
    lexicon_idx = pc.index_in(vocabulary, tokens).fill_null(-1).to_numpy()
    scores = np.append(log_odds, other_log_odds)[lexicon_idx][token_ids]
    return [
        (end - start, find_maximal_segments(scores[start:end]))
        for start, end in pairwise(text_runs.bounds)
    ]


def _distinct_tokens(rows: pa.RecordBatch) -> tasks.ColumnBatch:
    vocabulary, token_ids, text_runs = _tokenize(rows["text"])
    pairs = np.unique(text_runs.owner << 32 | token_ids)
    return {
        "number": rows["number"].take(pairs >> 32),
        "token": vocabulary.take(pairs % 2**32),
    }


@dataclass(frozen=True)
class Lexicon:
    """Materialized `entries` for the informative tokens, plus pooled log-odds for all other tokens."""

    entries: DataFrame
    other_log_odds: float

    def scan(
        self,
        docs: DataFrame,
        score_fn: Callable[[ScanResults], tasks.ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Return each document as `row`, with the result of `score_fn` on its segments as `found`.

        The lexicon is broadcast if it fits in a single task. Otherwise, each text is joined to the
        lexicon entries for its own tokens.
        """
        spark = docs.sparkSession
        other_log_odds = self.other_log_odds

        def score_batch(texts: pa.Array, entries: pa.StructArray) -> tasks.ColumnBatch:
            return score_fn(_scan_batch(texts, *entries.flatten(), other_log_odds))

        if not is_large(self.entries):
            entries_bc = spark.sparkContext.broadcast(self._in_memory())
            result_col = tasks.text_metrics_column(
                spark, lambda texts: score_batch(texts, entries_bc.value), schema
            )
            return nest_columns(docs, found=result_col)

        numbered_df = tasks.store(
            nest_columns(docs, number=F.monotonically_increasing_id()), "numbered"
        )
        numbered_df = numbered_df.withColumn("text", F.col("row.text"))
        texts_df = numbered_df.select("number", text_or_empty().alias("text"))
        tokens_df = tasks.map_texts(
            texts_df, _distinct_tokens, "number long, token string"
        )
        matches_by_doc = salted_join(tokens_df, self.entries, ["token"]).groupBy(
            "number"
        )
        doc_entries_df = matches_by_doc.agg(
            F.collect_list(F.struct("token", "log_odds")).alias("entries")
        )
        result_col = tasks.text_metrics_column(
            spark,
            lambda texts, entries: score_batch(texts, entries.flatten()),
            schema,
            F.col("entries"),
        )
        return numbered_df.join(doc_entries_df, "number", "left").select(
            "row", result_col.alias("found")
        )

    def _in_memory(self) -> pa.StructArray:
        columns = [column.combine_chunks() for column in self.entries.toArrow().columns]
        return pa.StructArray.from_arrays(columns, self.entries.columns)


@dataclass(frozen=True)
class GumbelCalibration:
    """Null distribution of maximum segment scores.

    `cutoff` is the lowest significant score in a text of `words` words. `floor` is the fraction of
    toxic texts among those with no segments.
    """

    rate: float
    cutoff: float
    words: float
    floor: float

    @classmethod
    def fit(
        cls, best: np.ndarray, words: np.ndarray, toxic: np.ndarray, counts: np.ndarray
    ):
        """Fit to a histogram of text `counts` by maximum segment score, word count and label.

        Uses the posterior mean over a grid. Unlike the maximum likelihood estimate, it is well
        defined when the classes are perfectly separable.
        """
        no_segments = best == 0
        floor = (counts[no_segments & toxic].sum() + 0.5) / (
            counts[no_segments].sum() + 2
        )
        typical_length = math.exp(counts @ np.log(words) / max(counts.sum(), 1))
        rates = np.geomspace(1 / 16, 8, 22)
        cutoffs = np.geomspace(1 / 4, 256, 120)
        log_likelihoods = np.empty((len(rates), len(cutoffs)))
        for row, rate in enumerate(rates):
            candidate = cls(rate, cutoffs[:, None], typical_length, floor)
            probs = candidate.chance(
                candidate.log_e_value(best[~no_segments], words[~no_segments])
            ).clip(1e-3, 1 - 1e-3)
            log_likelihoods[row] = (
                np.log(np.where(toxic[~no_segments], probs, 1 - probs))
                @ counts[~no_segments]
            )
        posterior = np.exp(log_likelihoods - log_likelihoods.max())
        rate = math.exp(np.average(np.log(rates), weights=posterior.sum(axis=1)))
        cutoff = math.exp(np.average(np.log(cutoffs), weights=posterior.sum(axis=0)))
        return cls(rate, cutoff, typical_length, float(floor))

    def log_e_value(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.log(SIGNIFICANCE_THRESHOLD * words / self.words) - self.rate * (
            score - self.cutoff
        )

    def chance(self, log_e_value: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic."""
        return self.floor + (1 - self.floor) * np.exp(
            -np.exp(np.minimum(log_e_value, 50))
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: GumbelCalibration

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`. Fails if the write was not committed."""
        model_dir = Location(spark, path)
        metadata = (model_dir / COMMIT_MARKER).read_note()
        entries_df = spark.read.schema(LEXICON_SCHEMA).parquet(
            str(model_dir / "lexicon")
        )
        return cls(
            Lexicon(entries_df, metadata["other_log_odds"]),
            GumbelCalibration(**metadata["law"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, with the informative tokens in its `lexicon` table."""
        model_dir = Location(spark, path)
        self.lexicon.entries.write.parquet(str(model_dir / "lexicon"))
        metadata = {
            "other_log_odds": self.lexicon.other_log_odds,
            "law": asdict(self.law),
        }
        (model_dir / COMMIT_MARKER).write_note(metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and all significant `passages`.

        Passage bounds are zero-based, end-exclusive word offsets. The score uses the product of the
        passages' E-values. Each row is scored independently, from its text alone. A null or empty
        text gets no passages and the minimum score.
        """
        schema = f"score double, passages array<{PASSAGE_SCHEMA}>"
        return unnest_columns(
            self.lexicon.scan(docs, partial(_score_scans, law=self.law), schema),
            score=F.col("found.score"),
            predicted=(F.col("found.score") >= 0.5).cast("int"),
            passages=F.col("found.passages"),
        )


def _score_scans(scans: ScanResults, law: GumbelCalibration) -> tasks.ColumnBatch:
    doc_log_e_values = np.full(len(scans), math.inf)
    passages = [[] for _ in scans]
    for row, (word_count, segments) in enumerate(scans):
        if segments:
            log_e_values = law.log_e_value(
                np.array([score for *_, score in segments]), word_count
            )
            significant = np.flatnonzero(
                log_e_values <= math.log(SIGNIFICANCE_THRESHOLD)
            )
            doc_log_e_values[row] = (
                log_e_values[significant].sum()
                if len(significant)
                else log_e_values.min()
            )
            passages[row] = [
                (*segments[i], math.exp(log_e_values[i])) for i in significant
            ]
    return {"score": law.chance(doc_log_e_values), "passages": passages}


def _extract_occurrences(examples: pa.RecordBatch) -> tasks.ColumnBatch:
    vocabulary, token_ids, text_runs = _tokenize(examples["text"])
    hashes = hash_words(vocabulary)[token_ids]
    has_previous = text_runs.place > 0
    neighbour_hashes = splitmix64_finalize(np.roll(hashes, 1) * has_previous) + np.roll(
        hashes * has_previous, -1
    )
    return {
        "token": vocabulary.take(token_ids),
        "neighbours": neighbour_hashes.astype(np.int32),
        "toxic": examples["toxic"].take(text_runs.owner),
        "fold": examples["fold"].take(text_runs.owner),
    }


def _count_token_occurrences(examples: DataFrame) -> DataFrame:
    """Count each `token` by class and fold: `clean_0`, `toxic_0`, `clean_1` and so on.

    Occurrences are deduplicated by their neighbouring tokens within each class. Otherwise a
    repetitive toxic text, or one with many near-duplicates, would make all its words look toxic.
    """
    schema = "token string, neighbours int, toxic boolean, fold int"
    occurrences_df = tasks.map_texts(examples, _extract_occurrences, schema)
    deduplicated_df = occurrences_df.groupBy("token", "neighbours", "toxic").agg(
        F.min("fold").alias("fold")
    )
    count_cols = [
        F.count_if(in_class & (F.col("fold") == fold)).alias(f"{label}_{fold}")
        for fold in range(NUM_FOLDS)
        for label, in_class in (("clean", ~F.col("toxic")), ("toxic", F.col("toxic")))
    ]
    return tasks.store(
        deduplicated_df.groupBy("token").agg(*count_cols), "token-counts"
    )


def _fit_lexicons(
    counts_df: DataFrame, prior: float, margin: float, min_uses: int
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    splits = range(NUM_FOLDS + 1)

    def class_counts(held_out: int) -> list[Column]:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out]
        return [
            sum(F.col(f"{label}_{fold}") for fold in train_folds)
            for label in ("clean", "toxic")
        ]

    def class_totals(held_out: int, condition: Column) -> Column:
        return F.array(
            [
                F.zeroifnull(F.sum(F.when(condition, count)))
                for count in class_counts(held_out)
            ]
        )

    totals = np.array(
        counts_df.agg(*[class_totals(split, F.lit(True)) for split in splits]).first()
    )
    class_fractions = (totals + 1) / (totals + 1).sum(axis=1, keepdims=True)

    def informative_log_odds(split: int) -> Column:
        (clean, toxic), (clean_fraction, toxic_fraction) = (
            class_counts(split),
            class_fractions[split].tolist(),
        )
        log_odds = F.log(
            (toxic / toxic_fraction + prior) / (clean / clean_fraction + prior)
        )
        std_error = F.sqrt(
            1 / (clean + prior * clean_fraction) + 1 / (toxic + prior * toxic_fraction)
        )
        return F.when(
            (toxic >= min_uses) & (log_odds - 2 * std_error > margin), log_odds
        )

    col_names = [f"log_odds_{split}" for split in splits]
    log_odds_df = counts_df.withColumns(
        dict(zip(col_names, map(informative_log_odds, splits)))
    )
    informative_df = tasks.store(
        log_odds_df.dropna("all", subset=col_names).hint("rebalance"), "lexicons"
    )
    other_totals = (
        totals
        - informative_df.agg(
            *[class_totals(split, F.isnotnull(col_names[split])) for split in splits]
        ).first()
    )
    other_log_odds = (
        np.minimum(np.diff(np.log(other_totals / class_fractions + prior)), 0)
        .ravel()
        .tolist()
    )
    entry_dfs = [
        informative_df.select("token", F.col(name).alias("log_odds")).dropna()
        for name in col_names
    ]
    return list(map(Lexicon, entry_dfs, other_log_odds))


def _max_segment_scores(scans: ScanResults) -> tasks.ColumnBatch:
    max_scores = [
        max((score for *_, score in segments), default=0.0) for _, segments in scans
    ]
    return {
        "best": max_scores,
        "words": [max(word_count, 1) for word_count, _ in scans],
    }


def _calibrate(examples: DataFrame, lexicons: list[Lexicon]) -> GumbelCalibration:
    """Fit the Gumbel calibration to a histogram of out-of-fold maximum segment scores."""
    fold_dfs = [
        lexicon.scan(
            examples.filter(F.col("fold") == fold),
            _max_segment_scores,
            "best double, words long",
        )
        for fold, lexicon in enumerate(lexicons)
    ]
    score_bins = F.expm1(F.round(F.log1p("found.best") * 32) / 32)
    length_bins = F.exp(F.round(F.log("found.words") * 2) / 2)
    histogram = (
        union_all(fold_dfs)
        .groupBy(score_bins, length_bins, "row.toxic")
        .count()
        .collect()
    )
    score_bins, length_bins, toxic, counts = (
        np.array(sorted(histogram), float).reshape(-1, 4).T
    )
    return GumbelCalibration.fit(score_bins, length_bins, toxic > 0, counts)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    prior: float = 10.0,
    margin: float = 0.5,
    min_uses: int = 2,
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic` 0 or 1), sampling at most `max_examples` by hash.

    The Dirichlet prior adds `prior` neutral pseudo-counts to every token. A token is informative if
    it occurs at least `min_uses` times in toxic texts and its log-odds exceed `margin` by two
    standard errors. Every informative token is kept, regardless of corpus size.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Documents
    are deduplicated by id, keeping the lexicographically greatest text. With no training examples,
    every text scores 0.25.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    unique_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels_df = unique_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = select_id_and_text(docs).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples = labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int").alias("fold")
    examples = tasks.store(examples.select("text", "toxic", fold), "examples")

    *fold_lexicons, lexicon = _fit_lexicons(
        _count_token_occurrences(examples), prior, margin, min_uses
    )
    return ToxicityModel(lexicon, _calibrate(examples, fold_lexicons))
