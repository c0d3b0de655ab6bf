"""Tests for maximal segments against a brute-force reference, and for the model on unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    random_text,
    spark_xxhash64,
    words,
)
from tests.support.frames import make_df, values
from therapyflow.llm import toxicity
from therapyflow.llm.toxicity import (
    NUM_FOLDS,
    ToxicityModel,
    find_maximal_segments,
    train_toxicity,
)

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grak", "snorf", "blurg", "zonk"]
LABELS_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the shortest maximum-scoring segment, then recurse on either side of it."""
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = find_max_scoring_segments(scores, low, start)
    right = find_max_scoring_segments(scores, end, high)
    return [*left, (start, end, total), *right]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def rude_text(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(random_text(seed, 80, 300))
    for _ in range(rng.randint(2, 4)):
        tokens[rng.randrange(80)] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = f"{rude_text(0)} innocent bystander"
    texts = [
        rude_text(seed) if seed < 60 else random_text(seed, 80, 300)
        for seed in range(400)
    ]
    rows = (
        make_doc_rows(texts, first=1000)
        + make_doc_rows([duplicate_text] * 30, first=2000)
        + EDGE_CASE_ROWS
    )
    labels = [
        (doc_id, int(doc_id < 1060 or doc_id >= 2000)) for doc_id, *_ in rows[:430]
    ]
    labels += [(None, 1), (1100, None), (1000, 0), (-3, 1), (-2, 0), (50, 0), (9999, 1)]
    return train_toxicity(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(model):
    assert values(model.lexicon.entries, "token") == [
        (word,) for word in sorted(TOXIC_WORDS)
    ]


def test_classifies_unseen_texts(spark, model):
    texts = [
        rude_text(seed) if seed % 2 else random_text(seed, 80, 300)
        for seed in range(500, 560)
    ]
    scored_df = model.score(documents(spark, make_doc_rows(texts, first=500)))
    assert values(scored_df, "doc_id", "predicted") == [
        (seed, seed % 2) for seed in range(500, 560)
    ]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"Grak, snorf! {random_text(1, 50_000)} “zonk” w1 BLURG {random_text(2, 9000)} grak grak grak"
    (row,) = (
        model.score(documents(spark, make_doc_rows([text])))
        .select("score", "passages")
        .collect()
    )
    spans = [(passage.start, passage.end) for passage in row.passages]
    assert spans == [(0, 2), (50_002, 50_005), (59_005, 59_008)]
    assert 0.99 < row.score <= 1


def test_edge_case_rows_get_minimum_score(spark, model):
    scored_df = model.score(documents(spark, EDGE_CASE_ROWS)).select(
        "score", "predicted", "passages", "row"
    )
    assert values(scored_df) == [(model.law.floor, 0, [], "extra")] * len(
        EDGE_CASE_ROWS
    )


def test_saved_model_reproduces_scores_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path))
    docs = documents(
        spark, make_doc_rows([rude_text(501), random_text(502, 80, 300), None])
    )
    loaded = ToxicityModel.load(spark, str(tmp_path))
    columns = ["doc_id", "score", "passages"]
    assert values(loaded.score(docs), *columns) == values(model.score(docs), *columns)
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, str(tmp_path))


def test_empty_training_set_scores_all_texts_as_non_toxic(spark, tmp_path):
    model = train_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    model.save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)).law == model.law
    assert (
        values(model.score(documents(spark, make_doc_rows(["grak", None]))), "score")
        == [(0.25,)] * 2
    )
    assert model.score(documents(spark, [])).isEmpty()


class ReferenceToxicityModel:
    """In-memory reference for log-odds, segments and calibration, using the default parameters."""

    def __init__(self, examples: list[tuple[str, bool]]) -> None:
        self.uses = {}
        for text, toxic in sorted(examples, key=lambda example: -self.fold(example[0])):
            padded = [None, *self.tokens(text), None]
            for occurrence in zip(padded[1:], padded, padded[2:]):
                self.uses[*occurrence, toxic] = self.fold(text)
        *fold_lexicons, self.lexicon = map(self.fit, range(NUM_FOLDS + 1))
        samples = []
        for text, toxic in examples:
            max_score = max(
                self.segments(text, fold_lexicons[self.fold(text)]), default=0
            )
            length = math.exp(round(math.log(len(words(text))) * 2) / 2)
            samples.append(
                (math.expm1(round(math.log1p(max_score) * 32) / 32), length, toxic)
            )
        zero_score_labels = [toxic for max_score, _, toxic in samples if not max_score]
        self.floor = (sum(zero_score_labels) + 0.5) / (len(zero_score_labels) + 2)
        self.length = math.exp(
            sum(math.log(length) for _, length, _ in samples) / len(samples)
        )

        def likelihood(law: tuple) -> float:
            scored = [
                (self.chance(self.e_value(*features, law)), toxic)
                for *features, toxic in samples
                if features[0]
            ]
            return math.prod(
                min(max(p if toxic else 1 - p, 0.001), 0.999) for p, toxic in scored
            )

        grid = [
            (r, c)
            for r in np.geomspace(1 / 16, 8, 22)
            for c in np.geomspace(1 / 4, 256, 120)
        ]
        self.law = np.exp(
            np.average(np.log(grid), axis=0, weights=list(map(likelihood, grid)))
        )

    def fold(self, text: str) -> int:
        return spark_xxhash64(text) % NUM_FOLDS

    def tokens(self, text: str | None) -> list[str]:
        return [re.sub(r"^\W+|\W+$", "", word.lower()) for word in words(text)]

    def fit(self, left_out: int) -> tuple[dict[str, float], float]:
        occurrences = [
            (key[0], key[3]) for key, fold in self.uses.items() if fold != left_out
        ]
        counts = Counter(occurrences)
        totals = Counter(toxic for _, toxic in occurrences)
        clean_share, toxic_share = (
            (totals[toxic] + 1) / (len(occurrences) + 2) for toxic in (0, 1)
        )

        def log_odds(clean: int, toxic: int) -> float:
            return math.log((toxic / toxic_share + 10) / (clean / clean_share + 10))

        token_scores = {}
        for token, _ in counts:
            clean, toxic = counts[token, False], counts[token, True]
            std_error = math.sqrt(
                1 / (clean + 10 * clean_share) + 1 / (toxic + 10 * toxic_share)
            )
            if toxic >= 2 and log_odds(clean, toxic) > 0.5 + 2 * std_error:
                token_scores[token] = log_odds(clean, toxic)
        background_counts = Counter(
            toxic for token, toxic in occurrences if token not in token_scores
        )
        return token_scores, min(
            log_odds(background_counts[False], background_counts[True]), 0
        )

    def segments(
        self, text: str | None, lexicon: tuple[dict[str, float], float]
    ) -> list[float]:
        scores = [lexicon[0].get(token, lexicon[1]) for token in self.tokens(text)]
        return [
            total for *_, total in find_max_scoring_segments(scores, 0, len(scores))
        ]

    def e_value(self, total: float, length: float, law: tuple) -> float:
        return (
            math.log(2)
            * length
            / self.length
            * math.exp(min(law[0] * (law[1] - total), 50))
        )

    def chance(self, e_value: float) -> float:
        return self.floor + (1 - self.floor) * math.exp(-e_value)

    def score(self, text: str | None) -> float:
        totals = self.segments(text, self.lexicon)
        e_values = [self.e_value(total, len(words(text)), self.law) for total in totals]
        significant = [value for value in e_values if value <= math.log(2)]
        return self.chance(math.prod(significant or [min(e_values, default=math.inf)]))


@pytest.mark.parametrize("joined", [False, True])
def test_scores_match_reference_model(spark, request, joined):
    if joined:
        request.getfixturevalue("as_if_large")
    examples = [(rude_text(seed), seed % 12 > 0) for seed in range(50)]
    examples += [
        (f"{random_text(seed, 40, 300)} {TOXIC_WORDS[seed % 4]}", False)
        for seed in range(50, 56)
    ]
    examples += [
        (random_text(seed, 10 + seed % 70, 300), seed % 90 == 0)
        for seed in range(100, 400)
    ]
    rows = make_doc_rows([text for text, _ in examples], first=0)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)],
    )
    model = train_toxicity(documents(spark, rows + rows[:1] * 40), labels)

    texts = [
        *map(rude_text, range(700, 712)),
        f"Zonk! {random_text(1, 60)}",
        random_text(2, 60),
        "",
        None,
    ]
    expected = list(map(ReferenceToxicityModel(examples).score, texts))
    assert len({round(score, 3) for score in expected}) > 5
    actual = values(
        model.score(documents(spark, make_doc_rows(texts))), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(expected)


def test_lexicon_retains_rare_toxic_word_in_very_large_corpus(spark):
    rows = [("filler", 10**14, 10**12), ("grak", 0, 1)]
    counts_df = make_df(spark, "token string, clean long, toxic long", rows)
    fold_columns = {
        f"{name}_{fold}": F.col(name)
        for name in ("clean", "toxic")
        for fold in range(NUM_FOLDS)
    }
    lexicons = toxicity._fit_lexicons(
        counts_df.withColumns(fold_columns), prior=10, margin=0.5, min_uses=2
    )
    assert all(values(lexicon.entries, "token") == [("grak",)] for lexicon in lexicons)
