"""Test the edit-distance join against a brute-force comparison. All keys are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.frames import make_df, values
from therapyflow.operators import spelling
from therapyflow.operators.frames import union_all

KEYS_SCHEMA = "lookup string, key string"


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_finds_all_pairs_when_blocks_are_split_repeatedly(
    spark, monkeypatch, max_edits
):
    monkeypatch.setattr(spelling, "SMALL_SIDE", 3)
    monkeypatch.setattr(spelling, "TILE_KEYS", 4)
    rng = random.Random(max_edits)

    def make_key() -> tuple[str, str]:
        middle = "".join(rng.choices("aé😀", k=rng.randrange(6)))
        return rng.choice("xxy"), rng.choice(["", "lu|"]) + middle + rng.choice(
            ["", "|1"]
        )

    query_keys, reference_keys = ([make_key() for _ in range(300)] for _ in range(2))
    pairs = {
        (lookup, a, b)
        for lookup, a in query_keys
        for other, b in reference_keys
        if lookup == other
    }
    expected = sorted(
        (*pair, d) for pair in pairs if (d := distance(*pair[1:])) <= max_edits
    )
    dfs = (
        make_df(spark, KEYS_SCHEMA, [*keys, ("x", None), (None, "a")])
        for keys in (query_keys, reference_keys)
    )
    assert values(spelling.find_similar_keys(*dfs, max_edits)) == expected


def test_common_substring_does_not_cause_cross_join(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SMALL_SIDE", 8)
    key_expr = "'cancer of the lung|' || left(md5(string(id)), 12) || '|1l' AS key"
    ranges = spark.range(2000), spark.range(1990, 3990)
    query_keys, reference_keys = (
        df.selectExpr("'x' AS lookup", key_expr) for df in ranges
    )
    blocks = union_all(
        list(spelling._iter_comparable_blocks(query_keys, reference_keys, 2))
    )
    assert (
        10
        <= blocks.filter("is_listed").agg(F.sum("sought")).first()[0]
        < 0.01 * 2000**2
    )


def test_reports_all_unmatched_keys_and_no_matched_keys(spark):
    query_keys = ["alpha", "alpah", "alpah", "gamma", "", None]
    reference_keys = ["alpha", "alpa", "alpa", "Alpha ", "ab"]
    dfs = (
        make_df(spark, KEYS_SCHEMA, [("sales", key) for key in keys])
        for keys in (query_keys, reference_keys)
    )
    assert values(
        spelling.suggest_corrections(*dfs), "missed_key", "suggestion", "distance"
    ) == [
        ("", "ab", 2),
        ("alpah", "alpa", 1),
        ("alpah", "alpha", 2),
        ("gamma", None, None),
    ]
