"""Test largest-remainder apportionment against exact arithmetic, and hand-computed ledger cases."""

import random

import pytest

from tests.support.frames import make_df, table, values
from therapyflow import Inputs
from therapyflow.jobs.sales import build_sales_ledger
from therapyflow.operators import apportionment
from therapyflow.sources.observed import FailedCheckError
from therapyflow.sources.schemas import build_wide_extract_schema


def reference_apportionment(amount: int, weights: list[int]) -> list[int]:
    quotas = [divmod(abs(amount) * weight, sum(weights)) for weight in weights]
    unallocated = abs(amount) - sum(quotient for quotient, _ in quotas)
    round_up_indices = sorted(range(len(weights)), key=lambda i: -quotas[i][1])[
        :unallocated
    ]
    return [
        (quotient + (i in round_up_indices)) * (-1) ** (amount < 0)
        for i, (quotient, _) in enumerate(quotas)
    ]


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_apportionment_matches_exact_reference(spark, request, size):
    if size != "small":
        request.getfixturevalue(size)
    rng, max_long = random.Random(0), 2**63 - 1
    groups = [(100, [1, 1, 1]), (-100, [1, 1, 1]), (0, [3, 4]), (2, [5] * 7), (7, [9])]
    groups += [(max_long, [max_long, max_long - 1, 1]), (-max_long, [1, 2])]
    groups += [
        (rng.randint(-999, 999), rng.choices(range(1, 9), k=6)) for _ in range(50)
    ]
    groups += [(123_457, rng.choices(range(1, 500), k=2000))]
    data, expected = [], []
    for group_id, (amount, weights) in enumerate(groups):
        data += [
            (group_id or None, i or None, amount, weight)
            for i, weight in enumerate(weights)
        ]
        expected += reference_apportionment(amount, weights)
    data = make_df(spark, "group int, row int, part long, weights long", data[::-1])
    result_df = apportionment.apportion(data, ["group"], "part", "weights", ["row"])
    assert (
        result_df.dtypes == data.dtypes
        and [row[2] for row in values(result_df)] == expected
    )


@pytest.fixture
def book(spark, odd_dir, warehouse):
    """Return a function that builds the sales ledger from one brand's amounts.

    The brand has three regimens of equal duration, two of which split across several biomarkers.
    """
    regimen_keys = [("alpha", None, None), ("alpha", 1, "Multi"), ("alpha", 2, "Multi")]
    defaults = {"tumor": "myeloma", "regimen_start": "2017-01-05", "regimen_days": 9}
    regimens = [
        defaults | dict(zip(["regimen", "lot", "biomarker"], key))
        for key in regimen_keys
    ]
    warehouse.replace("regimens", table(spark, "regimens", regimens))
    splits = [
        ("1L", "X", 0.1),
        ("1L", "x", 0.1),
        ("1L", "x", 0.2),
        ("1L", None, 0.2999996),
    ]
    splits += [
        ("1L", "y", 1e-6),
        ("1L", "z", 9e-7),
        ("2L+", "x", 1.5),
        ("2L+", "y", None),
    ]
    splits = [
        ("Myeloma", "alpha", line, biomarker, "s", split)
        for line, biomarker, split in splits
    ]

    def build_ledger(*amounts: str):
        sales_rows = [("US", "ALPHA", amount) for amount in amounts] + [
            ("US", "Other", "9" * 50)
        ]
        input_dfs = {
            "sales_wide": make_df(
                spark, build_wide_extract_schema(["usd_mnf_q1_2017"]), sales_rows
            ),
            "sales_long": table(spark, "sales_long", []),
            "epi_split": table(spark, "epi_split", splits),
        }
        return build_sales_ledger(Inputs(spark, odd_dir, frames=input_dfs), warehouse)

    return build_ledger


def test_ledger_rounds_exact_sum_once_and_apportions_in_two_stages(book):
    assert values(book("-0.502", "-0.503"), "lot_tag", "biomarker", "sales_cents") == [
        (None, None, -34),
        ("1L", "multi", -17),
        ("1L", "x", -17),
        ("1L", "y", 0),
        ("2L+", "multi", -33),
    ]


def test_ledger_is_not_written_on_overflow_or_failed_reconciliation(
    book, warehouse, monkeypatch
):
    assert set(values(book("92233720368547758.07"), "national_cents")) == {(2**63 - 1,)}
    with pytest.raises(Exception, match="too many cents: alpha 2017 Q1"):
        book("92233720368547758.07", "0.01")
    monkeypatch.setattr(apportionment, "apportion", lambda df, *_: df)
    with pytest.raises(FailedCheckError, match="cents_add_up"):
        book("1")
    assert warehouse.versioned("sales_ledger").versions() == [1]
