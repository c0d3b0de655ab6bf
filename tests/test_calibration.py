"""Tests for iterative proportional fitting and jackknife standard errors, using known solutions."""

import statistics

import pytest

from tests.support.frames import assert_df_equal, make_df, table, values
from therapyflow.operators.calibration import (
    FitConfig,
    calibrate_to_incidence,
    fit_margins,
)
from therapyflow.operators.uncertainty import jackknife_share_errors

CELLS_SCHEMA = "table string, row string, column string, start double, target double"
TABLES = [
    ("odds", "a", "x", 20, 20),
    ("odds", "a", None, 10, 40),
    ("odds", None, "x", 10, 20),
    ("odds", None, None, 20, 40),
    ("impossible", "a", "x", 90, 50),
    ("impossible", "b", "x", 5, 50),
    ("impossible", "b", "y", 5, 50),
    (None, "a", "x", 1, 3),
    (None, "a", "y", 3, 1),
]


def fit(spark, **options):
    cells_df = make_df(spark, CELLS_SCHEMA, TABLES)
    return fit_margins(cells_df, ["table"], *cells_df.columns[1:], FitConfig(**options))


def test_fit_matches_margins_and_preserves_odds_ratio_when_feasible(spark):
    actual = values(fit(spark), "table", "row", "column", "fitted", "balanced")
    assert [row[4] for row in actual] == [True] * 2 + [False] * 3 + [True] * 4
    # The root of t * (10 + t) = 4 * (30 - t) * (20 - t), which preserves the odds ratio of 4.
    t = 35 - 425**0.5
    expected = [3, 1, 90, 0, 10, 10 + t, 20 - t, 30 - t, t]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-4)


def test_distributed_fit_matches_single_task_fit(spark):
    convergence_options = {"tolerance": 0.01, "max_rounds": 3}
    single_task_df = fit(spark, **convergence_options)
    assert dict(values(single_task_df, "table", "balanced")) == {
        None: 1,
        "odds": 1,
        "impossible": 0,
    }
    assert_df_equal(fit(spark, task_cells=2, **convergence_options), single_task_df)


def test_targets_use_max_incidence_per_market(spark):
    estimates = [
        ("T", "X", "1L", 10),
        ("t", "x", "1l", 30),
        ("t", "x", None, 30),
        ("t", "y", "1L", 20),
    ]
    estimates += [
        ("t", "y", "2L+", float("inf")),
        ("t", "z", "1L", 0),
        ("t", "unsold", "1L", 99),
    ]
    incidence_df = table(
        spark,
        "incidence",
        [(*estimate[:3], "s", estimate[3]) for estimate in estimates],
    )
    sales_rows = [
        ("a", "x", 10),
        ("a", "x", 10),
        ("a", "y", 60),
        ("a", "z", 500),
        ("b", "x", 0.01),
    ]
    sales_df = make_df(
        spark, "analog string, biomarker string, sales double", sales_rows
    )
    sales_df = sales_df.selectExpr("*", "'t' AS tumor", "'2020 Q1' AS calendar_quarter")
    actual = [row[2:] for row in values(calibrate_to_incidence(sales_df, incidence_df))]
    assert actual == [("a", "x", 20, 60, 60, True), ("a", "y", 60, 20, 20, True)]


def test_share_errors_match_leave_one_patient_out_estimates(spark):
    rows = [
        ("a", "1L", "p", 4),
        ("a", "1L", "p", 6),
        ("a", "1L", "q", 30),
        ("a", None, "q", 20),
    ]
    rows += [
        ("a", None, "r", 40),
        ("b", "1L", "p", 5),
        ("c", "1L", "p", 9000),
        ("c", "1L", "q", 1),
    ]
    regimens_df = make_df(
        spark, "regimen string, lot_tag string, hvid string, regimen_days int", rows
    )
    regimens_df = regimens_df.selectExpr(
        "*", "'t' AS tumor", "DATE '2020-01-01' AS regimen_start"
    )
    brands_df = make_df(
        spark, "tumor_group string, brand string", [("t", brand) for brand in "abc"]
    )
    std_error = pytest.approx(
        (2 * statistics.pvariance([30 / 90, 10 / 50, 40 / 60])) ** 0.5
    )
    assert [
        row[3:] for row in values(jackknife_share_errors(regimens_df, brands_df))
    ] == [
        ("a", None, 2, 3, 0.6, std_error, 40 / 60),
        ("a", "1L", 2, 3, 0.4, std_error, 0.75),
        ("b", "1L", 1, 1, 1.0, None, 1.0),
        ("c", "1L", 2, 2, 1.0, 0.0, 9000 / 9001),
    ]
