"""Test regimens and patient journeys against manually calculated results."""

import pytest

from tests.support.frames import make_df, table, values
from therapyflow import Rules
from therapyflow.operators import (
    audits,
    codes,
    comparisons,
    journeys,
    lines,
    persistence,
    products,
    regimens,
)

RUNS_SCHEMA = (
    "hvid string, regimen_start date, regimen string, regimen_days int, lot int"
)
APPROVED_SCHEMA = (
    "tumor string, regimen string, line_of_therapy_approved string, biomarker string, "
    "patient_segment string, analog_molecule_name string"
)


def runs(spark, *rows):
    """Build runs for tumor 't': `matched` if `lot` is set, `long_enough` if at least ten days."""
    return make_df(spark, RUNS_SCHEMA, rows).selectExpr(
        "'t' AS tumor",
        "*",
        "split(regimen, '-') AS products",
        "lot IS NOT NULL AS matched",
        "regimen_days >= 10 AS long_enough",
        "CASE WHEN lot = 1 THEN '1L' WHEN lot > 1 THEN '2L+' END AS lot_tag",
    )


def patients(spark, *rows):
    return make_df(spark, "hvid string, diagnosis_date date", rows).selectExpr(
        "'t' AS tumor", "*"
    )


def service_days(spark, *fills):
    claims = make_df(spark, "hvid string, date_service date, days_supply string", fills)
    claims = claims.selectExpr("*", "'a' AS product")
    return products.service_days(
        products.with_supply_coverage(claims, rules=Rules(grace_period=5))
    )


def test_explodes_runs_to_one_row_per_day(spark):
    runs_df = runs(spark, ("p", "2020-02-28", "a-b", 3), ("p", "2020-03-05", "a", 1))
    assert values(
        regimens.explode_daily_regimens(runs_df), "svc_date", "regimen", "drug_count"
    ) == [
        ("2020-02-28", "a-b", 2),
        ("2020-02-29", "a-b", 2),
        ("2020-03-01", "a-b", 2),
        ("2020-03-05", "a", 1),
    ]


@pytest.fixture
def labelled(spark):
    runs_df = runs(
        spark,
        ("p", "2020-01-31", "a", 20, 1),
        ("q", "2020-01-31", "a", 15, 1),
        ("r", "2020-01-31", "a", 11, 3),
        ("s", "2020-01-31", "a", 12, None),
        ("t", "2020-02-01", "b", 13, 1),
    )
    approved = [
        ("t", "a", "1L", "X+", "Old", "mab"),
        ("t", "a", "2L+", "X+", None, "mab"),
    ]
    return lines.label_runs(
        runs_df,
        make_df(spark, APPROVED_SCHEMA, [*approved, ("u", "b", "1L", "Y", "Z")]),
    )


def test_match_requires_biomarker_and_segment_for_tumor_and_line(labelled):
    assert values(labelled, "hvid", "biomarker", "patient_segment", "match_tag") == [
        ("p", "X+", "Old", "match"),
        ("q", "X+", "Old", "match"),
        ("r", "X+", None, "other"),
        ("s", None, None, "other"),
        ("t", None, None, "other"),
    ]


def test_regimen_table_sums_days_by_start_date_and_keeps_null_lines(labelled):
    assert values(lines.regimen_table(labelled)) == [
        ("t", "a", "2020-01", None, "2020-01-31", None, None, None, 12),
        ("t", "a", "2020-01", 1, "2020-01-31", "X+", "Old", "mab", 35),
        ("t", "a", "2020-01", 3, "2020-01-31", "X+", None, "mab", 11),
        ("t", "b", "2020-02", 1, "2020-02-01", None, None, None, 13),
    ]


def test_unmatched_regimens_report_share_of_total_days_and_break_ties_by_name(spark):
    runs_df = runs(
        spark,
        ("p", "2020-01-01", "a", 50, 1),
        ("p", "2020-05-01", "z", 10, None),
        ("p", "2020-03-01", "z", 10, None),
        ("q", "2020-06-01", "y", 20, None),
        ("q", "2020-07-01", "x", 10, None),
    )
    assert values(journeys.unmatched_regimens(runs_df)) == [
        ("t", "x", 1, 1, 10, "2020-07-01", 0.1, 3),
        ("t", "y", 1, 1, 20, "2020-06-01", 0.2, 1),
        ("t", "z", 2, 1, 20, "2020-03-01", 0.2, 2),
    ]


def test_time_to_treatment_uses_first_qualifying_run_on_or_after_diagnosis(spark):
    diagnoses = [
        ("p", "2020-03-01"),
        ("q", "2020-12-31"),
        ("r", "2020-01-01"),
        ("s", "2021-01-01"),
    ]
    runs_df = runs(
        spark,
        ("p", "2020-03-01", "a", 10),
        ("q", "2020-12-01", "a", 10),
        ("q", "2021-01-02", "b", 9),
        ("q", "2021-01-15", "a", 10),
        ("undated", "2021-01-15", "a", 10),
    )
    actual = journeys.diagnosis_to_treatment(
        patients(spark, *diagnoses, ("undated", None)), runs_df
    )
    assert values(actual) == [
        ("t", 2020, 3, 2, 1, 7.5, 7.5),
        ("t", 2021, 1, 0, 0, None, None),
    ]


def test_monthly_shares_split_runs_at_month_boundaries(spark):
    runs_df = runs(
        spark,
        ("p", "2020-01-01", "a", 10, 1),
        ("p", "2020-01-27", "a", 6, 1),
        ("q", "2020-01-27", "b", 5, 1),
        ("r", "2020-01-31", "z", 1, None),
    )
    assert values(journeys.monthly_patient_share(runs_df)) == [
        ("t", None, "2020-01-01", "z", 1, 1, 1.0),
        ("t", "1L", "2020-01-01", "a", 1, 15, 0.75),
        ("t", "1L", "2020-01-01", "b", 1, 5, 0.25),
        ("t", "1L", "2020-02-01", "a", 1, 1, 1.0),
    ]


def test_standard_rule_bridges_gap_after_isolated_claim(spark):
    fills = [
        ("p", "2021-01-01", "4"),
        ("p", "2021-01-31", "4"),
        ("other", "2021-01-01", "4"),
    ]
    actual = audits.compare_episode_rules(
        service_days(spark, *fills), patients(spark, ("p",))
    )
    assert values(actual) == [("t", "a", 40, 20, 2.0)]


def test_adherence_counts_overlaps_once_and_stops_after_365_days(spark):
    service_days_df = service_days(
        spark,
        *[
            ("p", "2020-01-01", "30"),
            ("p", "2020-01-01", "7"),
            ("p", "2020-01-21", "30"),
        ],
        *[
            ("p", "2020-01-25", "2"),
            ("p", "2020-12-30", "30"),
            ("p", "2020-12-31", "30"),
        ],
        ("q", "2020-01-01", "0"),
    )
    assert values(
        persistence.first_year_adherence(
            service_days_df, patients(spark, ("p",), ("q",))
        )
    ) == [
        ("t", "p", "a", "2020-01-01", 4, 51, 51 / 365),
        ("t", "q", "a", "2020-01-01", 1, 0, 0.0),
    ]


def test_launch_impact_compares_year_before_and_after_first_approval(spark):
    def make_launch(brand, line, approval_date):
        market = {"tumor_group": "T", "line_of_therapy_approved": line}
        return {"analog_brand_name": brand, "approval_date": approval_date} | market

    tracked_launches = [
        make_launch("B", "1L", "2022-01-01"),
        make_launch("b", "1L", "2022-06-01"),
    ]
    tracked_launches += [
        make_launch("B", "2L+", "2022-01-01"),
        make_launch("B", "2L+", None),
    ]
    runs_df = runs(
        spark,
        ("p", "2020-12-22", "a", 20, 1),
        ("q", "2021-12-02", "a-b", 40, 1),
        ("r", "2022-12-02", "bb", 99, 1),
        ("s", "2020-12-22", "early", 10, 1),
        ("s", "2023-01-01", "late", 10, 1),
        ("t", "2022-01-01", "b", 10, 2),
    )
    launches = table(
        spark, "launches", [*tracked_launches, make_launch("Other", "1L", "2022-01-01")]
    )
    brands = codes.get_tumor_brands(table(spark, "launches", tracked_launches))
    impact = comparisons.compute_launch_impact(runs_df, launches, brands).drop(
        "tumor", "approval_date"
    )
    assert values(impact) == [
        ("b", "1L", "a", False, 10, 0, 0.25, 0.0),
        ("b", "1L", "a-b", True, 30, 10, 0.75, 0.25),
        ("b", "1L", "bb", False, 0, 30, 0.0, 0.75),
        ("b", "2L+", "b", True, 0, 10, None, 1.0),
    ]
