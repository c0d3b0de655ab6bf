"""Test patient journey and persistence reports against hand-calculated results."""

import pytest
from pytest import approx

from tests.support.frames import make_df, values
from therapyflow.operators import journeys, lines, persistence


@pytest.fixture
def patient_lines(spark):
    regimens = [
        ("p", "2020-01-01", "a", 4, 1),
        ("p", "2020-01-06", "a-b", 3, 1),
        ("p", "2020-01-11", "c", 5, 2),
        ("q", "2020-01-01", "a", 10, 1),
        ("r", "2020-01-01", "a", 15, 1),
        ("r", "2020-01-21", "c", 5, 2),
        ("s", "2020-01-01", "c", 9, 1),
        ("s", "2020-02-01", "unmatched", 9, None),
    ]
    schema = (
        "hvid string, regimen_start date, regimen string, regimen_days int, lot int"
    )
    tag_exprs = ["'t' AS tumor", "if(lot = 1, '1L', '2L+') AS lot_tag"]
    return lines.patient_lines(
        make_df(spark, schema, regimens).selectExpr("*", *tag_exprs)
    )


@pytest.fixture
def episodes(spark):
    rows = [
        ("p", "2020-01-02", "2020-01-31"),
        ("p", "2020-06-01", "2020-07-01"),
        ("q", "2020-01-15", "2020-03-31"),
    ]
    duration_expr = "datediff(episode_end, episode_start) + 1 AS episode_days"
    df = make_df(spark, "hvid string, episode_start date, episode_end date", rows)
    return df.selectExpr("*", "'t' AS tumor", "'a' AS product", duration_expr)


def test_line_spans_gaps_but_excludes_them_from_treated_days(patient_lines):
    first_line_df = patient_lines.filter("hvid = 'p' AND lot = 1")
    assert values(
        first_line_df, "first_regimen", "line_end", "treated_days", "next_line_start"
    ) == [("a", "2020-01-08", 7, "2020-01-11")]


def test_tied_treatment_sequences_share_a_rank(patient_lines):
    assert values(
        journeys.treatment_sequences(patient_lines), "path_rank", "path", "patients"
    ) == [
        (1, "a > c", 2),
        (2, "a", 1),
        (2, "c", 1),
    ]


def test_median_gap_interpolates_between_middle_values(patient_lines):
    assert values(journeys.regimen_switches(patient_lines)) == [
        ("t", "a", "c", 2, 2, 1, 1, 3.5)
    ]


def test_patient_censored_on_an_event_day_is_still_at_risk(patient_lines):
    curve = journeys.time_to_next_line(patient_lines)
    assert values(curve, "event_day", "at_risk", "survival") == [
        (10, 3, approx(2 / 3)),
        (20, 1, 0),
    ]


def test_persistence_uses_first_episodes_only(episodes):
    curve = persistence.compute_persistence_curves(episodes)
    assert values(curve, "period_no", "persistence") == [(0, 1.0), (1, 0.5), (2, 0.5)]


def test_monthly_flow_includes_months_without_activity(episodes):
    assert values(
        persistence.monthly_patient_flow(episodes).drop("tumor", "product")
    ) == [
        ("2020-01-01", 2, 0, 1, 1),
        ("2020-02-01", 0, 0, 0, 1),
        ("2020-03-01", 0, 0, 1, 0),
        ("2020-04-01", 0, 0, 0, 0),
        ("2020-05-01", 0, 0, 0, 0),
        ("2020-06-01", 0, 1, 0, 1),
        ("2020-07-01", 0, 0, 1, 0),
    ]


def test_episodes_merge_only_when_grace_period_reaches_next_service_date(spark):
    service_days_df = make_df(
        spark,
        "hvid string, product string, date_service date, days_supply int",
        [
            ("p", "a", "2020-01-01", 10),
            ("p", "a", "2020-01-03", 1),
            ("p", "a", "2020-01-16", 10),
        ],
    )
    patients_df = make_df(spark, "hvid string, tumor string", [("p", "t")])
    result_df = persistence.grace_period_sensitivity(
        service_days_df, patients_df, grace_periods=(4, 5)
    )
    assert values(result_df, "grace_period", "episodes", "covered_days") == [
        (4, 2, 30),
        (5, 1, 31),
    ]
