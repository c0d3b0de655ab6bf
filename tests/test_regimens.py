"""Test episodes, runs, matching and lines of therapy against manual and brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support.frames import make_df, table, values
from therapyflow import Rules
from therapyflow.operators import episodes, lines, matching, products, regimens
from therapyflow.operators.combinations import find_frequent_combinations
from therapyflow.rules import SUPPORTIVE_PRODUCTS


@pytest.fixture
def scope(spark):
    return table(spark, "tumor_scope", [("t", 20, 28)])


def service_days(spark, *fills):
    schema = "hvid string, product string, date_service date, days_supply string"
    return products.service_days(
        products.with_supply_coverage(make_df(spark, schema, fills))
    )


def build_regimen_runs(episodes_df, scope_df, **rules):
    periods_df = episodes.build_exposure_periods(episodes_df, Rules(**rules))
    return regimens.regimen_runs(periods_df.selectExpr("*", "'t' AS tumor"), scope_df)


def runs(spark, *rows):
    """Build consecutive runs from (patient, products, days); runs with 'unknown' are unmatched."""
    schema = """tumor string, hvid string, regimen_start date, regimen_days int, regimen string,
                products array<string>, long_enough boolean, matched boolean"""
    start_dates = (
        date(2020, 1, 1) + timedelta(100 * index) for index in range(len(rows))
    )
    return make_df(
        spark,
        schema,
        [
            (
                "t",
                hvid,
                start,
                days,
                "-".join(sorted(drugs)),
                sorted(drugs),
                True,
                "unknown" not in drugs,
            )
            for start, (hvid, drugs, days) in zip(start_dates, rows)
        ],
    )


def make_approved_df(spark, product_sets):
    return make_df(
        spark,
        "tumor string, products array<string>",
        [("t", sorted(s)) for s in product_sets],
    )


def subsets(items):
    return [
        set(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    ]


def collect_episode_spans(df):
    return values(df, "episode_start", "episode_end", "claim_rows")


def test_only_adjacent_rule_extends_single_claim_to_next_episode(spark):
    days_df = service_days(
        spark, ("p", "a", "2020-01-01", "30"), ("p", "a", "2020-09-01", "30")
    )
    second_span = ("2020-09-01", "2020-10-31", 1)
    assert collect_episode_spans(episodes.adjacent_episodes(days_df)) == [
        ("2020-01-01", "2020-10-31", 1),
        second_span,
    ]
    assert collect_episode_spans(episodes.merged_episodes(days_df)) == [
        ("2020-01-01", "2020-03-01", 1),
        second_span,
    ]


def test_duplicate_claim_is_not_treated_as_single_claim(spark):
    first_fill = ("p", "a", "2020-01-01", "30")
    days_df = service_days(
        spark, first_fill, first_fill, ("p", "a", "2020-09-01", "30")
    )
    assert collect_episode_spans(episodes.adjacent_episodes(days_df))[0] == (
        "2020-01-01",
        "2020-03-01",
        2,
    )


def test_nested_short_claim_splits_only_adjacent_episodes(spark):
    fills = [("2020-01-01", "300"), ("2020-02-01", "0"), ("2020-06-01", "0")]
    days_df = service_days(spark, *[("p", "a", *fill) for fill in fills])
    assert collect_episode_spans(episodes.merged_episodes(days_df)) == [
        ("2020-01-01", "2020-11-26", 3)
    ]
    assert collect_episode_spans(episodes.adjacent_episodes(days_df)) == [
        ("2020-01-01", "2020-03-02", 2),
        ("2020-06-01", "2020-07-01", 1),
    ]


def test_runs_split_on_product_changes_and_gaps(spark, scope):
    fills = [
        ("p", "a", day, "30") for day in ("2020-01-01", "2020-02-15", "2020-09-01")
    ]
    days_df = service_days(spark, *fills, ("p", "b", "2020-01-20", "10"))
    result_df = build_regimen_runs(episodes.adjacent_episodes(days_df), scope)
    assert values(
        result_df, "run_no", "regimen_start", "regimen", "regimen_days", "long_enough"
    ) == [
        (1, "2020-01-01", "a", 19, False),
        (2, "2020-01-20", "a-b", 42, True),
        (3, "2020-03-02", "a", 46, True),
        (4, "2020-09-01", "a", 62, True),
    ]


@pytest.mark.parametrize("extra_days", [0, 1])
def test_runs_match_brute_force_daily_scan(spark, scope, extra_days):
    rng = random.Random(1)
    base_date = date(2020, 1, 1)
    intervals = [
        (f"p{rng.randrange(30)}", rng.choice("abc"), start, start + rng.randrange(6))
        for start in rng.choices(range(30), k=300)
    ]
    expected_runs = []
    for patient in sorted({interval[0] for interval in intervals}):
        patient_intervals, prev_products = [
            interval[1:] for interval in intervals if interval[0] == patient
        ], set()
        for day in range(40):
            active_products = {
                name
                for name, start, end in patient_intervals
                if start <= day <= end + extra_days
            }
            if active_products and active_products == prev_products:
                expected_runs[-1][-1] += 1
            elif active_products:
                expected_runs.append(
                    [
                        patient,
                        str(base_date + timedelta(day)),
                        sorted(active_products),
                        1,
                    ]
                )
            prev_products = active_products
    episodes_df = make_df(
        spark,
        "hvid string, product string, episode_start date, episode_end date",
        [
            (p, n, base_date + timedelta(a), base_date + timedelta(b))
            for p, n, a, b in intervals
        ],
    )
    result_df = build_regimen_runs(episodes_df, scope, extra_days=extra_days)
    columns = ["hvid", "regimen_start", "products", "regimen_days"]
    assert values(result_df, *columns) == [tuple(run) for run in expected_runs]


def test_run_is_split_at_quarter_boundaries(spark):
    run_df = make_df(
        spark, "regimen_start date, regimen_days int", [("2019-12-31", 93)]
    )
    assert values(
        regimens.split_by_period(run_df, 3), "period_start", "period_days"
    ) == [
        ("2019-10-01", 1),
        ("2020-01-01", 91),
        ("2020-04-01", 1),
    ]


@pytest.mark.parametrize("supportive", [SUPPORTIVE_PRODUCTS, ("ai", "chemo"), ()])
def test_matching_equals_brute_force_removal_of_supportive_products(spark, supportive):
    rng = random.Random(2)
    supportive_sets = subsets(SUPPORTIVE_PRODUCTS)
    observed = [
        core | extra
        for core in subsets("wxyz")
        for extra in supportive_sets
        if core | extra
    ]
    approved = rng.sample(observed, 60)
    expected_matches = {}
    for regimen in observed:
        match = next(
            (regimen - r for r in subsets(supportive) if regimen - r in approved), None
        )
        expected_matches["-".join(sorted(regimen))] = (
            "-".join(sorted(match or regimen)),
            match is not None,
        )
    result_df = matching.match_regimens(
        runs(spark, *[("p", regimen, 30) for regimen in observed]),
        make_approved_df(spark, approved),
        Rules(supportive_products=supportive),
    )
    assert {
        r.regimen_original: (r.regimen, r.matched) for r in result_df.collect()
    } == expected_matches


def test_only_non_null_label_pairs_make_regimen_multi_indication(spark, scope):
    labels = [("A", "X", "old"), ("a", "Y", "old"), ("B", "X", "old"), ("B", "Y", None)]
    columns = ["analog_brand_name", "indication", "patient_segment"]
    analogs = [
        dict(zip(columns, row), tumor_group="T")
        for row in [*labels, (None, "X", "old")]
    ]
    result_df = matching.approved_regimens(
        matching.approvals(table(spark, "analogs", analogs), scope)
    )
    assert values(
        result_df, "regimen", "biomarker", "patient_segment", "label_count"
    ) == [
        ("a", "Multi", "Multi", 2),
        ("b", "Y", "old", 1),
    ]


@pytest.mark.parametrize(
    "new_lot_days, wanted", [(28, [1, 2, 2, 2, None, 3]), (None, [1, 1, 1, 1, None, 2])]
)
def test_new_line_starts_on_switch_or_late_addition(spark, new_lot_days, wanted):
    history = [
        ("a", 28),
        ("ab", 27),
        ("abc", 40),
        ("c", 40),
        (["unknown"], 90),
        ("d", 10),
    ]
    result_df = lines.number_lines(
        runs(spark, *[("p", *run) for run in history]),
        table(spark, "tumor_scope", [("t", 1, new_lot_days)]),
    )
    assert [lot for _, lot in values(result_df, "regimen_start", "lot")] == wanted


def test_frequent_combinations_count_distinct_patients_and_handle_oversized_basket(
    spark,
):
    rng = random.Random(3)
    baskets = [(f"p{rng.randrange(25)}", rng.sample("abcdefg", 4)) for _ in range(40)]
    patient_itemsets = {
        (p, "-".join(sorted(s)))
        for p, drugs in baskets
        for s in subsets(drugs)
        if len(s) > 1
    }
    counts = Counter(name for _, name in patient_itemsets)
    oversized_basket = ("catch-all", [*"abcdefg", *(f"rare{i}" for i in range(60))])
    runs_df = runs(spark, *[(*basket, 30) for basket in [*baskets, oversized_basket]])
    result_df = find_frequent_combinations(
        runs_df, make_approved_df(spark, ["ab"]), min_patients=3
    )
    assert values(result_df, "combination", "patients", "approved") == sorted(
        (name, count + 1, name == "a-b") for name, count in counts.items() if count >= 2
    )
