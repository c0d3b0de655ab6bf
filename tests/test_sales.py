"""Test sales ingestion, allocation and data quality checks against hand-computed results."""

import pytest
from pytest import approx

from tests.support.frames import make_df, table, values
from therapyflow import Rules
from therapyflow.operators import allocation, national_sales, quality, reports


def make_sales_df(spark, *rows):
    defaults = {
        "analog": "a",
        "calendar_quarter": "2020 Q1",
        "tumor": "lung",
        "regimen": "a",
        "lot_tag": "1L",
        "biomarker": "multi",
        "patient_segment": "multi",
        "sales": 100.0,
    }
    return table(spark, "final_sales", [defaults | row for row in rows])


def test_national_sales_sums_wide_and_long_extracts(spark):
    wide_df = make_df(
        spark,
        """product string, country string, units_total string, sales_usd_mnf_12_1998 string,
           USD_MNF_Q2_2017 string, usd_mnf_q3_2017 string""",
        [
            ("A", "US", "9", "n/a", "5", "1000"),
            ("A", "US", "9", None, "-2", None),
            ("A", "us", "9", "1", None, None),
        ],
    )
    no_quarters_df = make_df(spark, "product string, country string", [("A", "US")])
    rows = [(1, "US", "A", "Q3 2017", "$1,000")] * 2 + [(1, "US", "A", "Total", "7")]
    long_df = table(spark, "sales_long", rows)
    assert values(
        national_sales.national_sales([wide_df, no_quarters_df], long_df)
    ) == [
        ("A", "1998 Q4", None),
        ("A", "2017 Q2", 3.0),
        ("A", "2017 Q3", 2000.0),
    ]


def test_sales_are_allocated_by_days_attributed_to_start_quarter(spark):
    regimens_df = table(
        spark,
        "regimens",
        [
            {
                "tumor": "lung",
                "regimen_start": "2020-03-31",
                "regimen": name,
                "regimen_days": days,
            }
            for name, days in {"a": 299, "a-b-chemo": 99, "chemo": 500}.items()
        ],
    )
    brands_df = make_df(
        spark, "tumor_group string, brand string", [("lung", name) for name in "aab"]
    )
    sales_df = make_df(
        spark,
        "analog string, calendar_quarter string, tot_sales double",
        [("a", "2020 Q1", 80.0)],
    )
    result_df = allocation.allocate_by_share_of_days(
        allocation.treatment_days(regimens_df, brands_df), sales_df
    )
    assert values(
        result_df, "analog", "mono_doublet_triplet", "regimen_days", "prop", "sales"
    ) == [
        ("a", "Mono", 300, 0.75, 60.0),
        ("a", "Triplet", 100, 0.25, 20.0),
        ("b", "Triplet", 100, 1.0, 0.0),
    ]


@pytest.mark.parametrize(
    "own_segments, segments", [(False, "xy"), (True, ["old", "young"])]
)
def test_multi_indication_rows_are_split_when_fractions_exist(
    spark, own_segments, segments
):
    fractions = [("Lung", "a", "1L", "X", "Old", 0.25)] * 2 + [
        ("lung", "a", "1L", "Y", "Young", 0.75)
    ]
    sales_df = make_sales_df(spark, {}, {"regimen": "b"}, {"biomarker": "z"})
    split_df = allocation.split_multi_indication(
        sales_df,
        table(spark, "epi_split", fractions),
        Rules(split_segments=own_segments),
    )
    assert values(split_df, "biomarker", "patient_segment", "sales") == [
        ("multi", "multi", 100.0),
        ("x", segments[0], 25.0),
        ("y", segments[1], 75.0),
        ("z", "multi", 100.0),
    ]
    total_df = quality.split_totals(sales_df, split_df).filter("is_total")
    assert values(total_df) == [(True, None, 3, 4, 1, 300.0, 300.0, True)]


def test_market_share_requires_non_null_market_key_and_nonzero_sales(spark):
    sales_df = make_sales_df(
        spark,
        {"sales": 30.0},
        {"sales": 10.0, "regimen": None},
        {"sales": 0.0, "calendar_quarter": "2020 Q2"},
        {"sales": 5.0, "lot_tag": None},
    )
    shares_df = allocation.with_market_shares(
        sales_df.drop("ms_ref", "market_share", "peak_share")
    )
    assert values(shares_df, "sales", "ms_ref", "market_share", "peak_share") == [
        (0.0, 0.0, None, 0.75),
        (5.0, None, None, None),
        (10.0, 40.0, 0.25, None),
        (30.0, 40.0, 0.75, 0.75),
    ]


def test_pivot_averages_values_and_orders_columns_chronologically(spark):
    sales_df = make_sales_df(
        spark, {}, {"sales": 50.0}, {"calendar_quarter": "2019 Q4", "sales": None}
    )
    pivoted_df = reports.pivot_quarters(sales_df, "sales")
    assert pivoted_df.columns == [*reports.PIVOT_KEY, "2019 Q4", "2020 Q1"]
    unpivoted_df = reports.unpivot_quarters(pivoted_df, "average")
    assert values(unpivoted_df, "calendar_quarter", "average") == [
        ("2020 Q1", approx(75))
    ]


def test_key_check_ignores_duplicate_rows_and_nulls(spark):
    routes = [
        ("A", "IV"),
        ("a", "IV"),
        ("a", None),
        (None, "IV"),
        ("b", "IV"),
        ("B", "Oral"),
    ]
    assert values(quality.check_route_keys(table(spark, "routes", routes))) == [
        ("route", 2, 1, False)
    ]


def test_strict_mode_raises_only_for_blocking_failures(spark, caplog):
    route_check_df = quality.check_route_keys(
        table(spark, "routes", [("b", "IV"), ("b", "Oral")])
    )
    ndc_ref_df = table(spark, "ndc_ref", [("NDC", "1", "a"), ("NDC", "01", "b")])
    drug_check_df = quality.check_drug_code_keys(ndc_ref_df)
    quality.enforce_checks([route_check_df])
    quality.enforce_checks([drug_check_df], strict=True)
    assert "route" in caplog.text and "drug_code" in caplog.text
    with pytest.raises(quality.DuplicateKeyError, match="checks: route$"):
        quality.enforce_checks([route_check_df, drug_check_df], strict=True)
