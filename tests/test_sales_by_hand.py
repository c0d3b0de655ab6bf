"""Test the market model and sales reports against hand-computed results."""

import pytest

from tests.support.frames import make_df, table, values
from therapyflow.models.shapes import fit_uptake_curves
from therapyflow.operators import (
    allocation,
    audits,
    comparisons,
    launches,
    national_sales,
    quality,
    reports,
    uptake,
)
from therapyflow.sources.schemas import ENTRY_KEY

BRAND_SALES_SCHEMA = "analog string, calendar_quarter string, tot_sales double"


def entries(spark, schema, *rows):
    """Build a DataFrame from (brand, indication, ...) rows, with a constant line and segment."""
    df = make_df(spark, f"analog_brand_name string, indication string, {schema}", rows)
    return df.selectExpr(
        "*", "'1L' AS line_of_therapy_approved", "'All' AS patient_segment"
    )


def make_table_with_defaults(spark, name, columns, *rows, **defaults):
    """Build the named table from values for `columns`; other columns use `defaults` or null."""
    return table(
        spark, name, [defaults | dict(zip(columns.split(), row)) for row in rows]
    )


def final_sales(spark, columns, *rows, **defaults):
    return make_table_with_defaults(spark, "final_sales", columns, *rows, **defaults)


def test_launch_calendar_counts_new_markets_once_and_ignores_entries_outside_window(
    spark,
):
    entries_df = entries(
        spark,
        "approval_date date, in_window boolean",
        ("Old", "X", "1997-12-31", False),
        *[(brand, market, "2000-01-01", True) for brand, market in ("AX", "BX", "AY")],
        *[("C", market, "2001-01-01", True) for market in "XZ"],
    )
    calendar = values(launches.launch_calendar(entries_df))
    assert calendar == [
        ("2000-01-01", 1, 3, 2, 2, 2, 3),
        ("2001-01-01", 2, 2, 1, 2, 1, 5),
    ]


def test_weight_only_change_starts_curve_at_previous_change(spark):
    change_log_df = entries(
        spark,
        "change_date date, share_changed boolean",
        ("A", "X", "2000-01-31", True),
        ("A", "X", "2000-02-01", False),
        ("A", "X", "2000-06-15", False),
        ("A", "X", "2001-01-01", True),
    ).selectExpr(
        "*", "2 time_to_peak", "1 market_share", "1 uptake_curve", "1 epi_proportion"
    )
    result_df = uptake.share_transitions(
        change_log_df, uptake.MonthAxis(base=2000 * 12)
    )
    months = values(result_df, "change_no", "month_tag", "start_month", "peak_month")
    assert months == [(1, 0, 0, 24), (2, 1, 0, 24), (3, 5, 1, 25), (4, 12, 12, 36)]


def test_brand_sales_are_allocated_by_quarterly_weighted_share(spark):
    monthly_df = entries(
        spark,
        "month_start date, weighted_share double",
        *[
            ("A", "X", "2000-01-01", 10),
            ("A", "X", "2000-03-01", 20),
            ("A", "Y", "2000-03-01", 10),
        ],
        *[
            ("A", "Z", "2000-03-01", None),
            ("A", "X", "2000-04-01", 0),
            ("A", "X", "2000-07-01", 5),
        ],
    )
    details_schema = "analog_molecule_name string, mono_doublet_triplet string"
    allocation_df = uptake.quarter_allocation(
        monthly_df, entries(spark, details_schema, *[("A", m) for m in "XYZ"])
    )
    assert values(
        allocation_df, "quarter", "indication", "total_share", "final_allocation"
    ) == [
        ("Q1 2000", "X", 30, 0.75),
        ("Q1 2000", "Y", 10, 0.25),
        ("Q1 2000", "Z", None, None),
        ("Q2 2000", "X", 0, None),
        ("Q3 2000", "X", 5, 1.0),
    ]
    sales_df = make_df(
        spark, BRAND_SALES_SCHEMA, [("a", "2000 Q1", 200), ("a", "2000 Q2", 7)]
    )
    history_df = national_sales.historical_sales(allocation_df, sales_df).orderBy(
        "quarter", "indication"
    )
    assert [row.sales_final for row in history_df.collect()] == [
        150,
        50,
        None,
        None,
        None,
    ]


def test_order_of_entry_includes_competitors_without_sales_but_excludes_markets_without_sales(
    spark,
):
    history_df = entries(
        spark,
        "quarter string, sales_final double",
        *[("A", "X", "Q1", 5), ("A", "X", "Q2", 30), ("B", "X", "Q2", 10)],
        *[
            ("A", "X", "Q3", 0),
            ("B", "X", "Q3", None),
            ("B", "Y", "Q1", 8),
            ("A", "Y", "Q1", None),
        ],
    )
    entry_orders = [
        ("A", "X", 1),
        ("A", "X", 1),
        ("B", "X", 2),
        ("B", "Y", 1),
        ("A", "Y", 2),
    ]
    shares_df = reports.market_sales_shares(history_df)
    result_df = reports.order_of_entry_shares(
        shares_df, entries(spark, "entry_order int", *entry_orders)
    )
    assert values(result_df) == [
        (1, 1, 1, 1, 1.0),
        (2, 1, 2, 2, 0.875),
        (2, 2, 2, 2, 0.125),
    ]


def test_sales_are_aligned_to_first_approval_quarter(spark):
    approvals = [
        ("A", "2000-03-31"),
        ("a", "2005-01-01"),
        ("B", "1997-12-31"),
        ("C", "1998-01-01"),
    ]
    launches_df = make_table_with_defaults(
        spark, "launches", "analog_brand_name approval_date", *approvals
    )
    sales_rows = [("a", "1999 Q4", 99), ("a", "2000 Q1", -5), ("a", "2001 Q2", 20)]
    sales_df = make_df(
        spark,
        BRAND_SALES_SCHEMA,
        [*sales_rows, ("b", "2000 Q1", 1), ("c", "2000 Q1", 0)],
    )
    actual = values(reports.launch_aligned_sales(launches_df, sales_df))
    assert actual == [("a", "2000 Q1", 0, -5, -0.25), ("a", "2001 Q2", 5, 20, 1.0)]


def test_curve_fit_requires_four_points_and_breaks_ties_by_faster_curve(spark):
    curves_df = table(spark, "uptake_curves", [(1, 0, 0, 1), (2, 0, 1), (3, 0, 1)])
    points = [("linear", quarter, (quarter + 1) / 8) for quarter in range(4)]
    points += [
        ("mature", quarter, 0.5 if quarter < 16 else 0) for quarter in range(13, 17)
    ]
    points += [("level", quarter, 1) for quarter in range(12, 16)]
    aligned_df = make_df(
        spark, "analog string, quarter_no int, peak_fraction double", points
    )
    actual = values(fit_uptake_curves(aligned_df, uptake.stretch_curves(curves_df)))
    assert actual == [("level", 4, 1, 1, 0), ("linear", 4, 2, 2, pytest.approx(0))]


def test_sales_are_allocated_by_calendar_days_in_each_quarter(spark):
    runs = [("a-b", "1L", "2020-03-02", 31), ("a", None, "2020-03-22", 10)]
    schema = "regimen string, lot_tag string, regimen_start date, regimen_days int"
    lines_df = make_df(spark, schema, runs).selectExpr("*", "'t' AS tumor")
    brands_df = make_df(
        spark, "tumor_group string, brand string", [("t", "a"), ("t", "a"), ("u", "b")]
    )
    sales_df = make_df(spark, BRAND_SALES_SCHEMA, [("a", "2020 Q1", 100)])
    assert values(
        allocation.allocate_by_calendar_days(lines_df, brands_df, sales_df)
    ) == [
        ("a", "2020 Q1", "t", "a", None, 10, 0.25, 25),
        ("a", "2020 Q1", "t", "a-b", "1L", 30, 0.75, 75),
        ("a", "2020 Q2", "t", "a-b", "1L", 1, 1.0, 0),
    ]


def test_historical_sales_are_duplicated_for_each_tumor_sharing_a_biomarker(spark):
    history_df = make_table_with_defaults(
        spark,
        "historical_sales",
        " ".join([*ENTRY_KEY, "analog_molecule_name", "quarter", "sales_final"]),
        ("A", "X+", "1L", "Frail,  Old", "mab  nib", "Q3 2001", 40),
        ("A", "Y", "1L", "All", "mab", "Q4 2001", None),
    )
    indication_tumors = [("x+", "Lung"), ("X+", "lung"), ("X+", "Skin"), ("Z", "Lung")]
    analogs_df = make_table_with_defaults(
        spark, "analogs", "indication tumor_group", *indication_tumors
    )
    claims_df = final_sales(
        spark, "analog calendar_quarter sales", ("a", "2020 Q1", 7)
    ).drop("origin")
    combined_df = allocation.combine_sales(claims_df, history_df, analogs_df)
    label_cols = [
        "tumor",
        "biomarker",
        "patient_segment",
        "regimen",
        "analog_molecule_name",
    ]
    assert values(
        combined_df, "origin", "analog", "calendar_quarter", *label_cols, "sales"
    ) == [
        ("claims", "a", "2020 Q1", None, None, None, None, None, 7),
        (
            "history",
            "a",
            "2001 Q3",
            "lung",
            "x+",
            "frail, old",
            "mab  nib",
            "mab nib",
            40,
        ),
        (
            "history",
            "a",
            "2001 Q3",
            "skin",
            "x+",
            "frail, old",
            "mab  nib",
            "mab nib",
            40,
        ),
        ("history", "a", "2001 Q4", None, "y", "all", "mab", "mab", 0),
    ]
    assert values(audits.find_duplicated_history(history_df, analogs_df)) == [
        ("x+", 1, 40, 2, 40)
    ]


def test_attribute_lookup_uses_min_value_and_reports_missing_mechanisms(spark):
    defaults = {"tumor": "t", "analog_molecule_name": "mab", "patient_segment": "all"}
    labels = [
        ("a", "x", "1L"),
        ("a", "x", None),
        ("b", "x", None),
        ("b", "multi"),
        ("b", None),
    ]
    sales_df = final_sales(spark, "analog biomarker lot_tag", *labels, **defaults)
    routes_df = table(spark, "routes", [("A", "Oral"), ("a", "IV"), ("A", None)])
    mechanisms = [
        ("T", "mab", "X", line, "All", name) for line in ("1L", None) for name in "ZY"
    ]
    sales_df = sales_df.drop("route_of_administration", "class_of_moa")
    result_df = allocation.with_route_and_mechanism(
        sales_df, routes_df, table(spark, "mechanisms", mechanisms)
    )
    assert values(
        result_df, "analog", "lot_tag", "route_of_administration", "class_of_moa"
    ) == [
        ("a", None, "IV", None),
        ("a", "1L", "IV", "Y"),
        *[("b", None, None, None)] * 3,
    ]
    assert values(quality.missing_mechanisms(result_df)) == [
        ("t", "mab", "x", "all", None)
    ]


def test_reconciliation_tolerance_is_one_part_per_million(spark):
    allocated_df = final_sales(
        spark,
        "calendar_quarter origin sales",
        *[("Q1", "claims", 600_000), ("Q1", "history", 400_000.5)],
        *[("Q2", "claims", 1_000_002), ("Q4", "history", 0)],
        analog="a",
    )
    national_rows = [("a", quarter, 1e6) for quarter in ("Q1", "Q2", "Q3")] + [
        ("unfollowed", "Q1", 5)
    ]
    assert values(
        quality.reconcile_sales(
            allocated_df, make_df(spark, BRAND_SALES_SCHEMA, national_rows)
        )
    ) == [
        ("a", "Q1", 1e6, 600_000, 400_000.5, "balanced"),
        ("a", "Q2", 1e6, 1_000_002, 0, "over"),
        ("a", "Q3", 1e6, 0, 0, "under"),
        ("a", "Q4", None, 0, 0, "no_national"),
    ]


def test_export_ends_at_latest_national_sales_quarter(spark):
    rows = [
        ("2020 Q2", "multi"),
        ("2020 Q2", "multi"),
        ("2020 Q3", "x"),
        ("2020 Q1", None),
    ]
    national_df = table(
        spark, "national_sales", [("A", "2020 Q1", 1), (None, "2020 Q2", None)]
    )
    result_df = reports.select_export_rows(
        final_sales(spark, "calendar_quarter biomarker", *rows), national_df
    )
    assert values(result_df, "calendar_quarter", "biomarker") == rows[:2]


def test_peak_quarter_is_first_quarter_to_reach_peak_share(spark):
    export_df = final_sales(
        spark,
        "calendar_quarter market_share sales",
        *[("2019 Q3", 0, 100), ("2019 Q4", 0.2, 1), ("2020 Q2", 0.5 - 1e-12, 2)],
        *[("2020 Q2", 0.1, 4), ("2020 Q3", 0.5, 8), ("2020 Q4", None, 100)],
        **{"analog": "a", "regimen": "a", "biomarker": "x", "lot_tag": "1L"},
    )
    actual = values(reports.peak_share_benchmarks(export_df))
    assert actual == [("a", "a", "x", "1L", 0.5, "2019 Q4", "2020 Q2", 2, 3, 15)]


def test_year_over_year_growth_requires_consecutive_years(spark):
    export_df = final_sales(
        spark,
        "class_of_moa year analog sales",
        *[("M", "2019", "a", 10), ("M", "2020", "a", 20), ("M", "2020", "b", 10)],
        *[("M", "2022", "a", 0), (None, "2020", "c", 10)],
    )
    assert values(reports.mechanism_trend(export_df).drop("tumor")) == [
        (None, "2020", 10, 1, 0.25, None),
        ("M", "2019", 10, 1, 1.0, None),
        ("M", "2020", 30, 2, 0.75, 3.0),
        ("M", "2022", 0, 1, None, None),
    ]


def test_only_negative_and_decimal_amounts_are_misparsed(spark):
    amounts = [
        ("A", "$1,200"),
        ("A", "-3"),
        ("B", "2.50"),
        ("C", "1,000"),
        ("C", "12 USD"),
    ]
    defaults = {"country": "US", "calendar_quarter": "Q1 2020"}
    extract_df = make_table_with_defaults(
        spark, "sales_long", "product usd_mnf", *amounts, **defaults
    )
    result_df = audits.find_misparsed_amounts(extract_df)
    assert values(result_df) == [
        ("A", "2020 Q1", 1203, 1197, 6),
        ("B", "2020 Q1", 250, 2.5, 247.5),
    ]


def test_extract_overlap_compares_parseable_amounts_per_pack(spark):
    wide_rows = [
        (1, "É", "10"),
        (1, "é", "10"),
        (2, "É", "-20"),
        (3, "É", "1,000"),
        (None, None, "5"),
    ]
    wide_df = make_df(
        spark, "pack_id long, product string, usd_mnf_q3_2017 string", wide_rows
    )
    wide_df = wide_df.selectExpr("*", "'US' AS country")
    long_rows = [
        (1, "É", "Q3 2017", "$1,0"),
        (3, "É", "Q3 2017", "4"),
        (4, "É", "Q2 2017", "9"),
    ]
    long_df = make_table_with_defaults(
        spark,
        "sales_long",
        "pack_id product calendar_quarter usd_mnf",
        *long_rows,
        country="US",
    )
    actual = values(
        national_sales.compare_extract_overlap(
            [wide_df], long_df, columns=("usd_mnf_q3_2017",)
        )
    )
    assert actual == [
        (None, "2017 Q3", 5, None, None, 0, 0),
        ("é", "2017 Q3", 0, 14, None, 1, 1),
    ]
    with pytest.raises(ValueError, match="'pack_id', 'usd_mnf_q1_2018'"):
        national_sales.compare_extract_overlap([wide_df.drop("pack_id")], long_df)


def test_only_last_modelled_quarter_is_compared_with_each_observed_year(spark):
    sales_df = final_sales(
        spark,
        "origin calendar_quarter biomarker sales analog",
        *[("history", "2014 Q3", "z", 9), ("history", "2015 Q1", "z", 0)],
        *[("history", "2014 Q4", "x", 3), ("history", "2014 Q4", "y", 1)],
        *[("claims", "2020 Q1", "x", 1), ("claims", "2020 Q4", "z", 1)],
        *[
            ("claims", "2020 Q1", "multi", 9),
            ("claims", "2020 Q1", "x", 9, "unmodelled"),
        ],
        **{"analog": "a", "lot_tag": "1L"},
    )
    assert values(comparisons.compare_modelled_to_observed(sales_df)) == [
        ("a", "2020", "x", "1L", 0.75, 0.5, 0.5),
        ("a", "2020", "y", "1L", 0.25, 0.0, 0.5),
        ("a", "2020", "z", "1L", 0.0, 0.5, 0.5),
    ]


def test_restatement_compares_only_previously_published_quarters(spark):
    columns = "analog calendar_quarter sales market_share origin"
    old_rows = [("a", "Q1", 1, 0.5), ("a", "Q1", 1, None), ("b", "Q1", 2)]
    old_df = final_sales(
        spark, columns, *old_rows, ("a", "Q2", 9, 1, "history"), origin="claims"
    )
    new_rows = [("a", "Q1", 3, 0.75), ("c", "Q1", 1, 0.25), ("a", "Q2", 5, 1)]
    new_df = final_sales(spark, columns, *new_rows, origin="claims")
    assert values(
        comparisons.compare_restated_sales(old_df, new_df).drop(
            "tumor", "biomarker", "lot_tag"
        )
    ) == [
        ("a", "Q1", "both", 2, 3, 0.5, 0.75),
        ("b", "Q1", "old", 2, None, None, None),
        ("c", "Q1", "new", None, 1, None, 0.25),
    ]
    assert comparisons.compare_restated_sales(old_df.limit(0), new_df).isEmpty()
