"""Allocate national sales to regimens, lines and indications, and compute market shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.dates import to_quarter_label, year_first
from therapyflow.functions.numbers import finite
from therapyflow.functions.regimens import (
    combination_type,
    therapy_line_label,
    split_regimen_name,
)
from therapyflow.operators.frames import union_all
from therapyflow.operators.lines import LABEL_COLUMNS
from therapyflow.operators.regimens import split_by_period
from therapyflow.operators.skew import (
    broadcast_if_small,
    materialize_if_large,
    salted_join,
    with_group_aggregates,
)
from therapyflow.rules import DEFAULT_RULES, Rules

BRAND_QUARTER_KEY = ["analog", "calendar_quarter"]
USAGE_KEY = ["tumor", "regimen", "lot_tag"]
MECHANISM_KEY = [
    "tumor",
    "analog_molecule_name",
    "biomarker",
    "patient_segment",
    "lot_tag",
]
MARKET_QUARTER_KEY = ["biomarker", "lot_tag", "calendar_quarter"]
BRAND_MARKET_KEY = ["analog", "regimen", "biomarker", "lot_tag"]


def explode_by_analog(regimens: DataFrame, brands: DataFrame) -> DataFrame:
    """Explode each regimen into one row per brand (`analog`) that is tracked for its tumor."""
    tracked_brands = brands.selectExpr("tumor_group AS tumor", "brand AS analog")
    drugs = regimens.withColumn(
        "analog", F.explode(F.array_distinct(split_regimen_name("regimen")))
    )
    return drugs.join(
        broadcast_if_small(tracked_brands), ["tumor", "analog"], "left_semi"
    )


def filter_tracked_brand_sales(sales: DataFrame, brands: DataFrame) -> DataFrame:
    """Filter `national_sales.brand_sales` to the few brands that can appear in `treatment_days`."""
    tracked_brands = brands.selectExpr("brand AS analog")
    return sales.join(broadcast_if_small(tracked_brands), "analog", "left_semi")


def treatment_days(
    regimens: DataFrame, brands: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum treatment days by tracked brand, regimen, line and regimen start quarter."""
    quarterly = regimens.groupBy(
        to_quarter_label("regimen_start").alias("calendar_quarter"),
        "tumor",
        "regimen",
        therapy_line_label(F.col("lot")).alias("lot_tag"),
        *LABEL_COLUMNS,
    ).agg(F.expr(f"sum(regimen_days + {rules.extra_days}) AS regimen_days"))
    return explode_by_analog(quarterly, brands).select(
        *BRAND_QUARTER_KEY,
        *USAGE_KEY,
        combination_type(F.size(split_regimen_name("regimen"))).alias(
            "mono_doublet_triplet"
        ),
        *LABEL_COLUMNS,
        "regimen_days",
    )


def _allocate(usage: DataFrame, days_col: str, sales: DataFrame) -> DataFrame:
    """Allocate each brand's quarterly sales across its rows in proportion to `days_col`."""
    usage = materialize_if_large(usage, "treatment-days")
    with_totals = with_group_aggregates(
        usage, BRAND_QUARTER_KEY, tot_days=F.sum(days_col)
    )
    return salted_join(
        with_totals, sales, BRAND_QUARTER_KEY, "left", keys_from=usage
    ).selectExpr(
        *with_totals.columns,
        f"try_divide({days_col}, tot_days) AS prop",
        "tot_sales",
        "coalesce(prop * tot_sales, 0D) AS sales",
    )


def allocate_by_share_of_days(days: DataFrame, sales: DataFrame) -> DataFrame:
    """Allocate `national_sales.brand_sales` over the rows of `treatment_days`."""
    lowercase_labels = {
        label: F.lower(label) for label in ("biomarker", "patient_segment")
    }
    return _allocate(days.withColumns(lowercase_labels), "regimen_days", sales)


def allocate_by_calendar_days(
    lines: DataFrame, brands: DataFrame, sales: DataFrame
) -> DataFrame:
    """Allocate sales by the patient days that fall within each calendar quarter."""
    quarterly = (
        split_by_period(lines, months=3)
        .groupBy(*USAGE_KEY, "period_start")
        .agg(F.sum("period_days").alias("treatment_days"))
        .withColumn("calendar_quarter", to_quarter_label("period_start"))
    )
    allocated = _allocate(explode_by_analog(quarterly, brands), "treatment_days", sales)
    return allocated.select(
        *BRAND_QUARTER_KEY, *USAGE_KEY, "treatment_days", "prop", "sales"
    )


def distinct_biomarker_tumors(analogs: DataFrame) -> DataFrame:
    """Return the distinct lowercase (`biomarker`, `tumor`) pairs among the approved regimens."""
    pairs = analogs.selectExpr(
        "lower(indication) AS biomarker", "lower(tumor_group) AS tumor"
    )
    return pairs.distinct()


def combine_sales(
    claim_sales: DataFrame, history: DataFrame, analogs: DataFrame
) -> DataFrame:
    """Union claim-based and historical sales into one schema, tagged by `origin`.

    History has no tumor column, so each row is duplicated in full per tumor with its biomarker.
    """
    normalized_history = (
        history.withColumn("calendar_quarter", year_first("quarter"))
        .selectExpr(
            "'history' AS origin",
            "lower(analog_brand_name) AS analog",
            "calendar_quarter",
            "analog_molecule_name AS regimen",
            "line_of_therapy_approved AS lot_tag",
            "mono_doublet_triplet",
            "lower(indication) AS biomarker",
            "replace(lower(patient_segment), '  ', ' ') AS patient_segment",
            "replace(analog_molecule_name, '  ', ' ') AS analog_molecule_name",
            "coalesce(sales_final, 0D) AS sales",
        )
        .join(
            broadcast_if_small(distinct_biomarker_tumors(analogs)), "biomarker", "left"
        )
    )
    return union_all(
        [claim_sales.selectExpr("'claims' AS origin", "*"), normalized_history]
    )


def normalize_route_keys(routes: DataFrame) -> DataFrame:
    """Normalize the route lookup's join key to match the sales table."""
    return routes.selectExpr(
        "lower(analog_brand_name) AS analog", "route_of_administration"
    )


def normalize_mechanism_keys(mechanisms: DataFrame) -> DataFrame:
    """Normalize the mechanism lookup's join keys to match the sales table."""
    return mechanisms.selectExpr(
        "lower(tumor_group) AS tumor",
        "analog_molecule_name",
        "lower(indication) AS biomarker",
        "lower(patient_segment) AS patient_segment",
        "line_of_therapy_approved AS lot_tag",
        "class_of_moa",
    )


def with_route_and_mechanism(
    sales: DataFrame, routes: DataFrame, mechanisms: DataFrame
) -> DataFrame:
    """Add route and mechanism, taking the minimum value per key to avoid join fan-out."""
    route_lookup = (
        normalize_route_keys(routes)
        .groupBy("analog")
        .agg(F.min("route_of_administration").alias("route_of_administration"))
    )
    mechanism_lookup = (
        normalize_mechanism_keys(mechanisms)
        .groupBy(*MECHANISM_KEY)
        .agg(F.min("class_of_moa").alias("class_of_moa"))
    )
    with_route = salted_join(sales, route_lookup, ["analog"], "left")
    return salted_join(
        with_route, mechanism_lookup, MECHANISM_KEY, "left", keys_from=sales
    ).select(*sales.columns, "route_of_administration", "class_of_moa")


def split_multi_indication(
    sales: DataFrame, epi_split: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each row labelled 'multi' into one row per indication of its regimen.

    Fractions are used as is; `quality.split_totals` reports where they do not sum to 1.
    """
    segment_col = "patient_segment" if rules.split_segments else "biomarker"
    splits = epi_split.selectExpr(
        "lower(tumor_group) AS tumor",
        "regimen",
        "line_of_therapy_approved AS lot_tag",
        f"""struct(lower(biomarker) AS biomarker, lower({segment_col}) AS segment,
                   split, patient_segment_epi_prevalence) AS part""",
    )
    splits_by_usage = splits.groupBy(*USAGE_KEY).agg(
        F.collect_set("part").alias("parts")
    )
    return (
        sales.join(broadcast_if_small(splits_by_usage), USAGE_KEY, "left")
        .withColumn(
            "part", F.expr("explode_outer(if(biomarker = 'multi', parts, NULL))")
        )
        .withColumns(
            {
                "sales": F.col("sales")
                * F.coalesce(finite(F.col("part.split")), F.lit(1.0)),
                "biomarker": F.coalesce("part.biomarker", "biomarker"),
                "patient_segment": F.expr(
                    "coalesce(if(patient_segment = 'multi', part.segment, NULL), patient_segment)"
                ),
            }
        )
        .select(*sales.columns)
    )


def with_market_shares(sales: DataFrame) -> DataFrame:
    """Build the final sales table by adding each row's quarterly market share and peak share.

    Each metric is null where its market or regimen key is incomplete. A large `sales` is scanned
    three times (twice for only a few columns), so it should be materialized.
    """

    def mask_if_key_null(keys: list[str], value_col: str) -> str:
        return f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, NULL, {value_col})"

    market_total = F.expr(f"sum({mask_if_key_null(MARKET_QUARTER_KEY, 'sales')})")
    with_shares = with_group_aggregates(
        sales, MARKET_QUARTER_KEY, ms_ref=market_total
    ).withColumn("market_share", F.try_divide("sales", "ms_ref"))
    peak = F.expr(f"max({mask_if_key_null(BRAND_MARKET_KEY, 'market_share')})")
    return with_group_aggregates(
        with_shares, BRAND_MARKET_KEY, peak_share=peak
    ).withColumns(
        {
            "mono_doublet_triplet": F.initcap("mono_doublet_triplet"),
            "year": F.substring("calendar_quarter", 1, 4),
        }
    )
