"""Data quality checks for duplicate lookup keys and for lost or double-counted sales."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.codes import pad_drug_code
from therapyflow.operators.allocation import (
    BRAND_QUARTER_KEY,
    MECHANISM_KEY,
    normalize_mechanism_keys,
    normalize_route_keys,
)
from therapyflow.operators.codes import DESCRIPTION_COLUMNS
from therapyflow.operators.frames import union_all
from therapyflow.operators.launches import INCIDENCE_KEY

log = logging.getLogger(__name__)

# Warn only: the jobs expect drug codes with two products and markets with two estimates.
ADVISORY_CHECKS = ("drug_code", "incidence")

# Relative tolerances for comparing sales totals.
SPLIT_TOLERANCE = 1e-9
RECONCILIATION_TOLERANCE = 1e-6


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has conflicting values for the same key."""


def check_unique_key(
    name: str, lookup: DataFrame, keys: list[str], value: Column | str
) -> DataFrame:
    """Return one row counting a lookup table's keys and those with conflicting values.

    Rows with a null key or value are ignored, and exact duplicates do not fail the check.
    """
    value = F.col(value) if isinstance(value, str) else value
    return (
        lookup.dropna(subset=keys)
        .filter(value.isNotNull())
        .groupBy(*keys)
        .agg((F.min(value) != F.max(value)).alias("ambiguous"))
        .selectExpr(
            f"'{name}' AS check_name",
            "count(*) AS key_count",
            "count_if(ambiguous) AS duplicate_keys",
            "count_if(ambiguous) = 0 AS passed",
        )
    )


def check_diagnosis_keys(descriptions: DataFrame) -> DataFrame:
    return check_unique_key(
        "diagnosis", descriptions, ["diagnosis_code"], F.struct(*DESCRIPTION_COLUMNS)
    )


def check_supply_keys(supply_ref: DataFrame) -> DataFrame:
    normalized = supply_ref.withColumn("product_name", F.lower("product_name"))
    return check_unique_key(
        "supply", normalized, ["product_name"], F.struct("days_supply", "grace_period")
    )


def check_regimen_keys(regimens: DataFrame) -> DataFrame:
    keys = ["tumor", "regimen", "line_of_therapy_approved"]
    return check_unique_key("regimen", regimens, keys, F.struct(*regimens.columns))


def check_sales_keys(national_sales: DataFrame) -> DataFrame:
    normalized = national_sales.withColumn("analog", F.lower("product"))
    return check_unique_key("sales", normalized, BRAND_QUARTER_KEY, "product")


def check_route_keys(routes: DataFrame) -> DataFrame:
    return check_unique_key(
        "route", normalize_route_keys(routes), ["analog"], "route_of_administration"
    )


def check_mechanism_keys(mechanisms: DataFrame) -> DataFrame:
    return check_unique_key(
        "mechanism", normalize_mechanism_keys(mechanisms), MECHANISM_KEY, "class_of_moa"
    )


def check_drug_code_keys(ndc_ref: DataFrame) -> DataFrame:
    normalized = ndc_ref.withColumn("code", pad_drug_code("code"))
    return check_unique_key("drug_code", normalized, ["code"], F.lower("product"))


def check_incidence_keys(incidence: DataFrame) -> DataFrame:
    normalized = incidence.withColumns({name: F.lower(name) for name in INCIDENCE_KEY})
    return check_unique_key("incidence", normalized, INCIDENCE_KEY, "incidence")


def enforce_checks(checks: list[DataFrame], strict: bool = False) -> None:
    """Run key checks as one Spark job and log failures. If `strict`, raise on non-advisory ones."""
    failed = union_all(checks).filter("NOT passed").collect()
    for check in failed:
        log.warning(
            "%s: %d keys have several values", check.check_name, check.duplicate_keys
        )
    fatal = sorted(
        check.check_name for check in failed if check.check_name not in ADVISORY_CHECKS
    )
    if strict and fatal:
        raise DuplicateKeyError(f"failed key checks: {', '.join(fatal)}")


def missing_mechanisms(attributed_sales: DataFrame) -> DataFrame:
    """Return the distinct labelled keys that are missing from the mechanism lookup."""
    unmatched = attributed_sales.filter("class_of_moa IS NULL AND biomarker != 'multi'")
    return unmatched.select(*MECHANISM_KEY).distinct()


def split_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and sales across the multi-indication split, per tumor and in total."""
    combined = union_all(
        [
            before.selectExpr("tumor", "1 AS rows_before", "sales AS sales_before"),
            after.selectExpr(
                "tumor",
                "1 AS rows_after",
                "int(biomarker = 'multi') AS unsplit_rows",
                "sales AS sales_after",
            ),
        ]
    )
    measures = [
        "rows_before",
        "rows_after",
        "unsplit_rows",
        "sales_before",
        "sales_after",
    ]
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    per_tumor = combined.groupBy("tumor").agg(*sum_exprs)
    # Avoid rollup, which returns no grand total row for empty input.
    totals = union_all(
        [
            per_tumor.selectExpr("false AS is_total", "*"),
            per_tumor.agg(*sum_exprs).selectExpr("true AS is_total", "*"),
        ]
    )
    within_tolerance = (
        f"abs(sales_after - sales_before) <= {SPLIT_TOLERANCE} * abs(sales_before)"
    )
    return totals.withColumn("conserved", F.expr(within_tolerance))


def reconcile_sales(allocated: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare allocated and national sales per quarter for brands that have allocations."""
    combined = union_all(
        [allocated.select(*BRAND_QUARTER_KEY, "origin", "sales"), sales]
    )
    quarterly_totals = combined.groupBy(*BRAND_QUARTER_KEY).agg(
        F.expr("sum(tot_sales) AS national_sales"),
        F.expr("sum(if(origin = 'claims', sales, 0D)) AS claims_sales"),
        F.expr("sum(if(origin = 'history', sales, 0D)) AS history_sales"),
        F.expr("count(origin) AS allocations"),
    )
    diff_expr = "claims_sales + history_sales - national_sales"
    status_expr = f"""
        CASE WHEN national_sales IS NULL THEN 'no_national'
             WHEN abs({diff_expr}) <= {RECONCILIATION_TOLERANCE} * abs(national_sales) THEN 'balanced'
             WHEN {diff_expr} > 0 THEN 'over' ELSE 'under' END"""
    return (
        quarterly_totals.withColumn(
            "allocations", F.sum("allocations").over(Window.partitionBy("analog"))
        )
        .filter("allocations > 0")
        .drop("allocations")
        .withColumn("status", F.expr(status_expr))
    )
