"""Build the approved regimens and match observed regimens against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.regimens import product_set, format_regimen
from therapyflow.operators.codes import filter_in_scope
from therapyflow.operators.skew import broadcast_if_small
from therapyflow.rules import DEFAULT_RULES, Rules

# `drug1` is omitted: it is the brand's own molecule, which claims identify by brand name.
REGIMEN_COLUMNS = ["analog_brand_name", "drug2", "drug3", "drug4", "drug5"]


def approvals(analogs: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the approvals for in-scope tumors, each with its `tumor` and set of `products`."""
    return (
        filter_in_scope(analogs, scope)
        .withColumnRenamed("tumor_group", "tumor")
        .withColumn("products", product_set(*REGIMEN_COLUMNS))
        .filter("size(products) > 0")
    )


def approved_regimens(approvals_df: DataFrame) -> DataFrame:
    """Return the labels per tumor, regimen and line, using 'Multi' where there are several."""
    regimen = format_regimen("products").alias("regimen")
    grouped = approvals_df.groupBy("tumor", regimen, "line_of_therapy_approved").agg(
        F.expr("max(indication) AS biomarker"),
        F.expr("max(patient_segment) AS patient_segment"),
        F.expr("max(analog_molecule_name) AS analog_molecule_name"),
        F.expr("""size(collect_set(struct(indication, patient_segment))
                    FILTER (WHERE indication IS NOT NULL AND patient_segment IS NOT NULL))
               AS label_count"""),
    )
    return grouped.withColumns(
        {
            label: F.expr(f"if(label_count > 1, 'Multi', {label})")
            for label in ("biomarker", "patient_segment")
        }
    )


def _rank_approved_variants(
    approvals_df: DataFrame, core: Column, supportive: tuple[str, ...]
) -> DataFrame:
    """Collect the approved product sets per tumor and core, sorted by match priority.

    Larger sets rank first because they require fewer removals. Ties go to the set that omits the
    earliest-listed supportive product. Neither criterion depends on the run being matched.
    """
    sort_key = F.struct(
        -F.size("products"),
        *[F.array_contains("products", name) for name in supportive],
    )
    ranked = F.sort_array(F.collect_set(F.struct(sort_key, "products")))
    return approvals_df.groupBy("tumor", core.alias("core")).agg(
        ranked["products"].alias("variants")
    )


def match_regimens(
    runs: DataFrame, approvals_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each `long_enough` run to an approved set by removing the fewest supportive products.

    A run can only match an approved set with the same core (its non-supportive products), so a
    single join on the core avoids enumerating every subset.
    """
    core = F.array_except("products", F.lit(list(rules.supportive_products)))
    variants = _rank_approved_variants(approvals_df, core, rules.supportive_products)
    best_match = F.expr(
        "get(filter(variants, it -> size(array_except(it, products)) = 0), 0)"
    )
    resolved_products = F.coalesce("best", "products")
    return (
        runs.filter("long_enough")
        .withColumn("core", core)
        .join(broadcast_if_small(variants), ["tumor", "core"], "left")
        .withColumn("best", best_match)
        .select(
            "tumor",
            "hvid",
            "regimen_start",
            "regimen_days",
            F.expr("regimen AS regimen_original"),
            format_regimen(resolved_products).alias("regimen"),
            F.expr("best IS NOT NULL AS matched"),
            resolved_products.alias("products"),
        )
    )
