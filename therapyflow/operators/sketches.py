"""Approximate aggregates from mergeable sketches. Only sketches are shuffled, not patient rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.dates import to_quarter_label

# 2**14 registers or samples give a standard error of about 0.8%.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DURATION_PERCENTILES = (25, 50, 75, 90)
HEAVY_HITTER_SHARE = 0.0075


def estimate_product_patients(product_claims: DataFrame) -> DataFrame:
    """Estimate distinct patients per product by quarter, by year and overall ('all').

    One scan of the claims builds a HyperLogLog sketch per quarter; longer periods merge these.
    """
    # Hash the tokens because sketches ignore empty strings, which are valid tokens.
    sketch = F.hll_sketch_agg(F.xxhash64("hvid"), SKETCH_LG_K)
    quarterly_sketches = (
        product_claims.filter("hvid IS NOT NULL")
        .groupBy("product", F.trunc("date_service", "quarter").alias("quarter"))
        .agg(F.count("*").alias("claim_rows"), sketch.alias("sketch"))
    )
    periods = F.array(
        to_quarter_label("quarter"), F.year("quarter").cast("string"), F.lit("all")
    )
    return (
        quarterly_sketches.withColumn("period", F.explode(periods))
        .groupBy("product", "period")
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
    )


def estimate_regimen_durations(therapy_lines: DataFrame) -> DataFrame:
    """Estimate the quartiles and 90th percentile of run duration per tumor, line and regimen."""
    probabilities = [percentile / 100 for percentile in DURATION_PERCENTILES]
    quantiles = F.percentile_approx("regimen_days", probabilities, QUANTILE_ACCURACY)
    return therapy_lines.groupBy("tumor", "lot_tag", "regimen").agg(
        F.count("*").alias("runs"),
        *[
            quantiles[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(DURATION_PERCENTILES)
        ],
    )


def estimate_cohort_overlap(members: DataFrame) -> DataFrame:
    """Estimate the patient counts of each cohort pair's union and intersection.

    `members` may contain duplicate patients. Only theta sketches are paired, and there is one per
    tumor in the control table.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("hvid"), SKETCH_LG_K)
    cohort_sketches = (
        members.filter("hvid IS NOT NULL")
        .groupBy("tumor_group")
        .agg(sketch.alias("sketch"))
    )
    return (
        cohort_sketches.selectExpr(
            "sort_array(collect_list(struct(tumor_group, sketch))) AS cohorts"
        )
        .selectExpr("cohorts", "posexplode(cohorts) AS (position, a)")
        .selectExpr("a", "explode(slice(cohorts, position + 2, size(cohorts))) AS b")
        .selectExpr(
            "a.tumor_group AS tumor_a",
            "b.tumor_group AS tumor_b",
            "theta_sketch_estimate(a.sketch) AS patients_a",
            "theta_sketch_estimate(b.sketch) AS patients_b",
            f"theta_sketch_estimate(theta_union(a.sketch, b.sketch, {SKETCH_LG_K}))"
            " AS patients_either",
            "theta_sketch_estimate(theta_intersection(a.sketch, b.sketch)) AS patients_both",
        )
    )


def find_heavy_hitter_patients(
    feeds: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find patient tokens that account for at least `min_share` of a batch's rows.

    Counts come from a frequent-items sketch, with an error below 0.05% of the row count.
    """
    batches = (
        feeds.filter("hvid IS NOT NULL")
        .groupBy("source", "pt_batch_id")
        .agg(
            F.expr("count(*) AS batch_rows"),
            F.expr(f"approx_top_k(hvid, {int(1 / min_share) + 1}) AS heaviest"),
        )
    )
    return (
        batches.selectExpr("*", "inline(heaviest) AS (hvid, estimated_rows)")
        .filter(f"estimated_rows >= {min_share} * batch_rows")
        .select("source", "pt_batch_id", "hvid", "batch_rows", "estimated_rows")
    )
