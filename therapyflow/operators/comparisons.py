"""Compare results across deliveries, around approvals, and between the history model and claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.regimens import split_regimen_name
from therapyflow.operators.frames import union_all
from therapyflow.operators.persistence import DAYS_PER_YEAR
from therapyflow.operators.skew import (
    broadcast_if_small,
    materialize_if_large,
    salted_join,
    with_group_aggregates,
)
from therapyflow.sources.scratch import materialize

LAUNCH_KEY = ["analog", "tumor", "lot_tag"]


def compare_restated_sales(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare claim-based sales and shares in two final sales tables for the quarters in `old`."""
    group_keys = ["analog", "calendar_quarter", "tumor", "biomarker", "lot_tag"]
    tagged_dfs = [
        df.filter("origin = 'claims'").selectExpr(
            *group_keys,
            f"'{side}' AS side",
            f"sales AS {side}_sales",
            f"market_share AS {side}_share",
        )
        for side, df in {"old": old, "new": new}.items()
    ]
    measures = ["old_sales", "new_sales", "old_share", "new_share"]
    found_in = F.expr("if(min(side) = max(side), min(side), 'both') AS found_in")
    compared = (
        union_all(tagged_dfs)
        .groupBy(*group_keys)
        .agg(found_in, *[F.sum(m).alias(m) for m in measures])
    )
    compared = materialize(compared, "restated-sales")
    published_quarters = (
        compared.filter("found_in != 'new'").select("calendar_quarter").distinct()
    )
    restated = compared.join(
        broadcast_if_small(published_quarters), "calendar_quarter", "left_semi"
    )
    return restated.select(*compared.columns)


def compare_modelled_to_observed(sales: DataFrame) -> DataFrame:
    """Compare each brand's latest modelled sales mix with the mix observed in each claims year."""
    segment_keys = ["biomarker", "lot_tag"]
    brand_year_keys = ["analog", "year"]
    period = F.expr(
        "if(origin = 'claims', left(calendar_quarter, 4), calendar_quarter) AS period"
    )
    segment_sales = (
        sales.filter("sales > 0 AND lot_tag IS NOT NULL AND biomarker != 'multi'")
        .groupBy("analog", "origin", period, *segment_keys)
        .agg(F.sum("sales").alias("sales"))
    )
    segment_sales = materialize(segment_sales, "sales-cells")
    brand_periods = segment_sales.groupBy("analog").agg(
        F.expr("max(period) FILTER (WHERE origin = 'history') AS last_quarter"),
        F.expr("collect_set(period) FILTER (WHERE origin = 'claims') AS years"),
    )
    compared = (
        salted_join(
            segment_sales, brand_periods.filter("last_quarter IS NOT NULL"), ["analog"]
        )
        .filter("origin = 'claims' OR period = last_quarter")
        .withColumn(
            "year", F.expr("explode(if(origin = 'claims', array(period), years))")
        )
        .groupBy(*brand_year_keys, *segment_keys)
        .agg(
            F.expr("sum(if(origin = 'history', sales, 0D)) AS modelled"),
            F.expr("sum(if(origin = 'claims', sales, 0D)) AS observed"),
        )
    )
    totals = {"all_modelled": F.sum("modelled"), "all_observed": F.sum("observed")}
    shares = with_group_aggregates(compared, brand_year_keys, **totals).selectExpr(
        *brand_year_keys,
        *segment_keys,
        "modelled / all_modelled AS model_share",
        "observed / all_observed AS claims_share",
    )
    agreement = F.sum(F.least("model_share", "claims_share"))
    return with_group_aggregates(shares, brand_year_keys, agreement=agreement)


def compute_launch_impact(
    lines: DataFrame, launches: DataFrame, brands: DataFrame
) -> DataFrame:
    """Compute patient days per regimen in the year before and after a tracked brand's approval.

    Identical runs are pre-aggregated, then joined to launches on tumor and line, so the join
    fan-out is bounded by the size of `brands`.
    """
    approvals = launches.selectExpr(
        "lower(analog_brand_name) AS analog",
        "lower(tumor_group) AS tumor",
        "line_of_therapy_approved AS lot_tag",
        "approval_date",
    ).dropna()
    tracked_brands = brands.selectExpr("brand AS analog", "tumor_group AS tumor")
    first_approvals = approvals.join(
        broadcast_if_small(tracked_brands), ["analog", "tumor"], "left_semi"
    )
    first_approvals = first_approvals.groupBy(*LAUNCH_KEY).agg(
        F.min("approval_date").alias("approval_date")
    )

    def sum_overlap_days(start: int, stop: int) -> str:
        overlap = f"least(day + regimen_days, {stop}) - greatest(day, {start})"
        return f"sum(runs * greatest({overlap}, 0))"

    grouped_runs = lines.groupBy(
        "tumor", "lot_tag", "regimen", "regimen_start", "regimen_days"
    )
    run_counts = materialize_if_large(
        grouped_runs.agg(F.count("*").alias("runs")), "equal-runs"
    )
    patient_days = (
        salted_join(run_counts, first_approvals, ["tumor", "lot_tag"])
        .withColumn("day", F.datediff("regimen_start", "approval_date"))
        .filter(f"day < {DAYS_PER_YEAR} AND day + regimen_days > -{DAYS_PER_YEAR}")
        .groupBy(*LAUNCH_KEY, "approval_date", "regimen")
        .agg(
            F.array_contains(split_regimen_name("regimen"), F.col("analog")).alias(
                "with_analog"
            ),
            F.expr(sum_overlap_days(-DAYS_PER_YEAR, 0)).alias("days_before"),
            F.expr(sum_overlap_days(0, DAYS_PER_YEAR)).alias("days_after"),
        )
    )
    totals = {"all_before": F.sum("days_before"), "all_after": F.sum("days_after")}
    return with_group_aggregates(
        materialize_if_large(patient_days, "days"), LAUNCH_KEY, **totals
    ).selectExpr(
        *patient_days.columns,
        "try_divide(days_before, all_before) AS share_before",
        "try_divide(days_after, all_after) AS share_after",
    )


def compare_regimen_tables(
    old: DataFrame, new: DataFrame, refreshed_tumors: list[str]
) -> DataFrame:
    """Compare row counts and days per tumor, regimen and line in two regimen table snapshots."""
    combined = union_all(
        [old.selectExpr("*", "0 AS is_new"), new.selectExpr("*", "1 AS is_new")]
    )
    is_refreshed = F.col("tumor").isin(refreshed_tumors).alias("refreshed")
    return combined.groupBy("tumor", "regimen", "lot", is_refreshed).agg(
        F.expr("sum(1 - is_new) AS old_rows"),
        F.expr("sum(is_new) AS new_rows"),
        F.expr("sum((1 - is_new) * regimen_days) AS old_days"),
        F.expr("sum(is_new * regimen_days) AS new_days"),
    )
