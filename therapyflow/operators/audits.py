"""Measure the impact of non-obvious default rules, to help decide whether to change them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.allocation import distinct_biomarker_tumors
from therapyflow.operators.episodes import (
    COURSE_KEY,
    adjacent_episodes,
    merge_overlaps,
    merged_episodes,
)
from therapyflow.operators.frames import union_all
from therapyflow.operators.national_sales import long_amounts
from therapyflow.operators.skew import broadcast_if_small
from therapyflow.rules import DEFAULT_RULES


def compare_episode_rules(days: DataFrame, patients: DataFrame) -> DataFrame:
    """Return patient days per tumor and product under both episode rules, and their ratio."""
    duration = "datediff(episode_end, episode_start) + 1"
    combined = union_all(
        [
            merge_overlaps(adjacent_episodes(days)).selectExpr(
                *COURSE_KEY, f"{duration} AS adjacent"
            ),
            merged_episodes(days).selectExpr(*COURSE_KEY, f"{duration} AS merged"),
        ]
    )
    with_tumor = combined.join(patients, "hvid")
    return with_tumor.groupBy("tumor", "product").agg(
        F.expr("sum(adjacent) AS adjacent_days"),
        F.expr("sum(merged) AS merged_days"),
        F.expr("sum(adjacent) / sum(merged) AS day_ratio"),
    )


def find_misparsed_amounts(long_extract: DataFrame) -> DataFrame:
    """Find the products and quarters whose sales change when minus signs and cents are parsed."""
    signed = long_amounts(long_extract, replace(DEFAULT_RULES, signed_amounts=True))
    combined = union_all(
        [long_amounts(long_extract), signed.withColumnRenamed("amount", "signed")]
    )
    totals = combined.groupBy("product", "calendar_quarter").agg(
        F.expr("coalesce(sum(amount), 0) AS sales"),
        F.expr("coalesce(sum(signed), 0) AS signed_sales"),
    )
    return totals.withColumn("excess", F.expr("sales - signed_sales")).filter(
        "abs(excess) > 0.005"
    )


def find_duplicated_history(history: DataFrame, analogs: DataFrame) -> DataFrame:
    """Find historical sales that are overcounted because their biomarker maps to several tumors."""
    tumor_counts = (
        distinct_biomarker_tumors(analogs)
        .groupBy("biomarker")
        .agg(F.count("*").alias("tumors"))
    )
    return (
        history.groupBy(F.lower("indication").alias("biomarker"))
        .agg(
            F.expr("count(*) AS sales_rows"),
            F.expr("coalesce(sum(sales_final), 0) AS sales"),
        )
        .join(broadcast_if_small(tumor_counts.filter("tumors > 1")), "biomarker")
        .withColumn("excess", F.expr("(tumors - 1) * sales"))
    )
