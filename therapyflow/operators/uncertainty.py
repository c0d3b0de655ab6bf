"""Sensitivity of claim-based sales figures to individual patients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.dates import to_quarter_label
from therapyflow.operators.allocation import (
    BRAND_QUARTER_KEY,
    USAGE_KEY,
    explode_by_analog,
)
from therapyflow.operators.skew import materialize_if_large, with_group_aggregates

ALLOCATION_KEY = [*BRAND_QUARTER_KEY, *USAGE_KEY]
# A share's standard error below this threshold is treated as rounding error.
MIN_STANDARD_ERROR = 1e-6


def _aggregate_patient_days(runs: DataFrame, brands: DataFrame) -> DataFrame:
    """Sum each patient's days per allocation row (`days`) and per brand-quarter (`own_days`)."""
    patient_window = Window.partitionBy(*BRAND_QUARTER_KEY, "hvid")
    with_quarter = runs.withColumn(
        "calendar_quarter", to_quarter_label("regimen_start")
    )
    patient_days = (
        explode_by_analog(with_quarter, brands)
        .groupBy(*ALLOCATION_KEY, "hvid")
        .agg(F.expr("sum(regimen_days) AS days"))
    )
    return patient_days.withColumns(
        {
            "own_days": F.sum("days").over(patient_window),
            "is_first": F.row_number().over(patient_window.orderBy(*USAGE_KEY)) == 1,
        }
    )


def jackknife_share_errors(runs: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute the jackknife standard error of each row's share of its brand's days in a quarter.

    Leaving out a patient changes a share by (share * own_days - days) / (all_days - own_days). For
    a patient with no days in the row, this is the share times a per-patient factor (`pull`) that is
    the same for all rows. Brand-level sums of that factor therefore cover all such patients, which
    avoids a cross join of patients and rows.
    """
    patient_days = materialize_if_large(
        _aggregate_patient_days(runs, brands), "patient-days"
    )
    patient_days = with_group_aggregates(
        patient_days, ALLOCATION_KEY, row_days=F.sum("days")
    )
    patient_days = with_group_aggregates(
        patient_days, BRAND_QUARTER_KEY, all_days=F.sum("days")
    ).selectExpr(
        "*",
        "row_days / all_days AS day_share",
        "try_divide(own_days, all_days - own_days) AS pull",
        "try_divide(day_share * own_days - days, all_days - own_days) AS move",
    )
    share_stats = patient_days.groupBy(*ALLOCATION_KEY, "day_share").agg(
        F.expr("count(*) AS patients"),
        F.expr("max(days) / sum(days) AS top_patient_share"),
        F.expr("count_if(is_first) AS counted_here"),
        *[
            F.expr(f"sum(pow({column}, {n})) AS {column}_{n}")
            for column in ("move", "pull")
            for n in (1, 2)
        ],
        *[
            F.expr(f"sum(pow(pull, {n})) FILTER (WHERE is_first) AS once_{n}")
            for n in (1, 2)
        ],
    )
    errors = with_group_aggregates(
        materialize_if_large(share_stats, "shares"),
        BRAND_QUARTER_KEY,
        brand_patients=F.sum("counted_here"),
        all_1=F.sum("once_1"),
        all_2=F.sum("once_2"),
    ).selectExpr(
        "*",
        "if(patients < brand_patients, day_share, 0) AS per_pull",
        "(move_1 + per_pull * (all_1 - pull_1)) / brand_patients AS mean_move",
        "(move_2 + per_pull * per_pull * (all_2 - pull_2)) / brand_patients AS mean_square",
        "(mean_square - mean_move * mean_move) * (brand_patients - 1) AS variance",
        f"if(variance < {MIN_STANDARD_ERROR**2}, 0D, sqrt(variance)) AS share_error",
    )
    metric_cols = [
        "patients",
        "brand_patients",
        "day_share",
        "share_error",
        "top_patient_share",
    ]
    return errors.select(*ALLOCATION_KEY, *metric_cols)


def allocation_uncertainty(
    sales: DataFrame, runs: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return patient counts and standard errors for each row of `allocate_by_share_of_days`.

    The share and sales errors are null for a brand with a single patient in the quarter.
    """
    join_key = F.struct(*ALLOCATION_KEY).alias("key")
    errors = jackknife_share_errors(runs, brands).select(join_key, "*")
    return errors.join(sales.select(join_key, "sales", "tot_sales"), "key").selectExpr(
        *ALLOCATION_KEY,
        *"sales patients brand_patients day_share share_error".split(),
        "share_error * abs(tot_sales) AS sales_error",
        "top_patient_share",
    )
