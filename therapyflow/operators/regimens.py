"""Derive runs with a constant product set from episode boundaries, without exploding to daily rows.

Every window and grouping key starts with the patient, so input that is already partitioned by
patient needs no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.dates import month_number, month_start
from therapyflow.functions.regimens import format_regimen
from therapyflow.operators.episodes import COURSE_KEY
from therapyflow.operators.skew import broadcast_if_small, repartition_by_keys


def _product_set_changes(periods: DataFrame) -> DataFrame:
    """Return each date on which a patient's product set changes, with the new (possibly empty) set."""
    patient_window = Window.partitionBy("hvid").orderBy("day")
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("day")
    boundaries = (
        periods.selectExpr(
            "tumor", *COURSE_KEY, "posexplode(array(starts, stops)) AS (is_stop, day)"
        )
        .withColumn("change_no", F.dense_rank().over(patient_window))
        .withColumn("stop_no", F.lead("change_no").over(course_window))
    )
    # Emit a row for each change at which a product is active. Stop events contribute only a date.
    active_products = boundaries.selectExpr(
        "tumor",
        "hvid",
        "day",
        "if(is_stop = 1, NULL, product) AS product",
        "explode(sequence(change_no, if(is_stop = 1, change_no, stop_no - 1))) AS change_no",
    )
    return active_products.groupBy("hvid", "change_no", "tumor").agg(
        F.expr("max(day) AS regimen_start"),
        F.expr("sort_array(collect_list(product)) AS products"),
    )


def regimen_runs(periods: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the maximal runs of consecutive days on which a patient has the same `products`.

    `periods` is the output of `episodes.build_exposure_periods` plus the patient's `tumor`.
    `long_enough` flags runs that meet the tumor's minimum length and is false if no minimum is set.
    """
    patient_window = Window.partitionBy("hvid").orderBy("regimen_start")
    run_length = F.datediff(
        F.lead("regimen_start").over(patient_window), "regimen_start"
    )
    min_lengths = scope.selectExpr("tumor_group AS tumor", "min_reg_len")
    return (
        _product_set_changes(periods)
        .withColumn("regimen_days", run_length)
        .filter("size(products) > 0")
        .withColumn("run_no", F.row_number().over(patient_window))
        .join(broadcast_if_small(min_lengths), "tumor", "left")
        .select(
            "tumor",
            "hvid",
            "run_no",
            "regimen_start",
            format_regimen("products").alias("regimen"),
            "regimen_days",
            F.expr("coalesce(regimen_days >= min_reg_len, false) AS long_enough"),
            "products",
        )
    )


def explode_daily_regimens(runs: DataFrame) -> DataFrame:
    """Return one row per patient and treated day, exploding last to avoid shuffling daily rows."""
    repartitioned = repartition_by_keys(runs, ["hvid", "regimen_start"])
    daily_rows = repartitioned.selectExpr(
        "*", "explode(sequence(0, regimen_days - 1)) AS day_no"
    )
    return daily_rows.selectExpr(
        "tumor",
        "hvid",
        "date_add(regimen_start, day_no) AS svc_date",
        "regimen",
        "size(products) AS drug_count",
    )


def split_by_period(runs: DataFrame, months: int) -> DataFrame:
    """Split runs by calendar month (1) or quarter (3), adding `period_start` and `period_days`."""
    with_end_date = runs.withColumn(
        "last_day", F.expr("date_add(regimen_start, regimen_days - 1)")
    )
    start_month = month_number("regimen_start")
    periods = F.sequence(
        start_month - start_month % months, month_number("last_day"), F.lit(months)
    )
    period_end = F.date_sub(F.add_months("period_start", months), 1)
    day_diff = F.datediff(
        F.least("last_day", period_end), F.greatest("regimen_start", "period_start")
    )
    return (
        with_end_date.withColumn("period", F.explode(periods))
        .withColumn("period_start", month_start(F.col("period")))
        .select(*runs.columns, "period_start", (day_diff + 1).alias("period_days"))
    )
