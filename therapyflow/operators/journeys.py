"""Patient journey metrics across regimens and lines of therapy.

Medians are exact. Spark computes them from per-value counts merged across tasks. The values are
durations in days, so each group's aggregation state is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.operators.regimens import split_by_period
from therapyflow.operators.skew import (
    materialize_if_large,
    salted_join,
    with_group_aggregates,
    with_heavier_row_count,
)
from therapyflow.sources.scratch import materialize


def unmatched_regimens(matches: DataFrame) -> DataFrame:
    """Rank regimens with no approved match by days of use within each tumor."""
    # Collapse a tumor's matched runs into one null-regimen row; only their total days are needed.
    usage = matches.groupBy(
        "tumor", F.expr("if(matched, NULL, regimen)").alias("regimen")
    ).agg(
        F.expr("count(*) AS runs"),
        F.expr("count(DISTINCT hvid) AS patients"),
        F.expr("sum(regimen_days) AS regimen_days"),
        F.expr("min(regimen_start) AS first_start"),
    )
    usage = materialize(usage, "regimen-usage")
    totals = usage.groupBy("tumor").agg(F.sum("regimen_days").alias("tumor_days"))
    ranked = with_heavier_row_count(
        usage.filter("regimen IS NOT NULL"), "tumor", "regimen_days"
    )
    tiebreaker = F.row_number().over(
        Window.partitionBy("tumor", "regimen_days").orderBy("regimen")
    )
    return salted_join(ranked, totals, ["tumor"]).select(
        *usage.columns,
        F.expr("regimen_days / tumor_days AS day_share"),
        (F.col("heavier_rows") + tiebreaker).cast("int").alias("day_rank"),
    )


def treatment_sequences(patient_lines: DataFrame) -> DataFrame:
    """Count and rank treatment sequences from first to last line, such as 'a > b-c'."""
    sequences = patient_lines.groupBy("hvid", "tumor").agg(
        F.expr(
            "sort_array(collect_list(struct(lot, first_regimen))).first_regimen AS steps"
        )
    )
    path_counts = sequences.groupBy(
        "tumor",
        F.array_join("steps", " > ").alias("path"),
        F.size("steps").alias("line_count"),
    ).agg(F.count("*").alias("patients"))
    path_counts = materialize(path_counts, "paths")
    totals = path_counts.groupBy("tumor").agg(F.sum("patients").alias("tumor_patients"))
    return salted_join(
        with_heavier_row_count(path_counts, "tumor", "patients"), totals, ["tumor"]
    ).selectExpr(
        *path_counts.columns,
        "patients / tumor_patients AS patient_share",
        "int(heavier_rows + 1) AS path_rank",
    )


def with_next_regimen(patient_lines: DataFrame) -> DataFrame:
    """Add `next_regimen`, the first regimen of the patient's next line."""
    next_regimen = F.lead("first_regimen").over(
        Window.partitionBy("hvid").orderBy("lot")
    )
    return patient_lines.withColumn("next_regimen", next_regimen)


def regimen_switches(patient_lines: DataFrame) -> DataFrame:
    """Summarize the transitions between the first regimens of consecutive lines."""
    transitions = (
        with_next_regimen(patient_lines)
        .filter("next_regimen IS NOT NULL")
        .withColumnsRenamed(
            {"first_regimen": "from_regimen", "next_regimen": "to_regimen"}
        )
        .groupBy("tumor", "from_regimen", "to_regimen")
        .agg(
            F.expr("count(*) AS switches"),
            F.expr("count(DISTINCT hvid) AS patients"),
            F.expr(
                "median(datediff(next_line_start, line_end) - 1) AS median_gap_days"
            ),
        )
    )
    # Lines always start with an approved regimen, so the approved list bounds these windows.
    total_outflow = F.sum("switches").over(Window.partitionBy("tumor", "from_regimen"))
    total_inflow = F.sum("switches").over(Window.partitionBy("tumor", "to_regimen"))
    return transitions.select(
        *transitions.drop("median_gap_days").columns,
        (F.col("switches") / total_outflow).alias("outflow_share"),
        (F.col("switches") / total_inflow).alias("inflow_share"),
        "median_gap_days",
    )


def time_to_next_line(patient_lines: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days to the next line, censoring final lines at their end."""
    duration = F.expr(
        "datediff(coalesce(next_line_start, date_add(line_end, 1)), line_start)"
    )
    event_counts = patient_lines.groupBy(
        "tumor", "lot_tag", duration.alias("event_day")
    ).agg(
        F.count("*").alias("observations"), F.count("next_line_start").alias("events")
    )
    curve_window = Window.partitionBy("tumor", "lot_tag")
    at_risk = F.sum("observations").over(curve_window.orderBy(F.desc("event_day")))
    survival = F.product(F.expr("1 - events / at_risk")).over(
        curve_window.orderBy("event_day")
    )
    return (
        event_counts.withColumn("at_risk", at_risk)
        .filter("events > 0")
        .select(
            "tumor",
            "lot_tag",
            "event_day",
            "at_risk",
            "events",
            survival.alias("survival"),
        )
    )


def diagnosis_to_treatment(patients: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize treated patient counts and time to treatment by tumor and diagnosis year."""
    regimen_starts = runs.filter("long_enough").select("hvid", "regimen_start")
    wait_times = (
        patients.filter("diagnosis_date IS NOT NULL")
        .join(regimen_starts, "hvid", "left")
        .withColumn("days", F.datediff("regimen_start", "diagnosis_date"))
        .groupBy("hvid", "tumor", F.year("diagnosis_date").alias("diagnosis_year"))
        .agg(
            F.expr("min(days) FILTER (WHERE days >= 0) AS wait"),
            F.expr("bool_or(days < 0) AS started_before"),
        )
    )
    return wait_times.groupBy("tumor", "diagnosis_year").agg(
        F.expr("count(*) AS patients"),
        F.expr("count(wait) AS treated"),
        F.expr("count_if(started_before) AS treated_before"),
        F.expr("avg(wait) AS mean_wait_days"),
        F.expr("median(wait) AS median_wait_days"),
    )


def monthly_patient_share(lines: DataFrame) -> DataFrame:
    """Compute each regimen's patient count and patient-day share by tumor, line and calendar month."""
    market_keys = ["tumor", "lot_tag", "month_start"]
    monthly_usage = (
        split_by_period(lines, months=1)
        .withColumnRenamed("period_start", "month_start")
        # Grouping by patient first needs no shuffle and avoids a distinct count in the next step.
        .groupBy("hvid", *market_keys, "regimen")
        .agg(F.sum("period_days").alias("days"))
        .groupBy(*market_keys, "regimen")
        .agg(F.count("*").alias("patients"), F.sum("days").alias("patient_days"))
    )
    monthly_usage = materialize_if_large(monthly_usage, "regimen-months")
    with_totals = with_group_aggregates(
        monthly_usage, market_keys, market_days=F.sum("patient_days")
    )
    return with_totals.selectExpr(
        *monthly_usage.columns, "patient_days / market_days AS day_share"
    )
