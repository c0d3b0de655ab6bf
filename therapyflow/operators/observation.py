"""Infer patient observation periods from claims and classify line of therapy outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.operators.deliveries import is_implausible_date
from therapyflow.rules import DEFAULT_RULES, Rules


def observation_periods(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize each patient's service dates, splitting on gaps longer than `rules.max_gap_days`.

    Rows without a patient or a plausible date are ignored, as are duplicates. A claim is counted
    once per period in which it appears: on the row where its previous service date is null or
    precedes the period. Claims can therefore be pre-aggregated by (date, previous date) before the
    patient window, so the date range bounds the partition size even for a skewed catch-all token.
    """
    service_date = F.col("date_service")
    patient_window = Window.partitionBy("hvid").orderBy("date_service")
    claim_window = Window.partitionBy("hvid", "source", "claim_id").orderBy(
        service_date
    )
    valid_claims = claims.filter(F.col("hvid").isNotNull() & ~is_implausible_date())
    daily_counts = (
        valid_claims.select("hvid", "source", "claim_id", service_date)
        .distinct()
        .withColumn("seen_before", F.lag(service_date).over(claim_window))
        .groupBy("hvid", service_date, "source", "seen_before")
        .count()
    )
    within_gap = (
        F.datediff(service_date, F.lag(service_date).over(patient_window))
        <= rules.max_gap_days
    )
    is_first_in_period = "seen_before IS NULL OR seen_before < period_start"
    periods = (
        daily_counts.withColumn(
            "opening_day", F.when(within_gap, None).otherwise(service_date)
        )
        .withColumn("period_start", F.max("opening_day").over(patient_window))
        .withColumn(
            "period_no", F.count("opening_day").over(patient_window).cast("int")
        )
        .withColumn("day_no", F.dense_rank().over(patient_window))
        .groupBy("hvid", "period_no", "period_start")
    )
    return periods.agg(
        F.expr("max(date_service) AS period_end"),
        F.expr("max(day_no) - min(day_no) + 1 AS service_days"),
        F.expr(
            f"sum(if(source = 'MX' AND ({is_first_in_period}), count, 0)) AS mx_claims"
        ),
        F.expr(
            f"sum(if(source = 'RX' AND ({is_first_in_period}), count, 0)) AS rx_claims"
        ),
    )


def with_open_period_flag(
    periods: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `is_open`: whether the period ends within `rules.max_gap_days` of the dataset's last date.

    `periods` is scanned twice and should be materialized.
    """
    data_end = periods.agg(F.max("period_end")).scalar()
    return periods.withColumn(
        "is_open", F.datediff(data_end, "period_end") <= rules.max_gap_days
    )


def line_outcomes(patient_lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Classify each line's outcome within the latest observation period starting on or before it.

    The outcome is 'next_line' if the next line starts within that period, or 'stopped' if the
    patient is still observed after the line ends. Otherwise the line is censored: 'open' if the
    period is still open, or 'lost' (to follow-up) if not. A line that precedes all periods is
    'unobserved'. A low `lookback_days` means that earlier lines may be missing from the data.
    """
    # Periods are separated by long gaps, so each patient's array stays small.
    patient_periods = periods.groupBy("hvid").agg(
        F.expr("collect_list(struct(period_start, period_end, is_open)) AS periods")
    )
    latest_period_expr = (
        "array_max(filter(periods, period -> period.period_start <= line_start))"
    )
    # Force a sort-merge join: Spark would broadcast based on disk size, far below in-memory size.
    return (
        patient_lines.join(patient_periods.hint("merge"), "hvid", "left")
        .withColumn("period", F.expr(latest_period_expr))
        .selectExpr(
            "tumor",
            "hvid",
            "lot",
            "line_start",
            "datediff(line_start, period.period_start) AS lookback_days",
            """CASE WHEN period IS NULL THEN 'unobserved'
                    WHEN next_line_start <= period.period_end THEN 'next_line'
                    WHEN period.period_end > line_end THEN 'stopped'
                    WHEN period.is_open THEN 'open' ELSE 'lost' END AS outcome""",
            """CASE outcome WHEN 'unobserved' THEN NULL
                            WHEN 'next_line' THEN next_line_start
                            WHEN 'stopped' THEN line_end
                            ELSE greatest(period.period_end, line_start) END AS outcome_date""",
        )
    )
