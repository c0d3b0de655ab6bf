"""Treatment persistence and adherence metrics per product.

Episodes are pre-aggregated by start, end or length, so the product-level windows hold one row per
month or period regardless of the number of patients.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.dates import month_number, month_start
from therapyflow.operators.episodes import COURSE_KEY

PRODUCT_KEY = ["tumor", "product"]
PERIOD_DAYS = 30
DAYS_PER_YEAR = 365
GRACE_PERIODS = (0, 15, 30, 60, 90)


def _with_first_episode_flag(episodes: DataFrame) -> DataFrame:
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("episode_start")
    return episodes.withColumn("is_first", F.row_number().over(course_window) == 1)


def compute_persistence_curves(
    episodes: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the share of a product's patients still on their first episode after each period."""
    last_period = F.expr(f"int((episode_days - 1) div {period_days})").alias(
        "last_period"
    )
    end_counts = (
        _with_first_episode_flag(episodes)
        .filter("is_first")
        .groupBy(*PRODUCT_KEY, last_period)
        .count()
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    period_desc_window = product_window.orderBy(F.desc("last_period"))
    curve_steps = end_counts.withColumns(
        {
            "starters": F.sum("count").over(product_window),
            "persistent": F.sum("count").over(period_desc_window),
            "first_period": F.lead("last_period", default=-1).over(period_desc_window)
            + 1,
        }
    )
    return curve_steps.selectExpr(
        *PRODUCT_KEY,
        "explode(sequence(first_period, last_period)) AS period_no",
        "starters",
        "persistent",
        "persistent / starters AS persistence",
    )


def monthly_patient_flow(episodes: DataFrame) -> DataFrame:
    """Count new starts, restarts, stops and month-end active patients per product and month."""
    flagged = _with_first_episode_flag(episodes)
    events = flagged.selectExpr(
        *PRODUCT_KEY,
        "is_first",
        "posexplode(array(episode_start, episode_end)) AS (ends, day)",
    )
    monthly_counts = events.groupBy(
        *PRODUCT_KEY, month_number("day").alias("month")
    ).agg(
        F.expr("count_if(ends = 0 AND is_first) AS new_starts"),
        F.expr("count_if(ends = 0 AND NOT is_first) AS restarts"),
        F.expr("count_if(ends = 1) AS stops"),
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("month")
    running_totals = monthly_counts.withColumns(
        {
            "active_at_end": F.sum(F.expr("new_starts + restarts - stops")).over(
                product_window
            ),
            "next_month": F.lead("month").over(product_window),
        }
    )
    # Forward-fill the months that have no events.
    filled = running_totals.selectExpr(
        "*", "explode(sequence(0, coalesce(next_month - month - 1, 0))) AS months_later"
    )
    return filled.withColumn(
        "month_start", month_start(F.expr("month + months_later"))
    ).selectExpr(
        *PRODUCT_KEY,
        "month_start",
        *[
            f"if(months_later = 0, {c}, 0) AS {c}"
            for c in ("new_starts", "restarts", "stops")
        ],
        "active_at_end",
    )


def grace_period_sensitivity(
    service_days: DataFrame,
    patients: DataFrame,
    grace_periods: tuple[int, ...] = GRACE_PERIODS,
) -> DataFrame:
    """Compute the count and length of merged episodes for several grace periods in a single pass.

    The end date of prior supply is independent of the grace period. A service day starts a new
    episode if its gap from that date exceeds the grace period; otherwise it contributes only the
    days by which it extends the supply.
    """
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("date_service")
    preceding_window = course_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_supply_end = F.max(F.date_add("date_service", F.col("days_supply"))).over(
        preceding_window
    )
    outcome_structs = ", ".join(
        f"""named_struct(
                'grace_period', {grace},
                'episodes', count(*) - count_if(gap <= {grace}),
                'covered_days', sum(if(gap <= {grace},
                                       greatest(gap + days_supply, 0),
                                       days_supply + {grace} + 1)))"""
        for grace in grace_periods
    )
    courses = (
        service_days.withColumn("gap", F.datediff("date_service", prior_supply_end))
        .groupBy(*COURSE_KEY)
        .agg(F.expr(f"array({outcome_structs}) AS outcomes"))
    )
    return (
        courses.join(patients, "hvid")
        .selectExpr(*PRODUCT_KEY, "inline(outcomes)")
        .groupBy(*PRODUCT_KEY, "grace_period")
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("sum(episodes) AS episodes"),
            F.expr("sum(covered_days) AS covered_days"),
            F.expr("sum(covered_days) / sum(episodes) AS mean_episode_days"),
        )
    )


def first_year_adherence(service_days: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the proportion of days covered (PDC) over each course's first 365 days.

    Grace days are excluded. Each service day contributes only the days beyond the end of prior
    supply, so overlaps are counted once without exploding to one row per day.
    """
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("date_service")
    prior_supply_end = F.max("until").over(
        course_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    courses = (
        service_days.withColumn(
            "first_date", F.first("date_service").over(course_window)
        )
        .withColumn("day", F.datediff("date_service", "first_date"))
        .filter(f"day < {DAYS_PER_YEAR}")
        .withColumn("until", F.expr(f"least(day + days_supply, {DAYS_PER_YEAR})"))
        .withColumn(
            "added",
            F.greatest(F.col("until") - F.greatest("day", prior_supply_end), F.lit(0)),
        )
        .groupBy(*COURSE_KEY, "first_date")
        .agg(
            F.expr("int(count(*)) AS service_days"),
            F.expr("int(sum(added)) AS covered_days"),
        )
    )
    return courses.join(patients, "hvid").selectExpr(
        "tumor",
        *courses.columns,
        f"covered_days / {DAYS_PER_YEAR} AS proportion_covered",
    )
