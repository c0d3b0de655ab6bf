"""Build episodes of continuous product use from the output of `products.service_days`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.rules import DEFAULT_RULES, Rules

# A course is a patient's full history with one product.
COURSE_KEY = ["hvid", "product"]


def adjacent_episodes(days: DataFrame) -> DataFrame:
    """Build episodes with the established rule, comparing each claim only with the previous one.

    A claim starts an episode if the previous claim's coverage has expired. An episode ends when its
    last claim's coverage does, except that a single-claim episode extends through the coverage of
    the next episode's first claim. Episodes can therefore overlap; use `merged_episodes` for
    non-overlapping ones.
    """
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("date_service")
    service_date = F.col("date_service")
    # Keep only each episode's first and last day; a running total counts the rows in between.
    boundaries = days.withColumns(
        {
            "opens": F.coalesce(
                F.lag("last_end").over(course_window) < service_date, F.lit(True)
            ),
            "closes": F.coalesce(
                F.lead(service_date).over(course_window) > F.col("last_end"),
                F.lit(True),
            ),
            "rows_so_far": F.sum("claim_rows").over(course_window),
        }
    ).filter("opens OR closes")
    next_boundary = F.lead(F.struct("first_end", "last_end", "rows_so_far")).over(
        course_window
    )
    return (
        boundaries.withColumn("next", next_boundary)
        .filter("opens")
        .selectExpr(
            *COURSE_KEY,
            "date_service AS episode_start",
            """CASE WHEN NOT closes THEN next.last_end
                    WHEN claim_rows = 1 THEN coalesce(next.first_end, last_end)
                    ELSE last_end END AS episode_end""",
            "claim_rows + if(closes, 0, next.rows_so_far - rows_so_far) AS claim_rows",
        )
    )


def merge_overlaps(episodes: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge episodes within a course that overlap by at least a day, directly or transitively."""
    course_window = Window.partitionBy(*COURSE_KEY).orderBy("episode_start")
    max_prior_end = F.max("episode_end").over(
        course_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_start = F.expr("if(episode_start <= reach, NULL, episode_start)")
    return (
        episodes.withColumn("reach", max_prior_end)
        .withColumn("episode_start", F.max(new_episode_start).over(course_window))
        .groupBy(*COURSE_KEY, "episode_start")
        .agg(F.max("episode_end").alias("episode_end"), *aggregates)
    )


def merged_episodes(days: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Build non-overlapping episodes of continuous coverage for each course.

    An episode summarizes all its claims, so new days can be merged incrementally into an `earlier`
    result.
    """
    intervals = days.selectExpr(
        *COURSE_KEY,
        "date_service AS episode_start",
        "last_end AS episode_end",
        "claim_rows",
    )
    if earlier is not None:
        intervals = intervals.unionByName(earlier.select(*intervals.columns))
    return merge_overlaps(
        intervals, F.sum("claim_rows").alias("claim_rows")
    ).selectExpr(
        *COURSE_KEY,
        "episode_start",
        "episode_end",
        "datediff(episode_end, episode_start) + 1 AS episode_days",
        "claim_rows",
    )


def build_exposure_periods(
    episodes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build product exposure periods from `starts` (inclusive) to `stops` (exclusive).

    Episodes are extended by `rules.extra_days`, then overlapping or adjacent ones are merged, so
    every start and stop marks a change in the patient's regimen.
    """
    extended = episodes.withColumn(
        "episode_end", F.date_add("episode_end", rules.extra_days + 1)
    )
    return merge_overlaps(extended).selectExpr(
        *COURSE_KEY, "episode_start AS starts", "episode_end AS stops"
    )
