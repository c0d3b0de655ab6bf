"""Uptake model: how each entry's share converges to its target month by month.

Each month closes a fraction c of the gap to the target, where c is the progress of the entry's
curve. The fraction of the gap remaining is therefore the cumulative product of 1 - c. These
products depend only on the curve and are precomputed in a small lookup table, which reduces the
recurrence to one expression per month.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.dates import (
    month_number,
    month_start,
    quarter_first,
    to_quarter_label,
)
from therapyflow.functions.numbers import finite
from therapyflow.operators.launches import TARGET_COLUMNS
from therapyflow.operators.skew import (
    broadcast_if_small,
    materialize_if_large,
    repartition_by_keys,
    with_small_group_aggregates,
)
from therapyflow.sources.schemas import CURVE_POINTS, ENTRY_KEY, MARKET_KEY

CURVE_KEY = ["uptake_curve", "time_to_peak"]


@dataclass(frozen=True)
class MonthAxis:
    """The model's month range: `base` is the `month_number` of month 0, `last` the final month."""

    base: int = 0
    last: int = 0

    @classmethod
    def spanning(
        cls, rows: DataFrame, date_col: str, until: date | None = None
    ) -> "MonthAxis":
        """Build an axis from the earliest date's month, counting month starts up to the latest."""
        earliest, latest = rows.agg(F.min(date_col), F.max(date_col)).first()
        if earliest is None:
            return cls()
        latest = max(latest, until or latest)
        num_months = (latest.year - earliest.year) * 12 + latest.month - earliest.month
        return cls(
            earliest.year * 12 + earliest.month - 1, num_months + (earliest.day == 1)
        )


def stretch_curves(curves: DataFrame, max_years: int = 4) -> DataFrame:
    """Interpolate each curve's monthly `progress` (0 to 1) over 1 to `max_years` years."""
    points = F.array_compact(F.transform(F.array(*CURVE_POINTS), finite))
    interpolated = (
        curves.select("uptake_curve", points.alias("points"))
        .filter("size(points) >= 2")
        .selectExpr("*", f"explode(sequence(1, {max_years})) AS time_to_peak")
        .selectExpr("*", "explode(sequence(0, 12 * time_to_peak)) AS month_offset")
        .selectExpr(
            *CURVE_KEY,
            "month_offset",
            "month_offset * (size(points) - 1) / (12 * time_to_peak) AS position",
            "points[int(position)] AS below",
            "below + (points[int(ceil(position))] - below) * (position % 1) AS value",
        )
    )
    curve_window = Window.partitionBy(*CURVE_KEY)
    return (
        interpolated.withColumns(
            {
                "low": F.min("value").over(curve_window),
                "high": F.max("value").over(curve_window),
            }
        )
        .filter("high > low")
        .selectExpr(
            *CURVE_KEY,
            "month_offset",
            "try_divide(value - low, high - low) AS progress",
        )
    )


def share_transitions(change_log: DataFrame, axis: MonthAxis) -> DataFrame:
    """Map each logged change to the month axis, with the start and peak month of its curve.

    A new target starts a new curve. A weight-only change starts from the previous change's month.
    """
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("change_date")
    return (
        repartition_by_keys(change_log, ENTRY_KEY)
        .withColumn("month_tag", month_number("change_date") - axis.base)
        .withColumns(
            {
                "change_no": F.row_number().over(entry_window),
                "tag_before": F.lag("month_tag").over(entry_window),
            }
        )
        .selectExpr(
            *ENTRY_KEY,
            "change_date",
            "change_no",
            "month_tag",
            "if(share_changed, month_tag, tag_before) AS start_month",
            "start_month + 12 * time_to_peak AS peak_month",
            *TARGET_COLUMNS,
            "epi_proportion",
        )
    )


def _compute_remaining_gaps(monthly_curves: DataFrame) -> DataFrame:
    """Compute `gaps[n]`, the fraction of the gap remaining n months after `first_offset`."""
    forward_window = (
        Window.partitionBy(*CURVE_KEY)
        .orderBy("month_offset")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return monthly_curves.withColumn(
        "steps", F.collect_list("progress").over(forward_window)
    ).selectExpr(
        *CURVE_KEY,
        "month_offset AS first_offset",
        """aggregate(steps, array(1D),
                     (gaps, c) -> array_append(gaps, element_at(gaps, -1) * (1 - c))) AS gaps""",
    )


def _remaining_gap_at(month_expr: str) -> Column:
    """Return the fraction of a change's gap remaining in a month, constant once its curve ends."""
    return F.expr(
        f"coalesce(get(gaps, least(greatest({month_expr} - anchor, 0), size(gaps) - 1)), 1D)"
    )


def monthly_uptake(
    transitions: DataFrame, monthly_curves: DataFrame, axis: MonthAxis
) -> DataFrame:
    """Compute each entry's unweighted and weighted percentage share per month after approval.

    A change starts from the share that the previous change had reached a month earlier, or from 0
    if both fall in the same month. Shares do not change before month 2.
    """
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("change_date")
    change_month = F.col("month_tag")
    # Only the last change in a month takes effect, so each entry keeps at most one row per month.
    effective_changes = (
        transitions.withColumns(
            {
                "last_month": F.coalesce(
                    F.lead(change_month).over(entry_window), F.lit(axis.last)
                ),
                "continues": F.coalesce(
                    F.lag(change_month).over(entry_window) < change_month, F.lit(False)
                ),
            }
        )
        .filter("last_month > month_tag")
        .selectExpr(
            "*",
            "100 * market_share AS target",
            "greatest(month_tag, 1) AS anchor",
            "anchor + 1 - start_month AS first_offset",
        )
        .join(
            broadcast_if_small(_compute_remaining_gaps(monthly_curves)),
            [*CURVE_KEY, "first_offset"],
            "left",
        )
    )
    end_state = F.struct(
        "continues", "target", _remaining_gap_at("last_month - 1").alias("gap")
    )
    prior_states = F.collect_list(end_state).over(
        entry_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_initial_share = effective_changes.withColumn(
        "earlier", prior_states
    ).selectExpr(
        "*",
        """if(continues,
              aggregate(earlier, 0D, (share, it) ->
                        if(it.continues, share, 0D) * it.gap + it.target * (1 - it.gap)),
              0D) AS seed""",
    )
    return (
        with_initial_share.selectExpr(
            "*", "explode(sequence(month_tag + 1, last_month)) AS month_number"
        )
        .withColumns(
            {
                "gap": _remaining_gap_at("month_number"),
                "month_start": month_start(F.col("month_number") + axis.base),
            }
        )
        .selectExpr(
            *ENTRY_KEY,
            "month_number",
            "month_start",
            "seed * gap + target * (1 - gap) AS share",
            "share * epi_proportion AS weighted_share",
        )
    )


def quarter_allocation(monthly_shares: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each market's fraction of its brand's quarterly sales from weighted shares."""
    attribute_cols = ["analog_molecule_name", "mono_doublet_triplet"]
    quarterly_shares = (
        monthly_shares.groupBy(
            *ENTRY_KEY, F.trunc("month_start", "quarter").alias("quarter_start")
        )
        .agg(F.sum("weighted_share").alias("total_share"))
        .join(entries.select(*ENTRY_KEY, *attribute_cols), ENTRY_KEY)
    )
    quarterly_shares = materialize_if_large(quarterly_shares, "quarter-shares")
    with_totals = with_small_group_aggregates(
        quarterly_shares,
        ["analog_brand_name", "quarter_start"],
        brand_total=F.sum("total_share"),
    )
    return with_totals.select(
        "analog_brand_name",
        *attribute_cols,
        *MARKET_KEY,
        quarter_first(to_quarter_label("quarter_start")).alias("quarter"),
        "total_share",
        F.try_divide("total_share", "brand_total").alias("final_allocation"),
    )
