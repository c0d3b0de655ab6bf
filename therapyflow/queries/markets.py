"""Queries for market entry, uptake and historical sales that predate the claims data."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.operators import launches, reports
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def launch_entries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the first approval of each brand in each market, with the market's incidence."""
    plan = build_study_plan(spark, data_dir, **options)
    return launches.launch_entries(
        plan.inputs["launches"], plan.inputs["incidence"], plan.rules
    )


def launch_calendar(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the approval dates on which the market model changes, with each date's events."""
    return launches.launch_calendar(launch_entries(spark, data_dir, **options))


def epi_proportions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Weight each brand's markets by incidence, recalculating at each of the brand's approvals."""
    return build_study_plan(spark, data_dir, **options).epi_proportions


def entry_shares(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute target shares as brands enter a market in order and take share based on efficacy."""
    return build_study_plan(spark, data_dir, **options).entry_shares


def latest_entry_shares(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each market's shares after its latest entrant, with each entry's initial share."""
    return launches.get_latest_shares(entry_shares(spark, data_dir, **options))


def share_change_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write every date on which an entry's target share or weight changes, with both values."""
    change_log = build_study_plan(spark, data_dir, **options).change_log
    return Warehouse.temporary(spark).replace("share_change_log", change_log)


def share_transitions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Index each share change by month, with the start and peak month of its uptake curve."""
    return build_study_plan(spark, data_dir, **options).transitions


def stretched_curves(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rescale each uptake curve to transitions of one to four years, at monthly granularity."""
    return build_study_plan(spark, data_dir, **options).curves


def monthly_uptake(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each entry's monthly share as it approaches its target share."""
    monthly_shares = build_study_plan(spark, data_dir, **options).monthly_uptake
    return Warehouse.temporary(spark).replace("monthly_uptake", monthly_shares)


def quarter_allocation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the fraction of a brand's quarterly sales allocated to each market."""
    return build_study_plan(spark, data_dir, **options).quarter_allocation


def order_of_entry_shares(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the share of market sales by order of entry and number of competitors."""
    plan = build_study_plan(spark, data_dir, **options)
    return reports.order_of_entry_shares(plan.market_sales_shares, plan.entry_shares)


def launch_aligned_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each brand's sales by quarters since first approval, normalized to its own peak."""
    return build_study_plan(spark, data_dir, **options).aligned_sales
