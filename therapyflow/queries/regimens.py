"""Queries that derive episodes, regimens and lines of therapy from product claims."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.jobs.treatment import append_cohort, build_regimens, select_claims
from therapyflow.operators import audits, combinations, journeys, regimens, sketches
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def product_claims(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return indicated patients' product claims with days of supply, grace period and coverage end."""
    return build_study_plan(spark, data_dir, **options).product_claims.select(
        *"tumor hvid claim_id source date_service product days_supply grace_period svc_end".split()
    )


def drug_episodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build episodes of continuous product use with the same episode rule as the regimen table."""
    return build_study_plan(spark, data_dir, **options).episodes


def merged_drug_episodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return non-overlapping periods of actual continuous coverage per patient and product."""
    return build_study_plan(spark, data_dir, **options).merged_episodes


def episode_rule_impact(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure how much the standard episode rule overstates actual days covered, per product."""
    plan = build_study_plan(spark, data_dir, **options).keep("service_days")
    return audits.compare_episode_rules(plan.service_days, plan.patients)


def daily_regimens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each patient's set of active products for every treated day."""
    return regimens.explode_daily_regimens(
        build_study_plan(spark, data_dir, **options).runs
    )


def regimen_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return runs of an unchanged regimen, flagging those that meet the tumor's minimum duration."""
    return build_study_plan(spark, data_dir, **options).runs.drop("products")


def reference_regimens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return approved regimens per tumor and line; 'Multi' marks those with several indications."""
    return build_study_plan(spark, data_dir, **options).approved_regimens


def regimen_match(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Match observed regimens to approved ones by removing the fewest supportive products."""
    return build_study_plan(spark, data_dir, **options).matches.drop("products")


def line_of_therapy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Assign a line of therapy number to each regimen run."""
    return build_study_plan(spark, data_dir, **options).lines


def labelled_regimens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Label each run with the biomarker, segment and molecule it is approved for in its line."""
    return build_study_plan(spark, data_dir, **options).labelled_runs


def regimen_output(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the cohort, claims and regimen jobs.

    Return treatment days per regimen, line and start date.
    """
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    inputs = plan.inputs.using(plan.inputs.batch)
    append_cohort(inputs, warehouse)
    select_claims(inputs, warehouse)
    return build_regimens(inputs, warehouse, plan.rules)


def unmatched_regimens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return observed regimens that are missing from the approved list, most used first."""
    return journeys.unmatched_regimens(
        build_study_plan(spark, data_dir, **options).matches
    )


def frequent_drug_combinations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find product combinations received by at least 1% of a tumor's patients."""
    plan = build_study_plan(spark, data_dir, **options)
    return combinations.find_frequent_combinations(plan.runs, plan.approvals)


def approx_regimen_durations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of each regimen's duration."""
    return sketches.estimate_regimen_durations(
        build_study_plan(spark, data_dir, **options).lines
    )
