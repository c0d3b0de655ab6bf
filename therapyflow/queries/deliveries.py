"""Queries that profile, validate and merge claim feed batches."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.jobs.deliveries import merge_claims, merge_regimens, quarantine_claims
from therapyflow.operators import deliveries, sketches
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def current_claims(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the current batch's active rows from both feeds in a common schema."""
    return build_study_plan(spark, data_dir, **options).claims


def claim_batch_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile each batch's size, missing values, duplicates and date range for review before use."""
    plan = build_study_plan(spark, data_dir, **options)
    return deliveries.profile_batches(plan.feeds, plan.inputs.batch)


def claim_quarantine(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine claims that would be dropped, misdated or given defaults, recording the reasons."""
    quarantined = quarantine_claims(
        build_study_plan(spark, data_dir, **options).inputs, Warehouse.temporary(spark)
    )
    return quarantined.select(
        "source",
        "claim_id",
        "hvid",
        "date_service",
        "ndc_code",
        "days_supply",
        "reasons",
    )


def unmapped_claim_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return codes in current claims that are missing from the vendor catalog, with their volume."""
    plan = build_study_plan(spark, data_dir, **options)
    catalog = plan.inputs["code_catalog"]
    batch = plan.inputs.batch
    return deliveries.find_unmapped_codes(plan.claims, catalog, plan.code_lists, batch)


def code_list_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find conflicting, retired, unknown and missing codes in the three lists, with claim counts."""
    plan = build_study_plan(spark, data_dir, **options)
    catalog = plan.inputs["code_catalog"]
    batch = plan.inputs.batch
    return deliveries.audit_code_lists(plan.claims, catalog, plan.code_lists, batch)


def claim_completeness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure each service month's completeness in earlier batches to estimate claims lag."""
    plan = build_study_plan(spark, data_dir, **options)
    return deliveries.compute_month_completeness(plan.feeds, plan.inputs.batch)


def claim_batch_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return new, late-arriving, changed, deleted and withdrawn claims since the previous batch."""
    plan = build_study_plan(spark, data_dir, **options)
    return deliveries.diff_batches(
        plan.feeds, plan.inputs.previous_batch, plan.inputs.batch
    )


def claims_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert all batches in order into a table of each claim's latest active rows."""
    return merge_claims(
        build_study_plan(spark, data_dir, **options).inputs, Warehouse.temporary(spark)
    )


def regimen_refresh_merge(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the current batch into the previous batch's patient regimens and return the changes."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    if (previous_batch := plan.inputs.previous_batch) is not None:
        merge_regimens(plan.inputs.using(previous_batch), warehouse, plan.rules)
    return merge_regimens(plan.inputs, warehouse, plan.rules)


def approx_product_patients(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate patient counts per product by quarter, year and overall, for market sizing."""
    return sketches.estimate_product_patients(
        build_study_plan(spark, data_dir, **options).named_claims
    )


def approx_heavy_patients(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect heavy-hitter patient tokens, such as a placeholder for all unidentified patients."""
    return sketches.find_heavy_hitter_patients(
        build_study_plan(spark, data_dir, **options).feeds
    )
