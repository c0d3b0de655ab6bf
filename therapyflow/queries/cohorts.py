"""Queries for code lists, cohorts and indications."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.jobs.treatment import (
    append_cohort,
    backfill_cohort,
    publish_cohort,
    select_claims,
)
from therapyflow.operators import codes, cohort, quality, sketches
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def tumor_drug_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the drug codes for each tumor's brands, with catalog generic and brand names."""
    return codes.get_drug_codes(
        build_study_plan(spark, data_dir, **options).brand_catalog
    )


def tumor_diagnosis_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each tumor's diagnosis codes, with all current and past catalog descriptions."""
    return codes.get_diagnosis_codes(
        build_study_plan(spark, data_dir, **options).diagnosis_catalog
    )


def tumor_procedure_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the procedure codes used to bill each tumor's brands."""
    return codes.get_procedure_codes(
        build_study_plan(spark, data_dir, **options).brand_catalog
    )


def supply_reference(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write the default days of supply and grace period for every brand and generic name."""
    defaults = build_study_plan(spark, data_dir, **options).supply_reference
    return Warehouse.temporary(spark).replace("dos_ref", defaults)


def patient_selection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the cohort job to select patients per tumor by drug, diagnosis and procedure evidence."""
    warehouse = Warehouse.temporary(spark)
    append_cohort(build_study_plan(spark, data_dir, **options).inputs, warehouse)
    return warehouse.versioned("cohort").read().drop("pt_batch_id")


def claims_selection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the cohort and claims jobs and return active cohort claims, tagged by tumor and feed."""
    inputs = build_study_plan(spark, data_dir, **options).inputs
    warehouse = Warehouse.temporary(spark)
    append_cohort(inputs, warehouse)
    return select_claims(inputs, warehouse)


def cohort_versions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill the cohort table with one version per batch."""
    versions = backfill_cohort(
        build_study_plan(spark, data_dir, **options).inputs, Warehouse.temporary(spark)
    )
    return versions.select("version_key", "pt_batch_id", *cohort.COHORT_KEY)


def cohort_version_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return cohort entries, exits and evidence changes between consecutive batches."""
    warehouse = Warehouse.temporary(spark)
    versions = backfill_cohort(
        build_study_plan(spark, data_dir, **options).inputs, warehouse
    )
    return cohort.diff_cohort_versions(
        versions, warehouse.versioned("cohort").last_version()
    )


def cohort_publish(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill the cohort, publish it as the SQL view `cohort`, and report each version's size."""
    warehouse = Warehouse.temporary(spark)
    backfill_cohort(build_study_plan(spark, data_dir, **options).inputs, warehouse)
    return publish_cohort(warehouse)


def diagnosis_labels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Label each cohort claim with the tumor and descriptions for its diagnosis code."""
    plan = build_study_plan(spark, data_dir, **options)
    quality.enforce_checks([quality.check_diagnosis_keys(plan.wordings)])
    return plan.diagnosis_labels.select(
        *"tumor_group hvid claim_id source date_service diagnosis_code diagnosis_priority".split(),
        *"diagnosis_tumor short_description long_description".split(),
    )


def patient_indication(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Assign each patient a tumor based on their earliest primary cancer diagnosis."""
    return build_study_plan(spark, data_dir, **options).patients


def cohort_attrition(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count patients per tumor at each stage from cohort selection to a labelled regimen."""
    plan = build_study_plan(spark, data_dir, **options).keep("patients", "runs")
    return cohort.compute_attrition(
        plan.inputs["tumor_scope"],
        plan.cohort,
        plan.patients,
        plan.runs,
        plan.labelled_runs,
    )


def approx_cohort_overlap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the patient overlap of each cohort pair. Shared patients' claims are duplicated."""
    return sketches.estimate_cohort_overlap(
        build_study_plan(spark, data_dir, **options).evidence
    )
