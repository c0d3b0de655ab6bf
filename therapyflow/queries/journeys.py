"""Queries for therapy initiation, persistence and switching."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.jobs.patients import (
    infer_observation_periods,
    compute_line_outcomes,
    store_patient_claims,
)
from therapyflow.operators import comparisons, journeys, persistence
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def patient_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each patient's therapy lines with dates, initial regimen, treated days and next line."""
    return build_study_plan(spark, data_dir, **options).patient_lines


def treatment_sequences(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank treatment sequences, from first to last line, by descending frequency."""
    return journeys.treatment_sequences(patient_lines(spark, data_dir, **options))


def regimen_switches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize patient switches to and from each regimen."""
    return journeys.regimen_switches(patient_lines(spark, data_dir, **options))


def time_to_next_line(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute Kaplan-Meier curves of time to next line, per tumor and line."""
    return journeys.time_to_next_line(patient_lines(spark, data_dir, **options))


def diagnosis_to_treatment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report how many diagnosed patients start a regimen and time to treatment, by tumor and year."""
    plan = build_study_plan(spark, data_dir, **options).keep("patients")
    return journeys.diagnosis_to_treatment(plan.patients, plan.runs)


def monthly_patient_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each regimen's patient count and share of patient days, per tumor, line and month."""
    return journeys.monthly_patient_share(
        build_study_plan(spark, data_dir, **options).lines
    )


def product_persistence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the share of a product's patients still on their first episode at 30-day intervals."""
    return persistence.compute_persistence_curves(
        build_study_plan(spark, data_dir, **options).merged_episodes
    )


def new_patient_starts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count new starts, restarts, discontinuations and continuing patients per product and month."""
    return persistence.monthly_patient_flow(
        build_study_plan(spark, data_dir, **options).merged_episodes
    )


def grace_period_sensitivity(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Measure how episode count and length vary with the grace period, to tune it per product."""
    plan = build_study_plan(spark, data_dir, **options)
    return persistence.grace_period_sensitivity(plan.service_days, plan.patients)


def product_adherence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the proportion of days covered (PDC) in each patient's first year on a product."""
    plan = build_study_plan(spark, data_dir, **options)
    return persistence.first_year_adherence(plan.service_days, plan.patients)


def launch_impact(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report which regimens gain or lose patient days when a tracked brand is approved in a line."""
    plan = build_study_plan(spark, data_dir, **options)
    return comparisons.compute_launch_impact(
        plan.lines, plan.inputs["launches"], plan.brands
    )


def observation_periods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store the claims by patient and infer each patient's observation periods from claim dates."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    store_patient_claims(plan.inputs, warehouse)
    return infer_observation_periods(warehouse, plan.rules)


def line_outcomes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each line's outcome as next line, discontinuation or end of observation."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    store_patient_claims(plan.inputs, warehouse)
    infer_observation_periods(warehouse, plan.rules)
    return compute_line_outcomes(plan.inputs, warehouse, plan.rules)
