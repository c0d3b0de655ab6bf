"""Queries for forecasts, analogs and risk scores."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.models import remaining_therapy, shapes
from therapyflow.models.forecast import forecast_sales
from therapyflow.models.neighbours import find_nearest_shapes
from therapyflow.models.next_line import score_next_line_risk
from therapyflow.models.peak_share import predict_peak_shares
from therapyflow.models.tumor_classifier import classify_patients
from therapyflow.operators.indication import label_diagnoses
from therapyflow.queries import build_study_plan
from therapyflow.sources.scratch import materialize
from therapyflow.sources.warehouse import Warehouse


def _materialize_shapes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    aligned_sales = build_study_plan(spark, data_dir, **options).aligned_sales
    return materialize(shapes.build_sales_shapes(aligned_sales), "shapes")


def expected_remaining_therapy(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the expected remaining lines and treated days once a patient starts a regimen."""
    lines = build_study_plan(spark, data_dir, **options).patient_lines
    return remaining_therapy.expected_remaining_therapy(lines)


def uptake_curve_fit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the uptake curve and time to peak that best fit each brand's sales ramp-up."""
    plan = build_study_plan(spark, data_dir, **options)
    return shapes.fit_uptake_curves(plan.aligned_sales, plan.curves)


def nearest_sales_analogs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each brand's five nearest neighbours by sales shape over the first three years."""
    return find_nearest_shapes(_materialize_shapes(spark, data_dir, **options))


def uptake_shape_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group brands into up to ten clusters by uptake shape and write the centroids."""
    clustered = shapes.cluster_shapes(_materialize_shapes(spark, data_dir, **options))
    centroids = Warehouse.temporary(spark).replace(
        "mean_shapes", shapes.compute_cluster_means(clustered)
    )
    return shapes.with_centroid_distance(clustered, centroids)


def sales_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each product's sales for the last four quarters of data from the earlier quarters."""
    return forecast_sales(build_study_plan(spark, data_dir, **options).brand_sales)


def peak_share_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict each entry's peak share of market sales from features available at approval."""
    plan = build_study_plan(spark, data_dir, **options)
    return predict_peak_shares(
        plan.entries, plan.entry_shares, plan.epi_proportions, plan.market_sales_shares
    )


def tumor_classifier(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict each treated patient's tumor from their products, with or without a diagnosis."""
    plan = build_study_plan(spark, data_dir, **options)
    return classify_patients(plan.named_claims, plan.patients)


def next_line_risk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score first-line patients by their probability of starting a second line within a year."""
    plan = build_study_plan(spark, data_dir, **options)
    diagnoses = label_diagnoses(plan.claims, plan.inputs["icd_ref"], plan.wordings)
    return score_next_line_risk(plan.patient_lines, diagnoses)
