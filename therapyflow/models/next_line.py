"""Predict the probability that a first-line patient starts a second line within a year."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.regimens import split_regimen_name
from therapyflow.sources.scratch import materialize, create_scratch_folder

FIRST_TEST_DAY = date(2021, 1, 1)
# Lines starting on or after this date lack a full year of follow-up, so their outcome is unknown.
FIRST_SCORE_DAY = date(2023, 1, 1)
FOLLOW_UP_DAYS = 365

FEATURES = [
    "tumor",
    "first_regimen",
    "drugs",
    "has_spread",
    "spread_days",
    "visit_days",
]
NUM_HASH_FEATURES = 2**11


def _with_features(first_lines: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add features from cancer diagnoses up to the line start, pre-aggregated by day."""
    visits = (
        diagnoses.filter("diagnosis_tumor IS NOT NULL")
        .groupBy(F.col("hvid").alias("patient"), "date_service")
        .agg(
            F.expr("bool_or(contains(short_description, 'secondary')) AS shows_spread")
        )
    )
    return (
        first_lines.join(
            visits, F.expr("hvid = patient AND date_service <= line_start"), "left"
        )
        .groupBy(*first_lines.columns)
        .agg(
            F.expr("double(count_if(shows_spread) > 0) AS has_spread"),
            F.expr("log1p(count_if(shows_spread)) AS spread_days"),
            F.expr("log1p(count(date_service)) AS visit_days"),
        )
        .withColumn("drugs", F.size(split_regimen_name("first_regimen")))
    )


def score_next_line_risk(
    patient_lines: DataFrame,
    diagnoses: DataFrame,
    first_test_day: date = FIRST_TEST_DAY,
    first_score_day: date = FIRST_SCORE_DAY,
) -> DataFrame:
    """Score each first line's `risk` with a logistic regression fitted on the 'train' split.

    `diagnoses` are claims labelled by `indication.label_diagnoses`.
    """
    start = F.col("line_start")
    role = F.when(start < first_test_day, "train").when(start < first_score_day, "test")
    started_next_line = F.expr(
        f"int((datediff(next_line_start, line_start) <= {FOLLOW_UP_DAYS}) IS TRUE)"
    )
    first_lines = patient_lines.filter("lot = 1").select(
        "hvid",
        "tumor",
        "first_regimen",
        "line_start",
        role.otherwise("score").alias("role"),
        F.when(start < first_score_day, started_next_line).alias("label"),
    )
    examples = materialize(_with_features(first_lines, diagnoses), "first-lines")
    training = examples.filter("role = 'train'")
    if training.isEmpty():
        return examples.selectExpr(
            "hvid", "tumor", "role", "label", "double(NULL) AS risk"
        )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        LogisticRegression(
            family="binomial", regParam=0.01, standardization=False, tol=1e-3
        ),
    ]
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized to tasks once it has observed metrics on a write.
    model_path = str(
        create_scratch_folder(examples.sparkSession, "risk-model") / "model"
    )
    Pipeline(stages=stages).fit(training).save(model_path)
    scored = PipelineModel.load(model_path).transform(examples)
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select("hvid", "tumor", "role", "label", risk)
