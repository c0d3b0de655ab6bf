"""Predict the peak sales share of a new market entry from earlier launches."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.sources.schemas import ENTRY_KEY
from therapyflow.sources.scratch import materialize

FIRST_TEST_APPROVAL = date(2011, 1, 1)

# All features are known on the approval date. An entry without an incidence weight is allocated
# no sales, so the other features apply only when the weight is positive.
FEATURES = {
    "weighted": "double(weight > 0)",
    "first_entrant": "double(weight > 0 AND entry_order = 1)",
    "even_share": "double(weight > 0) / entry_order",
    "target_share": "double(weight > 0) * market_share",
    "contested_weight": "if(entry_order > 1, weight, 0D)",
}


def _build_launch_examples(
    entries: DataFrame,
    shares: DataFrame,
    proportions: DataFrame,
    sales_shares: DataFrame,
) -> DataFrame:
    """Return the features and `actual` peak share of each entry with sales history."""
    approval_key = [*ENTRY_KEY, "change_date"]
    peak_shares = sales_shares.groupBy(*ENTRY_KEY).agg(
        F.max("sales_share").alias("actual")
    )
    return (
        entries.selectExpr(*ENTRY_KEY, "approval_date AS change_date")
        .join(shares, approval_key)
        .join(proportions, approval_key)
        .join(peak_shares, ENTRY_KEY)
        .withColumn("weight", F.expr("least(greatest(epi_proportion, 0D), 1D)"))
        .selectExpr(
            *approval_key,
            "actual",
            *[f"{sql} AS {name}" for name, sql in FEATURES.items()],
        )
    )


def predict_peak_shares(
    entries: DataFrame,
    shares: DataFrame,
    proportions: DataFrame,
    sales_shares: DataFrame,
    first_test_approval: date = FIRST_TEST_APPROVAL,
) -> DataFrame:
    """Fit a ridge regression on earlier approvals (`role` 'train') and score all examples."""
    role = F.when(F.col("change_date") < first_test_approval, "train").otherwise("test")
    examples = _build_launch_examples(
        entries, shares, proportions, sales_shares
    ).withColumn("role", role)
    examples = materialize(examples, "launch-examples")
    # Clip labels to [0, 1], since product returns can push a share outside that range.
    training = examples.filter("role = 'train'").withColumn(
        "label", F.expr("least(greatest(actual, 0D), 1D)")
    )
    if training.isEmpty():
        return examples.selectExpr(
            *ENTRY_KEY, "role", "actual", "double(NULL) AS predicted"
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(regParam=0.01, solver="normal"),
    ]
    scored = Pipeline(stages=stages).fit(training).transform(examples)
    return scored.selectExpr(
        *ENTRY_KEY, "role", "actual", "least(greatest(prediction, 0D), 1D) AS predicted"
    )
