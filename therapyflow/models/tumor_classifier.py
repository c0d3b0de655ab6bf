"""Infer a treated patient's tumor type from the products they receive."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.sources.scratch import materialize

FIRST_TEST_DAY = date(2022, 1, 1)


def classify_patients(
    product_claims: DataFrame,
    patients: DataFrame,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict a tumor for every patient with a product claim, using naive Bayes on their products.

    The model is trained on the labelled `patients` first treated before `first_test_day`; later
    patients form the test set. Diagnoses only provide the label.
    """
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("first_treated") < first_test_day, "train")
        .otherwise("test")
    )
    examples = (
        product_claims.filter("hvid IS NOT NULL")
        .groupBy("hvid", "product")
        .agg(F.min("date_service").alias("since"))
        .groupBy("hvid")
        .agg(
            F.collect_list("product").alias("products"),
            F.min("since").alias("first_treated"),
        )
        .join(patients.selectExpr("hvid", "tumor AS label"), "hvid", "left")
        .select("hvid", role.alias("role"), "label", "products")
    )
    examples = materialize(examples, "treated-patients")
    training = examples.filter("role = 'train'")
    if training.isEmpty():
        return examples.selectExpr(
            "hvid",
            "role",
            "label",
            "string(NULL) AS predicted_tumor",
            "double(NULL) AS confidence",
        )
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(inputCol="products", outputCol="features"),
        NaiveBayes(labelCol="label_no"),
    ]
    model = Pipeline(stages=stages).fit(training)
    indexer, vectorizer, classifier = model.stages
    label_decoder = IndexToString(inputCol="prediction", outputCol="predicted_tumor")
    label_decoder.setLabels(indexer.labels)
    scored = label_decoder.transform(
        classifier.transform(vectorizer.transform(examples))
    )
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return scored.select("hvid", "role", "label", "predicted_tumor", confidence)
