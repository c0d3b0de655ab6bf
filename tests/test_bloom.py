"""Tests for the Bloom filter and for joining a cohort that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal
from tests.support.plans import shuffled
from therapyflow.operators.bloom import FILTER_BYTES, build_bloom_predicate
from therapyflow.operators.cohort import cohort_claims
from therapyflow.operators.skew import bloom_filtered_join
from therapyflow.sources import schemas
from therapyflow.sources.scratch import materialize


@pytest.mark.parametrize(
    "keys, filter_bytes, passing",
    [(0, 2**20, 0), (40_000, 2**20, 0.005), (40_000, 20_000, 0.17), (40_000, 5000, 1)],
)
def test_no_false_negatives_and_expected_false_positive_rate(
    spark, configure, keys, filter_bytes, passing
):
    configure(FILTER_BYTES, str(filter_bytes))
    might_contain = build_bloom_predicate(spark.range(keys), ["id"])
    is_member = F.col("id") >= 0
    filtered_df = spark.range(-100_000, keys).filter(might_contain)
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == keys and false_positives == pytest.approx(
        100_000 * passing, rel=0.25
    )


def test_most_non_cohort_claims_are_filtered_before_shuffle(
    spark, as_if_large, configure
):
    patient_id_expr = "CASE id % 30 WHEN 0 THEN NULL WHEN 1 THEN '0' ELSE string(id % 9973) END AS hvid"
    claims_df = spark.range(90_000).selectExpr(
        "string(id) AS claim_id", patient_id_expr
    )
    claims_df = materialize(claims_df.to(schemas.TABLES["accepted_claims"]), "claims")
    cohort_df = spark.range(600).selectExpr(
        "string(id % 500) hvid", "string(id % 7) tumor_group"
    )

    def run_join(filter_bytes: int):
        configure(FILTER_BYTES, str(filter_bytes))
        with shuffled(spark) as metrics:
            return materialize(cohort_claims(claims_df, cohort_df), "selected"), metrics

    (bloom_df, bloom_metrics), (baseline_df, baseline_metrics) = run_join(
        2**20
    ), run_join(0)
    assert_df_equal(bloom_df, baseline_df)
    assert bloom_metrics["rows"] < 12_000 and baseline_metrics["rows"] > 87_000


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        bloom_filtered_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )
