"""Test the physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal, make_df, values
from tests.support.plans import extract_shuffle_keys
from therapyflow import Inputs, Rules
from therapyflow.concurrency import run_concurrently
from therapyflow.jobs.deliveries import fingerprint_recent_deliveries
from therapyflow.jobs.sales import allocate_sales
from therapyflow.operators import combinations
from therapyflow.operators.allocation import with_market_shares
from therapyflow.operators.skew import PARTITION_BYTES_CONF, repartition_by_keys
from therapyflow.plans import CohortClaimsPlan, MarketPlan, SalesPlan, TreatmentPlan
from therapyflow.sources.scratch import materialize


def test_cohort_scans_push_down_filters_and_prune_columns(spark, data_dir, explain):
    inputs = Inputs(spark, data_dir)
    plan = explain(TreatmentPlan(inputs).cohort, "formatted")
    scans = [node for node in plan.split("\n\n") if "_claims.parquet" in node]
    assert len(scans) == 2
    for scan in scans:
        assert f"EqualTo(pt_batch_id,{inputs.batch})" in scan
        assert "IsNull(logical_delete_reason)" in scan
        assert "claim_id" not in scan


def test_no_patient_shuffle_between_episodes_and_lines(
    spark, data_dir, explain, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = TreatmentPlan(Inputs(spark, data_dir))
    episode_shuffles, line_shuffles = (
        [keys for keys in extract_shuffle_keys(explain(df)) if "hvid" in keys]
        for df in (plan.episodes, plan.patient_lines)
    )
    assert episode_shuffles[:3] == [
        ["hvid"],
        ["hvid", "product"],
        ["hvid", "product", "date_service"],
    ]
    assert line_shuffles == episode_shuffles


def test_monthly_rows_are_never_shuffled(spark, data_dir, explain):
    plan = explain(MarketPlan(Inputs(spark, data_dir)).quarter_allocation, "formatted")
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert any("change_date" in shuffle for shuffle in shuffles)
    assert not any(re.search("month_(number|start)", shuffle) for shuffle in shuffles)


def test_full_pipeline_has_no_python_udf_cross_join_or_single_partition(
    spark, data_dir, explain
):
    plan = explain(SalesPlan(Inputs(spark, data_dir)).final_sales)
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the columns of every Parquet table written during the test."""
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_columns


def test_large_allocation_materializes_sales_once(
    spark, odd_dir, odd_expected, warehouse, as_if_large, stored_columns, explain
):
    warehouse.replace("regimens", spark.createDataFrame(odd_expected["regimen_output"]))
    for name in ("national_sales", "historical_sales"):
        warehouse.replace(name, spark.createDataFrame(odd_expected[name]))
    final_sales = allocate_sales(Inputs(spark, odd_dir), warehouse)
    assert_df_equal(final_sales, odd_expected["final_sales"])
    assert ["peak_share" in cols for cols in stored_columns if "origin" in cols] == [
        False,
        True,
    ]

    skewed_df = final_sales.drop("ms_ref", "peak_share").withColumn(
        "calendar_quarter", F.lit("2020 Q1")
    )
    plan = explain(with_market_shares(skewed_df))
    assert ["group_key", "salt"] in extract_shuffle_keys(plan) and "Window" not in plan


def test_claims_merge_skips_deliveries_before_last_applied_batch(
    spark, data_dir, explain
):
    feeds = TreatmentPlan(Inputs(spark, data_dir)).feeds
    plan = explain(
        fingerprint_recent_deliveries(feeds, {"MX": ["2024", ""], "RX": ["2018", ""]}),
        "formatted",
    )
    medical_scan, pharmacy_scan = (
        node for node in plan.split("\n\n") if "_claims.parquet" in node
    )
    assert "GreaterThanOrEqual(pt_batch_id,2024)" in medical_scan
    assert "GreaterThanOrEqual(pt_batch_id,2018)" in pharmacy_scan


def test_frequent_itemsets_are_materialized_without_infrequent_products(
    spark, monkeypatch
):
    materialized = []

    def record_materialize(df, label):
        materialized.append((label, materialize(df, label)))
        return materialized[-1][1]

    monkeypatch.setattr(combinations, "materialize", record_materialize)
    schema = "tumor string, hvid string, products array<string>, long_enough boolean"
    runs = make_df(
        spark, schema, [("t", "p", list("abcz"), True), ("t", "q", list("abc"), True)]
    )
    result = combinations.find_frequent_combinations(runs, runs.limit(0))
    assert values(result, "combination") == [("a-b",), ("a-b-c",), ("a-c",), ("b-c",)]
    itemsets = [
        values(df, "products", "rest")
        for label, df in materialized
        if label == "survivors"
    ]
    assert itemsets == [[(["a", "b"], ["c"])] * 2, []]


def test_partition_count_scales_with_input_size(spark, data_dir, configure, explain):
    configure(PARTITION_BYTES_CONF, "1000")
    size = Path(data_dir, "pharmacy_claims.parquet").stat().st_size
    plan = explain(
        repartition_by_keys(Inputs(spark, data_dir)["pharmacy_claims"], ["hvid"])
    )
    assert size > 200_000 and f", {size // 1000}), REPARTITION_BY_NUM" in plan


def test_custom_rules_propagate_to_operators(spark, odd_dir, odd_expected):
    plan = TreatmentPlan(
        Inputs(spark, odd_dir), Rules(episode_rule="merged", grace_period=60)
    )
    expected_episodes = odd_expected.query(
        "SELECT * EXCLUDE (grace_period) FROM episodes_by_grace_period WHERE grace_period = 60",
        "episodes_by_grace_period",
    )
    assert_df_equal(plan.episodes, expected_episodes)


def test_claims_duplicated_across_tumors_are_not_double_counted(
    spark, odd_dir, odd_expected
):
    cohort_claims = spark.createDataFrame(odd_expected["claims_selection"])
    plan = CohortClaimsPlan(Inputs(spark, odd_dir), cohort_claims=cohort_claims)
    assert_df_equal(plan.episodes, odd_expected["drug_episodes"])
    assert plan.product_claims.count() == odd_expected["product_claims"].num_rows


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "study")
    try:
        groups = run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert groups == ["study", "study"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_rejects_override_of_unknown_stage(spark, data_dir):
    with pytest.raises(TypeError, match="regimen_tabel"):
        SalesPlan(Inputs(spark, data_dir), regimen_tabel=spark.range(1))


@pytest.mark.parametrize("change", [{"episode_rule": "other"}, {"grace_period": -1}])
def test_rejects_invalid_rules(change):
    with pytest.raises(ValueError):
        Rules(**change)
