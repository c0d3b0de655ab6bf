"""Test refresh optimizations that skip or parallelize work and must not change the results."""

from threading import Barrier

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal, make_df, values
from tests.support.stops import Stopped, fail_before_metadata_write
from therapyflow import Inputs
from therapyflow.jobs import treatment
from therapyflow.jobs.refresh import REFRESH_JOBS, Run, refresh
from therapyflow.operators import allocation, cohort, skew


@pytest.fixture
def stand_ins(monkeypatch):
    """Return a function that stubs all jobs to record their names; given jobs wait at a barrier."""
    monkeypatch.setattr(
        "therapyflow.jobs.refresh.summarize_results", lambda warehouse: None
    )

    def stub_jobs(*concurrent_jobs: str) -> list[str]:
        completed, barrier = [], Barrier(2, timeout=30)

        def run_stub(name: str) -> None:
            if name in concurrent_jobs:
                barrier.wait()
            completed.append(name)

        for name in REFRESH_JOBS:
            monkeypatch.setitem(
                REFRESH_JOBS, name, lambda context, name=name: run_stub(name)
            )
        return completed

    return stub_jobs


def test_historical_split_runs_concurrently_with_claims_jobs(
    spark, odd_dir, warehouse, stand_ins
):
    history_job = "historical_sales_split"
    completed = stand_ins("claims_selection", history_job)
    refresh(Run(Inputs(spark, odd_dir), warehouse))
    assert (
        completed.index("sales_ingest")
        < completed.index(history_job)
        < completed.index("sales_allocation")
    )
    completed.remove(history_job)
    assert completed == [name for name in REFRESH_JOBS if name != history_job]


def test_restart_reruns_only_the_failed_job(spark, odd_dir, warehouse, stand_ins):
    completed = stand_ins()
    context = Run(Inputs(spark, odd_dir), warehouse)
    with fail_before_metadata_write("claims_selection.json"), pytest.raises(Stopped):
        refresh(context)
    assert not {"regimen_output", "sales_allocation"} & set(completed)
    refresh(context)
    assert sorted(completed) == sorted([*REFRESH_JOBS, "claims_selection"])


def test_keeps_only_claims_matching_patients_assigned_tumor(spark):
    rows = [("p", "lung"), ("p", "lung"), ("p", "skin"), ("q", "lung"), (None, "lung")]
    claims = make_df(spark, "hvid string, tumor_group string", rows)
    patients = make_df(spark, "hvid string, tumor string", [("p", "lung")])
    assert values(cohort.drop_redundant_copies(claims, patients)) == [("p", "lung")] * 2


def test_dropping_redundant_claims_preserves_large_regimen_output(
    spark, odd_dir, odd_expected, warehouse, configure
):
    configure(skew.SINGLE_TASK_BYTES_CONF, "-1")
    warehouse.replace(
        "cohort_claims", spark.createDataFrame(odd_expected["claims_selection"])
    )
    regimens = treatment.build_regimens(Inputs(spark, odd_dir), warehouse)
    assert_df_equal(regimens, odd_expected["regimen_output"])


def test_tracked_brand_filter_does_not_duplicate_sales(spark):
    sales = make_df(spark, "analog string, tot_sales double", [("a", 1.0), ("b", 2.0)])
    brands = make_df(spark, "brand string", [("a",), ("a",), (None,)])
    assert values(allocation.filter_tracked_brand_sales(sales, brands)) == [("a", 1.0)]


@pytest.mark.parametrize(
    "key, is_joined", [("nullif(id % 500, 0)", False), ("id % 2", True)]
)
def test_small_group_aggregates_join_only_for_hot_keys(
    spark, as_if_large, explain, key, is_joined
):
    df = spark.range(1000).selectExpr("id", f"{key} AS key")
    totals = skew.with_small_group_aggregates(df, ["key"], total=F.sum("id"))
    assert ("Join" in explain(totals)) == is_joined
    assert_df_equal(
        totals, df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )


def test_pivot_exports_run_concurrently_and_last(spark, odd_dir, warehouse, stand_ins):
    completed = stand_ins("market_share_pivot", "sales_pivot")
    refresh(Run(Inputs(spark, odd_dir), warehouse))
    assert completed[-3] == "sales_export" and sorted(completed[-2:]) == [
        "market_share_pivot",
        "sales_pivot",
    ]
