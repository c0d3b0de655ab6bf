"""Test full and per-tumor table overwrites and publishing, with failures injected at each step."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal, table, values
from tests.support.stops import Stopped, stopping_at, fail_before_metadata_write
from therapyflow import Inputs
from therapyflow.jobs import treatment
from therapyflow.jobs.publishing import (
    PUBLISHED_TABLES,
    get_publications,
    publish_results,
)
from therapyflow.jobs.refresh import REFRESH_JOBS, Run, refresh
from therapyflow.jobs.retention import find_superseded_folders
from therapyflow.operators.quality import DuplicateKeyError
from therapyflow.sources.observed import FailedCheckError


def make_regimens_df(spark, **days: int):
    rows = [
        {"tumor": tumor, "regimen_days": num_days} for tumor, num_days in days.items()
    ]
    return table(spark, "regimens", rows)


def collect_days_by_tumor(df) -> dict:
    return dict(values(df, "tumor", "regimen_days"))


@pytest.mark.parametrize("partly", [False, True])
def test_overwrite_is_atomic_on_failure_at_any_step(spark, warehouse, partly):
    old = {"kept": 1, "changed": 2, "emptied": 3}
    updates_df = make_regimens_df(spark, changed=4)
    new = {"changed": 4} | ({"kept": 1} if partly else {})
    states = []
    warehouse.replace("regimens", make_regimens_df(spark, **old))
    warehouse.register("regimens", "default")
    for step in count():
        with stopping_at(step) as failures:
            if partly:
                warehouse.replace_parts("regimens", ["changed", "emptied"], updates_df)
            else:
                warehouse.replace("regimens", updates_df)
            warehouse.register("regimens", "default")
        states.append(
            [
                collect_days_by_tumor(warehouse.read("regimens")),
                collect_days_by_tumor(spark.table("default.regimens")),
            ]
        )
        if not failures:
            break
    assert all(state in ([old, old], [new, old], [new, new]) for state in states)
    assert states[0] == [old, old] and [new, old] in states and states[-1] == [new, new]


def test_partitions_accept_any_value_and_metrics_cover_all_partitions(spark, warehouse):
    edge_cases = {"": 1, "a/b=c": 2, "A/B=C": 4, "é*" * 200: 8}
    warehouse.replace("regimens", make_regimens_df(spark, **edge_cases))
    warehouse.replace_parts("regimens", ["A/B=C", ""], make_regimens_df(spark))
    with pytest.raises(FailedCheckError, match="within_parts"):
        warehouse.replace_parts("regimens", ["x"], make_regimens_df(spark, x=16, y=32))
    result = warehouse.replace_parts("regimens", ["x"], make_regimens_df(spark, x=16))
    assert collect_days_by_tumor(result) == {"a/b=c": 2, "é*" * 200: 8, "x": 16}
    assert warehouse.measures("regimens") == {"row_count": 3, "total": 26.0}
    assert [str(folder)[-13:] for folder in find_superseded_folders(warehouse)][1:] == [
        "version_key=2"
    ]


def test_metrics_and_checks_are_computed_during_write(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or float(value), "double")
    df = spark.range(100, numPartitions=2).withColumns(
        {
            "product": F.lit("A"),
            "calendar_quarter": F.lit("2020 Q1"),
            "sales": counting_udf("id"),
        }
    )
    warehouse.replace("national_sales", df, checks={"no_returns": F.min("sales") >= 0})
    assert call_count.value == 100
    with pytest.raises(FailedCheckError, match="checks: small$"):
        checks = {
            "small": F.max("id") < 5,
            "unknown": F.bool_and(F.lit(None).cast("boolean")),
        }
        warehouse.replace("national_sales", df.limit(10), checks=checks)
    assert warehouse.measures("national_sales") == {"row_count": 100, "total": 4950.0}
    assert warehouse.read("national_sales").count() == 100


def test_failed_strict_refresh_publishes_nothing(
    spark, odd_dir, warehouse, monkeypatch
):
    for name in PUBLISHED_TABLES:
        warehouse.create(name)
    publish_results(warehouse, "guarded")
    jobs = {name: REFRESH_JOBS[name] for name in ("sales_ingest", "regimen_output")}
    monkeypatch.setattr("therapyflow.jobs.refresh.REFRESH_JOBS", jobs)
    with pytest.raises(DuplicateKeyError):
        refresh(
            Run(Inputs(spark, odd_dir), warehouse, strict=True, namespace="guarded")
        )
    assert spark.table(
        "guarded.national_sales"
    ).isEmpty() and not find_superseded_folders(warehouse)

    for _ in range(2):
        publish_results(warehouse, "guarded")
    recorded_count = get_publications(warehouse)["guarded"]["national_sales"][
        "row_count"
    ]
    assert spark.table("guarded.national_sales").count() == recorded_count > 0
    assert len((warehouse.root / "publications").names()) == 2


def test_register_rejects_name_of_unrelated_view(spark, warehouse):
    spark.sql("CREATE VIEW default.mean_shapes AS SELECT 1 AS one")
    warehouse.create("mean_shapes")
    with pytest.raises(ValueError, match="stands for other data"):
        warehouse.register("mean_shapes", "default")


def test_rebuilds_only_tumors_with_changed_settings(
    spark, data_dir, expected, warehouse
):
    def get_file_mtimes(tumor: str) -> dict:
        paths = Path(str(warehouse.root)).glob(f"regimens/*/part={tumor}*/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    inputs = Inputs(spark, data_dir)
    old_inputs = inputs.using(
        tumor_scope=inputs["tumor_scope"].withColumn("min_reg_len", F.lit(15))
    )
    warehouse.replace(
        "cohort_claims", spark.createDataFrame(expected["claims_selection"])
    )
    treatment.build_regimens(old_inputs, warehouse)
    lung_mtimes = get_file_mtimes("lung")
    with fail_before_metadata_write("version_key=2/_commit.json"), pytest.raises(
        Stopped
    ):
        treatment.refresh_tumors(inputs, warehouse)

    report = treatment.refresh_tumors(inputs, warehouse).groupBy("tumor", "refreshed")
    days = values(report.sum("old_days", "new_days"))
    assert all(
        old > new if refreshed else old == new for _, refreshed, old, new in days
    )
    has_regimens = {
        tumor.split()[0]: new > 0 for tumor, refreshed, _, new in days if refreshed
    }
    assert has_regimens == {"kidney": True, "ovarian": False, "prostate": True}
    assert treatment.refresh_tumors(inputs, warehouse).filter("refreshed").isEmpty()

    rerun_report = treatment.refresh_tumors(
        inputs, warehouse, ["kidney cancer", "unknown"]
    )
    assert rerun_report.filter("old_rows != new_rows OR old_days != new_days").isEmpty()
    assert_df_equal(warehouse.read("regimens"), expected["regimen_output"])
    assert lung_mtimes and get_file_mtimes("lung") == lung_mtimes
