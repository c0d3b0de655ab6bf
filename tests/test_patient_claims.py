"""Test claims bucketed by patient, observation periods and line-of-therapy outcomes."""

import pyarrow.parquet as pq
import pytest

from tests.support.frames import assert_df_equal, make_df, table, values
from tests.support.odd_tables import BATCHES
from tests.support.plans import extract_shuffle_keys
from tests.support.stops import Stopped, fail_before_metadata_write
from therapyflow import Inputs, Rules, Warehouse
from therapyflow.jobs import patients
from therapyflow.operators import observation
from therapyflow.operators.skew import PARTITION_ROWS_CONF, SINGLE_TASK_BYTES_CONF
from therapyflow.plans import PatientClaimsPlan
from therapyflow.sources.by_patient import PatientClaims

NUM_BUCKETS = 5


@pytest.fixture(scope="module")
def stocked(spark, odd_dir, tmp_path_factory):
    """Return a warehouse with patient claims written through the code path for large inputs."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("by patient")))
    spark.conf.set(SINGLE_TASK_BYTES_CONF, "-1")
    try:
        patients.store_patient_claims(Inputs(spark, odd_dir), warehouse, NUM_BUCKETS)
    finally:
        spark.conf.unset(SINGLE_TASK_BYTES_CONF)
    return warehouse


def test_stores_all_claims_with_sorted_buckets_and_splits_hot_keys(
    stocked, odd_expected
):
    stored = PatientClaims.read(stocked)
    assert_df_equal(
        stored.per_patient(lambda claims: claims), odd_expected["current_claims"]
    )
    assert set(values(stored.spread, "hvid")) == {(None,), ("catch-all",)}
    sizes = [
        size
        for _, size in stored.spread.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(sizes) < 1.5 * sum(sizes) / NUM_BUCKETS

    files = pq.ParquetDataset(
        f"{stocked.root}/patient_claims/version_key=1/bucketed"
    ).files
    assert len(files) == NUM_BUCKETS
    for file in files:
        keys = pq.ParquetFile(file).read(["hvid", "date_service"]).drop_null()
        assert keys == keys.sort_by([(name, "ascending") for name in keys.column_names])
    assert not stocked.spark.catalog.listTables(pattern="patient_claims*")


def test_bucketed_claims_build_lines_without_patient_shuffle(
    spark, odd_dir, odd_expected, stocked, explain, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = PatientClaimsPlan(Inputs(spark, odd_dir), PatientClaims.read(stocked))
    periods = observation.observation_periods(plan.bucketed.claims)
    for df in (plan.bucketed.episodes, plan.bucketed.patient_lines, periods):
        assert not [
            keys for keys in extract_shuffle_keys(explain(df)) if "hvid" in keys
        ]
    assert ["hvid", "product", "date_service"] in extract_shuffle_keys(
        explain(plan.spread.episodes)
    )
    assert_df_equal(plan.episodes, odd_expected["drug_episodes"])
    assert_df_equal(plan.regimen_table, odd_expected["regimen_output"])


def test_failed_overwrite_does_not_affect_periods_or_outcomes(
    spark, odd_dir, odd_expected, stocked
):
    inputs = Inputs(spark, odd_dir)
    with fail_before_metadata_write("_commit.json"), pytest.raises(Stopped):
        patients.store_patient_claims(inputs.using(BATCHES[0]), stocked)
    assert_df_equal(
        patients.infer_observation_periods(stocked), odd_expected["observation_periods"]
    )
    assert_df_equal(
        patients.compute_line_outcomes(inputs, stocked), odd_expected["line_outcomes"]
    )


def test_periods_split_on_max_gap_and_count_distinct_claims(spark):
    services = [
        ("p", "MX", "a", "2020-01-01"),
        ("p", "MX", "a", "2020-01-01"),
        ("p", "RX", "a", "2020-01-01"),
        ("p", "MX", "a", "2020-01-11"),
        ("p", "MX", "a", "2020-01-22"),
        ("p", "MX", "b", "2020-01-22"),
        ("", "RX", "c", "2020-02-01"),
        ("p", "MX", "after the delivery", "2020-02-02"),
        ("p", "MX", "placeholder", "1900-12-31"),
        ("p", "MX", "undated", None),
        (None, "MX", "nobody's", "2020-01-15"),
    ]
    schema = "hvid string, source string, claim_id string, date_service date"
    claims = make_df(spark, schema, services).selectExpr(
        "*", "'20200201' AS pt_batch_id"
    )
    rules = Rules(max_gap_days=10)
    periods = observation.observation_periods(claims, rules)
    assert values(observation.with_open_period_flag(periods, rules)) == [
        ("", 1, "2020-02-01", "2020-02-01", 1, 0, 1, True),
        ("p", 1, "2020-01-01", "2020-01-11", 2, 1, 1, False),
        ("p", 2, "2020-01-22", "2020-01-22", 1, 2, 0, True),
    ]


def test_classifies_each_line_outcome(spark):
    schema = "hvid string, next_line_start date"
    next_starts = {
        "early": None,
        "lost": "2022-01-01",
        "next": "2020-04-01",
        "open": None,
    }
    lines = make_df(
        spark, schema, [*next_starts.items(), ("stopped", None)]
    ).selectExpr(
        "*",
        "'t' tumor",
        "1 lot",
        "DATE '2020-02-01' line_start",
        "DATE '2020-03-01' line_end",
    )
    periods = [
        ("early", 1, "2020-02-02", "2020-09-01"),
        ("lost", 1, "2018-01-01", "2018-01-01"),
        ("lost", 2, "2020-01-01", "2020-01-20"),
        ("lost", 3, "2022-01-01", "2022-01-01"),
        ("next", 1, "2020-02-01", "2020-04-01"),
        ("open", 1, "2020-01-31", "2020-03-01"),
        ("stopped", 1, "2020-01-30", "2020-03-02"),
    ]
    periods = table(
        spark, "observation_periods", [(*p, 1, 1, 1, p[0] == "open") for p in periods]
    )
    result = observation.line_outcomes(lines, periods)
    assert values(result, "hvid", "lookback_days", "outcome", "outcome_date") == [
        ("early", None, "unobserved", None),
        ("lost", 31, "lost", "2020-02-01"),
        ("next", 0, "next_line", "2020-04-01"),
        ("open", 1, "open", "2020-03-01"),
        ("stopped", 2, "stopped", "2020-03-01"),
    ]


def test_bucket_count_scales_with_claims_to_bound_bucket_size(
    spark, tmp_path, warehouse, as_if_large, configure
):
    configure(PARTITION_ROWS_CONF, "100")
    hvids = ["heavy"] * 150 + [
        f"p{n}" for n in range(400 * spark.sparkContext.defaultParallelism)
    ]
    rows = [
        {"claim_id": str(n), "hvid": hvid, "pt_batch_id": "1"}
        for n, hvid in enumerate(hvids)
    ]
    feeds = {"medical_claims": [], "pharmacy_claims": rows}
    frames = {name: table(spark, name, feeds[name]) for name in feeds}
    stored = patients.store_patient_claims(
        Inputs(spark, str(tmp_path), frames=frames), warehouse
    )
    sizes = [
        size
        for _, size in stored.bucketed.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(sizes) < 150 and sum(sizes) == len(rows) - 150
    assert values(stored.spread, "hvid") == [("heavy",)] * 150


def test_patient_lines_partition_count_scales_with_claims(
    spark, odd_dir, odd_expected, warehouse, configure
):
    inputs = Inputs(spark, odd_dir)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    configure(
        PARTITION_ROWS_CONF, str(odd_expected["current_claims"].num_rows // num_tasks)
    )
    plan = PatientClaimsPlan(inputs, patients.store_patient_claims(inputs, warehouse))
    assert plan.bucketed.patient_lines.rdd.getNumPartitions() >= num_tasks
    patients.infer_observation_periods(warehouse)
    assert_df_equal(
        patients.compute_line_outcomes(inputs, warehouse), odd_expected["line_outcomes"]
    )


def test_observation_periods_are_not_broadcast(spark, warehouse, explain):
    rows = [(f"p{n}", 1, "2020-01-01", "2020-06-01", 2, 1, 1, False) for n in range(50)]
    periods = warehouse.replace(
        "observation_periods", table(spark, "observation_periods", rows)
    )
    lines = periods.selectExpr(
        "hvid",
        "'t' tumor",
        "1 lot",
        "DATE '2020-02-01' line_start",
        "DATE '2020-03-01' line_end",
        "date(NULL) next_line_start",
    )
    result = observation.line_outcomes(lines, periods)
    assert [(row.lookback_days, row.outcome) for row in result.collect()] == [
        (31, "stopped")
    ] * 50
    assert "Broadcast" not in explain(result)
