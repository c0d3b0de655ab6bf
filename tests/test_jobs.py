"""Test job outputs on dirty inputs and recovery from interrupted runs."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.csv_drop import write_csv_tables
from tests.support.frames import assert_df_equal, table, values
from tests.support.odd_tables import BATCHES, make_edge_case_tables, write_tables
from tests.support.plain import ReferenceSql
from tests.support.stops import Stopped, fail_before_metadata_write
from therapyflow import Inputs, Rules, Warehouse
from therapyflow.cli import main
from therapyflow.jobs import deliveries, publishing, references, sales, treatment
from therapyflow.jobs.refresh import JOBS, MAIN_TABLES, Run, refresh
from therapyflow.operators.quality import DuplicateKeyError
from therapyflow.plans import TreatmentPlan
from therapyflow.queries.deliveries import regimen_refresh_merge
from therapyflow.queries.sales import RESTATED_SALES_SQL, sales_restatement

PARQUET_INPUTS = ["medical_claims", "pharmacy_claims", "code_catalog", "tumor_scope"]


def files(warehouse, name):
    return sorted(Path(str(warehouse.root / name)).rglob("part-*"))


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Run a refresh from CSV files, interrupt it after the cohort version commits, and resume it."""
    base_dir = tmp_path_factory.mktemp("refresh")
    tables = make_edge_case_tables()
    parquet_dir = write_tables(
        base_dir / "feeds", {name: tables[name] for name in PARQUET_INPUTS}
    )
    inputs = Inputs(
        spark,
        parquet_dir,
        write_csv_tables(base_dir / "files", tables),
        multiline_sales=True,
    )
    run = Run(inputs, Warehouse(spark, str(base_dir / "output")), namespace="refreshed")
    with fail_before_metadata_write("patient_selection.json"), pytest.raises(Stopped):
        refresh(run)
    files_before_resume = files(run.warehouse, "national_sales")
    refresh(run)
    return run, files_before_resume


@pytest.mark.parametrize(
    "name, plain",
    [
        ("national_sales", "national_sales"),
        ("cohort_claims", "claims_selection"),
        ("regimens", "regimen_output"),
        ("share_change_log", "share_change_log"),
        ("monthly_uptake", "monthly_uptake"),
        ("historical_sales", "historical_sales"),
        ("final_sales", "final_sales"),
        ("missing_mechanisms", "missing_mechanisms"),
        ("split_totals", "split_conservation"),
    ],
)
def test_refresh_writes_table(refreshed, odd_expected, name, plain):
    run, _ = refreshed
    assert_df_equal(run.warehouse.read(name), odd_expected[plain])


def test_refresh_loads_reference_tables_unchanged(refreshed, inputs, odd_expected):
    run, _ = refreshed
    for name in ("ndc_ref", "hcpcs_ref", "icd_ref", "analog_ref"):
        assert_df_equal(run.warehouse.read(name), inputs[name])
    summary = references.summarize_references(run.warehouse)
    assert_df_equal(summary, odd_expected["reference_table_sizes"])


def test_resumed_refresh_skips_completed_jobs(refreshed, odd_expected):
    run, files_before_resume = refreshed
    files_before = files(run.warehouse, "")
    assert_df_equal(refresh(run), odd_expected["refresh_totals"])
    assert files(run.warehouse, "") == files_before
    assert files(run.warehouse, "national_sales") == files_before_resume
    assert run.warehouse.versioned("cohort").last_version() == 1


def test_refresh_publishes_tables_with_metrics(spark, refreshed, odd_expected):
    warehouse = refreshed[0].warehouse
    for name in publishing.PUBLISHED_TABLES:
        assert_df_equal(spark.table(f"refreshed.{name}"), warehouse.read(name))
    assert_df_equal(spark.table("refreshed.cohort"), odd_expected["patient_selection"])
    assert_df_equal(
        publishing.summarize_tumors(spark, "refreshed"), odd_expected["results_publish"]
    )
    expected = {
        row.pop("job"): row for row in odd_expected["refresh_totals"].to_pylist()
    }
    for job, name in MAIN_TABLES.items():
        recorded = publishing.get_publications(warehouse)["refreshed"][name]
        assert {metric: recorded[metric] for metric in expected[job]} == pytest.approx(
            expected[job]
        )


@pytest.mark.parametrize(
    "job", ["sales_ledger", "incidence_calibration", "lookup_suggestions"]
)
def test_downstream_job_reads_refresh_output(refreshed, odd_expected, as_if_large, job):
    assert odd_expected[job].num_rows > 0
    assert_df_equal(JOBS[job](refreshed[0]), odd_expected[job])


def test_refresh_writes_one_file_per_export(refreshed):
    run, _ = refreshed
    exports = [path.parent.name for path in files(run.warehouse, "exports")]
    assert exports == ["market_share_pivot", "sales", "sales_pivot"]


@pytest.fixture
def started(monkeypatch):
    """Replace the refresh jobs with a single stub and return the list of runs it is called with."""
    runs = []
    monkeypatch.setattr("therapyflow.jobs.refresh.REFRESH_JOBS", {"job": runs.append})
    monkeypatch.setattr(
        "therapyflow.jobs.refresh.summarize_results", lambda warehouse: None
    )
    return runs


def test_refresh_reruns_when_rules_or_inputs_change(
    spark, odd_dir, warehouse, tmp_path, started
):
    base_run = Run(Inputs(spark, odd_dir, str(tmp_path)), warehouse)
    merged_run = replace(base_run, rules=Rules(episode_rule="merged"))
    for run in (
        base_run,
        base_run,
        merged_run,
        merged_run,
        base_run,
        replace(base_run, strict=True),
        base_run,
    ):
        refresh(run)
    assert [run.rules.episode_rule[0] for run in started] == ["a", "m", "a", "a", "a"]

    (tmp_path / "dos_ref.csv").write_text(
        "product_name,days_supply,grace_period\nalpha,7,7\n"
    )
    refresh(base_run)
    assert values(started[5].inputs.get("dos_ref")) == [("alpha", 7, 7)]
    for days in (1, 1, 2):
        overridden_inputs = base_run.inputs.using(
            dos_ref=table(spark, "dos_ref", [("alpha", days, days)])
        )
        refresh(Run(overridden_inputs, warehouse))
    assert len(started) == 8


def test_named_run_rejects_changed_batch_or_rules(inputs, warehouse, started):
    named_run = Run(inputs, warehouse, name="spring")
    refresh(named_run)
    with pytest.raises(ValueError, match="other delivery"):
        refresh(replace(named_run, inputs=inputs.using(BATCHES[0])))
    with pytest.raises(ValueError, match="other rules"):
        refresh(replace(named_run, rules=Rules(signed_amounts=True)))
    refresh(replace(named_run, name="summer"))
    assert len(started) == 2


def test_loading_references_does_not_override_rules(spark, inputs, warehouse):
    def get_covered_claims(inputs):
        resolved_inputs = references.with_stored_references(inputs, warehouse)
        return TreatmentPlan(
            resolved_inputs, Rules(grace_period=90, days_supply=5)
        ).covered_claims

    def get_grace_period_overrides(inputs):
        return set(
            values(
                get_covered_claims(inputs).filter("grace_period != 90"),
                "product",
                "grace_period",
            )
        )

    before_df = get_covered_claims(inputs)
    references.load_references(inputs, warehouse)
    assert_df_equal(get_covered_claims(inputs), before_df)

    first_inputs, second_inputs = (
        inputs.using(dos_ref=table(spark, "dos_ref", [("Chemo", None, days)]))
        for days in (7, 8)
    )
    assert get_grace_period_overrides(first_inputs) == {("chemo", 7)}
    references.load_references(first_inputs, warehouse)
    assert get_grace_period_overrides(inputs) == {("chemo", 7)}
    assert get_grace_period_overrides(second_inputs) == {("chemo", 8)}


@pytest.mark.parametrize(
    "job, failures",
    [
        (treatment.build_regimens, "diagnosis"),
        (sales.allocate_sales, "mechanism, route, sales"),
    ],
)
def test_strict_job_fails_before_writing(refreshed, job, failures):
    run, _ = refreshed
    files_before = files(run.warehouse, "")
    with pytest.raises(DuplicateKeyError, match=failures):
        job(run.inputs, run.warehouse, strict=True)
    assert files(run.warehouse, "") == files_before


def test_refresh_of_empty_inputs_writes_empty_tables(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path / "empty", dict.fromkeys(make_edge_case_tables(), [])
    )
    summary = refresh(
        Run(Inputs(spark, input_dir), warehouse, strict=True, namespace="empty")
    )
    assert values(summary, "row_count", "total") == [(0, None)] * 7
    assert publishing.summarize_tumors(spark, "empty").isEmpty()
    run = Run(
        Inputs(spark, input_dir), warehouse, tolerant=True, tumors=["lung cancer"]
    )
    JOBS["patient_claims"](run)
    job_names = (
        "sales_ingest tumor_refresh observation_periods line_outcomes sales_ledger"
    )
    for job in [*job_names.split(), "incidence_calibration", "lookup_suggestions"]:
        assert JOBS[job](run).isEmpty()


def test_interrupted_backfill_resumes_after_last_committed_version(
    inputs, warehouse, odd_expected
):
    with fail_before_metadata_write("version_key=2/_commit.json"), pytest.raises(
        Stopped
    ):
        treatment.backfill_cohort(inputs, warehouse)
    assert warehouse.versioned("cohort").versions() == [1]
    first_version_files = files(warehouse, "cohort/version_key=1")
    expected = odd_expected["cohort_versions"]
    assert_df_equal(
        treatment.backfill_cohort(inputs, warehouse).select(*expected.column_names),
        expected,
    )
    assert files(warehouse, "cohort/version_key=1") == first_version_files


def test_interrupted_claims_merge_resumes(inputs, warehouse, odd_expected, as_if_large):
    with fail_before_metadata_write("version_key=3/_commit.json"), pytest.raises(
        Stopped
    ):
        deliveries.merge_claims(inputs, warehouse)
    for _ in range(2):
        assert_df_equal(
            deliveries.merge_claims(inputs, warehouse), odd_expected["claims_upsert"]
        )
        assert warehouse.versioned("standing_claims").versions() == [1, 2, 3, 4]


def test_claims_merge_completes_partially_delivered_batch(spark, inputs, warehouse):
    def merge(medical_ids, pharmacy_ids):
        feeds = {
            name: table(
                spark,
                name,
                [{"claim_id": claim_id, "pt_batch_id": "1"} for claim_id in claim_ids],
            )
            for name, claim_ids in {
                "medical_claims": medical_ids,
                "pharmacy_claims": pharmacy_ids,
            }.items()
        }
        return values(
            deliveries.merge_claims(inputs.using(**feeds), warehouse), "claim_id"
        )

    assert merge(["m1"], []) == [("m1",)]
    assert merge(["m1", "m2"], ["r1"]) == [("m1",), ("m2",), ("r1",)]


def test_claims_merge_applies_corrections_in_resent_batch(spark, inputs, warehouse):
    def merge(*claims):
        rows = [
            {"claim_id": claim_id, "hvid": hvid, "pt_batch_id": "1"}
            for claim_id, hvid in claims
        ]
        feeds = {"medical_claims": rows, "pharmacy_claims": []}
        resent_inputs = inputs.using(
            **{name: table(spark, name, feeds[name]) for name in feeds}
        )
        merged = values(
            deliveries.merge_claims(resent_inputs, warehouse), "claim_id", "hvid"
        )
        return merged, warehouse.versioned("standing_claims").last_version()

    assert merge(("a", "old"), ("b", "old")) == ([("a", "old"), ("b", "old")], 1)
    assert merge(("b", "old"), ("a", "old")) == ([("a", "old"), ("b", "old")], 1)
    assert merge(("a", "new"), ("b", "new")) == ([("a", "new"), ("b", "new")], 2)
    assert merge(("b", None)) == ([("a", "new"), ("b", None)], 3)


def test_union_of_quarantined_and_accepted_rows_equals_batch(
    inputs, warehouse, odd_expected
):
    quarantined_df = deliveries.quarantine_claims(inputs, warehouse)
    expected = odd_expected["claim_quarantine"]
    assert_df_equal(quarantined_df.select(*expected.column_names), expected)
    combined_df = warehouse.read("accepted_claims").unionByName(
        quarantined_df.drop("reasons")
    )
    assert_df_equal(combined_df, odd_expected["current_claims"])


@pytest.fixture(scope="module")
def earlier(tmp_path_factory):
    """Return the expected results before the latest batch."""
    tables = make_edge_case_tables()
    pharmacy_claims = [
        row for row in tables["pharmacy_claims"] if row["pt_batch_id"] != BATCHES[-1]
    ]
    input_dir = tmp_path_factory.mktemp("earlier")
    return ReferenceSql(
        write_tables(input_dir, tables | {"pharmacy_claims": pharmacy_claims})
    )


def test_restatement_compares_sales_between_batches(
    spark, odd_dir, odd_expected, earlier
):
    odd_expected.database.register("old_sales", earlier["final_sales"])
    expected = odd_expected.query(RESTATED_SALES_SQL, "final_sales")
    assert set(expected["found_in"].to_pylist()) == {"old", "new", "both"}
    assert_df_equal(sales_restatement(spark, odd_dir), expected)


def test_regimen_merge_reports_and_applies_all_changes(
    inputs, warehouse, odd_dir, odd_expected, earlier
):
    old, new = (
        {
            (row["hvid"], row["regimen_start"]): row
            for row in reference["labelled_regimens"].to_pylist()
        }
        for reference in (earlier, odd_expected)
    )
    expected = []
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            action = (
                "insert" if key not in old else "update" if key in new else "delete"
            )
            row_pair = (old.get(key, {}), new.get(key, {}))
            details = [
                row.get(c)
                for row in row_pair
                for c in ("regimen", "regimen_days", "lot")
            ]
            expected.append((*key, action, *details))
    assert {change[2] for change in expected} == {"insert", "update", "delete"}
    assert Counter(regimen_refresh_merge(inputs.spark, odd_dir).collect()) == Counter(
        expected
    )

    deliveries.merge_regimens(inputs.using(BATCHES[-2]), warehouse)
    with fail_before_metadata_write("version_key=2/_commit.json"), pytest.raises(
        Stopped
    ):
        deliveries.merge_regimens(inputs, warehouse)
    assert Counter(deliveries.merge_regimens(inputs, warehouse).collect()) == Counter(
        expected
    )
    assert deliveries.merge_regimens(inputs, warehouse).isEmpty()
    assert Counter(warehouse.read("patient_regimen_changes").collect()) == Counter(
        expected
    )
    assert_df_equal(
        warehouse.versioned("patient_regimens").latest(),
        odd_expected["labelled_regimens"],
    )


def test_cli_passes_rules_to_jobs(spark, odd_dir, warehouse):
    path_args = ["--tables", odd_dir, "--output", str(warehouse.root)]
    approval_args = ["--first-approval", "2011-01-01", "--last-approval", "2011-12-31"]
    main(["run", "sales_ingest", *path_args])
    main(["run", "historical_sales_split", *path_args, *approval_args])
    years = (
        warehouse.read("share_change_log").selectExpr("year(change_date)").distinct()
    )
    assert values(years) == [(2011,)]


def test_cli_writes_query_result(spark, odd_dir, odd_expected, tmp_path):
    main(
        [
            "query",
            "tumor_drug_codes",
            "--tables",
            odd_dir,
            "--output",
            str(tmp_path / "codes"),
        ]
    )
    assert_df_equal(
        spark.read.parquet(str(tmp_path / "codes")), odd_expected["tumor_drug_codes"]
    )


def test_cli_passes_batch_and_rules_to_query(spark, odd_dir, earlier, tmp_path):
    path_args = ["--tables", odd_dir, "--output", str(tmp_path / "claims")]
    main(
        [
            "query",
            "product_claims",
            *path_args,
            "--batch",
            BATCHES[-2],
            "--grace-period",
            "45",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "claims"))
    assert (
        values(result_df, "grace_period")
        == [(45,)] * earlier["product_claims"].num_rows
    )
