"""Test input loading, CSV I/O, warehouse tables and scratch storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.frames import assert_df_equal, make_df, table, values
from tests.support.odd_tables import write_table
from tests.support.stops import Stopped, fail_before_metadata_write
from therapyflow import Inputs
from therapyflow.concurrency import run_concurrently
from therapyflow.jobs import exports
from therapyflow.jobs.retention import find_superseded_folders
from therapyflow.plans import TreatmentPlan
from therapyflow.sources import schemas
from therapyflow.sources.csv_files import read_csv, write_csv
from therapyflow.sources.files import Location
from therapyflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

CODE_DAYS_SCHEMA = schemas.columns("code days", days=schemas.INT)
SALES_HEADER = "USD MNF,Calendar Quarter,Product,Country,Pack ID\n"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases for the CSV writer and reader.
    texts = [None, "", " ", " a ", "007", "a,b", '"', '""', "\\", "\\N", "#é≥"]
    texts += ["\n", "a\r\nb", "\r"]
    rows = [(text, 0.1 + 0.2, text) for text in texts] + [
        (None, None, None),
        ("null", 5e-324, ""),
    ]
    source_df = make_df(spark, "first string, `2020 Q1` double, last string", rows)
    write_csv(source_df.limit(1), tmp_path / "out")
    write_csv(source_df, tmp_path / "out", single_file=True)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert values(read_csv(spark, tmp_path / "out", source_df.schema)) == values(
        source_df
    )


@pytest.fixture(params=["LocalFileSystem", "RawLocalFileSystem"])
def either_file_system(request, spark):
    """Run the test on local Hadoop file systems without and with concat support."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": f"org.apache.hadoop.fs.{request.param}",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in overrides.items():
        hadoop_conf.set(name, value)
    yield
    for name in overrides:
        hadoop_conf.unset(name)


@pytest.mark.parametrize("size", [0, 2, 100])
def test_single_file_csv_is_written_in_parallel(
    spark, tmp_path, either_file_system, size
):
    df = spark.range(size, numPartitions=4)
    spark.sparkContext.setJobGroup(str(tmp_path), "export")
    try:
        write_csv(df, tmp_path / "out", single_file=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (file,) = (tmp_path / "out").glob("[!._]*")
    header, *lines = file.read_text().splitlines()
    assert header == "id" and sorted(map(int, lines)) == list(range(size))
    if size:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        write_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(str(tmp_path))))
        assert tracker.getStageInfo(max(write_job.stageIds)).numTasks == 4


@pytest.mark.parametrize("line_break", ["", "\n", "\r", "\r\n"])
def test_export_is_read_in_parallel_unless_it_has_multiline_values(
    spark, warehouse, configure, line_break
):
    # Synthetic edge cases for the CSV writer and reader.
    texts = [None, "", " a ", "a,b", '"', '""', "\\", "#é≥", "code", f"a{line_break}b"]
    source_df = make_df(
        spark, "code string, days int", [(t, n) for t in texts for n in range(20)]
    )
    configure("spark.sql.files.maxPartitionBytes", "256")
    result_df = exports._write_export(warehouse, "codes", source_df, single_file=True)
    assert values(result_df) == values(source_df)
    assert (result_df.rdd.getNumPartitions() > 1) == (not line_break)


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes('\ufeffCode,Days\r\n007,30\r\n"",\r\n'.encode())
    assert values(read_csv(spark, tmp_path / "in.csv", CODE_DAYS_SCHEMA)) == [
        ("", None),
        ("007", 30),
    ]


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    content = 'Note, DAYS ,,Note,"Price (U.S.)",code\nx,30,,y,z,007\n'
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(content.encode()))
    assert values(read_csv(spark, tmp_path / "in.csv.gz", CODE_DAYS_SCHEMA)) == [
        ("007", 30)
    ]


@pytest.mark.parametrize(
    "contents, message",
    [
        (["code,days\n1,many\n"], "FAILED_READ_FILE"),
        (["code,days\n1,2\n", "days,code\n1,2\n"], "FAILED_READ_FILE"),
        (["code,day\n1,2\n"], "lacks the columns .'days'"),
        (["code,days,Code \n1,2,3\n"], "repeats the columns .'code'"),
    ],
)
def test_read_csv_raises_on_malformed_input(spark, tmp_path, contents, message):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        read_csv(spark, tmp_path, CODE_DAYS_SCHEMA).collect()


def test_code_list_csv_may_omit_only_optional_columns(spark, odd_dir, tmp_path):
    (tmp_path / "icd_ref.csv").write_text('Tumor Group,Code\n"Lung\nCancer",C34.1\n')
    (tmp_path / "ndc_ref.csv").write_text("code,product,chemo_non_chemo\n1,A,Chemo\n")
    inputs = Inputs(spark, odd_dir, str(tmp_path))
    actual = values(inputs["icd_ref"], "code_system", "code", "tumor_group", "product")
    assert actual == [("ICD10", "C34.1", "Lung\nCancer", None)]
    with pytest.raises(ValueError, match="aromatase_inhibitor"):
        inputs["ndc_ref"]


def test_single_sales_file_is_read_in_parallel(spark, odd_dir, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rows = [
        f'"$1,{pack_id:03}",Q3 2017,"A ""{pack_id % 7}""",US,{pack_id}\n'
        for pack_id in range(1000)
    ]
    (tmp_path / "sales_long.csv").write_text(SALES_HEADER + "".join(rows))
    split_df = Inputs(spark, odd_dir, str(tmp_path))["sales_long"]
    multiline_df = Inputs(spark, odd_dir, str(tmp_path), multiline_sales=True)[
        "sales_long"
    ]
    assert (
        split_df.rdd.getNumPartitions() > 5 and multiline_df.rdd.getNumPartitions() == 1
    )
    assert values(split_df)[8] == (8, "US", 'A "1"', "Q3 2017", "$1,008")
    assert_df_equal(split_df, multiline_df)


@pytest.mark.parametrize("row", ['"1\n000",Q3 2017,A,US,1', '1,Q3 2017,"A\n\nB",US,1'])
def test_line_break_in_sales_value_raises_unless_multiline_is_enabled(
    spark, odd_dir, tmp_path, row
):
    (tmp_path / "sales_long.csv").write_text(f"{SALES_HEADER}{row}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Inputs(spark, odd_dir, str(tmp_path))["sales_long"].filter(
            "country = 'US'"
        ).count()
    assert (
        Inputs(spark, odd_dir, str(tmp_path), multiline_sales=True)[
            "sales_long"
        ].count()
        == 1
    )


def test_feed_read_is_pruned_to_current_batch_partition(spark, tmp_path):
    for feed, batch in [("pharmacy", "001"), ("pharmacy", "002"), ("medical", "002")]:
        path = (
            tmp_path
            / f"{feed}_claims.parquet"
            / f"pt_batch_id={batch}"
            / "part.parquet"
        )
        write_table(path, [{"claim_id": feed}], schemas.columns("claim_id"))
    for feed, batch in [("medical", "003"), ("pharmacy", "000")]:
        corrupt_dir = tmp_path / f"{feed}_claims.parquet" / f"pt_batch_id={batch}"
        corrupt_dir.mkdir()
        (corrupt_dir / "part.parquet").write_text("made up: an unreadable file")
    empty_batch_path = (
        tmp_path / "pharmacy_claims.parquet" / "pt_batch_id=003" / "part.parquet"
    )
    write_table(empty_batch_path, [], schemas.columns("claim_id"))
    assert Inputs(spark, str(tmp_path)).previous_batch == "001"
    claims_df = TreatmentPlan(Inputs(spark, str(tmp_path))).claims
    assert values(claims_df, "claim_id", "source", "pt_batch_id") == [
        ("medical", "MX", "002"),
        ("pharmacy", "RX", "002"),
    ]


def test_input_precedence_is_dataframe_then_csv_then_parquet(spark, odd_dir, tmp_path):
    (tmp_path / "routes.csv").write_text(
        "analog_brand_name,route_of_administration\nfile,IV\n"
    )
    inputs = Inputs(spark, odd_dir, str(tmp_path))
    override_df = table(spark, "routes", [("frame", "Oral")])
    assert values(inputs["routes"]) == [("file", "IV")]
    assert inputs.using(routes=override_df)["routes"] is override_df
    assert inputs["tumor_scope"].count() == 4
    assert inputs.get("dos_ref") is None


def test_tables_are_written_by_column_name(spark, warehouse):
    df = make_df(
        spark,
        "sales int, calendar_quarter string, product string",
        [(1, "2020 Q1", "A")],
    )
    assert values(warehouse.replace("national_sales", df)) == [("A", "2020 Q1", 1.0)]
    with pytest.raises(AnalysisException):
        warehouse.replace("national_sales", df.drop("product"))
    warehouse.create("national_sales")
    assert warehouse.read("national_sales").count() == 1


def test_failed_write_preserves_existing_rows(spark, warehouse):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, 'new', raise_error('stopped')) AS product_name",
        "1 AS days_supply",
        "2 AS grace_period",
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("dos_ref", failing_df)
    with pytest.raises(FileNotFoundError, match="no finished table"):
        warehouse.read("dos_ref")

    existing_df = warehouse.replace("dos_ref", table(spark, "dos_ref", [("old", 1, 2)]))
    write_csv(existing_df, warehouse.export_path("supply"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("dos_ref", failing_df)
    with pytest.raises(Exception, match="stopped"):
        write_csv(failing_df, warehouse.export_path("supply"))
    exported_df = read_csv(spark, warehouse.export_path("supply"), existing_df.schema)
    assert values(warehouse.read("dos_ref")) == values(exported_df) == [("old", 1, 2)]


def test_reading_table_without_commit_metadata_raises(spark, warehouse):
    with fail_before_metadata_write(
        "dos_ref/version_key=1/_commit.json"
    ), pytest.raises(Stopped):
        warehouse.replace("dos_ref", table(spark, "dos_ref", [("new", 1, 2)]))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        warehouse.read("dos_ref")


def test_superseded_folders_include_only_obsolete_versions(spark, warehouse):
    for value in ("old", "new"):
        warehouse.replace("dos_ref", table(spark, "dos_ref", [(value,)]))
        for name in ("cohort", "standing_claims"):
            warehouse.versioned(name).append(table(spark, name, [{"hvid": value}]), {})
    replaced_dir, outdated_dir = (
        Path(str(folder)) for folder in find_superseded_folders(warehouse)
    )
    assert values(spark.read.parquet(str(replaced_dir)), "product_name") == [("old",)]
    assert outdated_dir.parts[-2:] == ("standing_claims", "version_key=1")


@pytest.mark.parametrize(
    "database, name", [(None, "cohort"), ("default", "default.cohort")]
)
def test_registered_cohort_exposes_only_committed_versions(
    spark, warehouse, database, name
):
    def register_and_query():
        warehouse.register("cohort", database)
        return values(spark.sql(f"SELECT version_key, hvid FROM {name}"))

    cohort_table = warehouse.versioned("cohort")
    assert register_and_query() == []
    cohort_table.append(table(spark, "cohort", [("first",)]), {})
    with fail_before_metadata_write("version_key=2/_commit.json"), pytest.raises(
        Stopped
    ):
        cohort_table.append(table(spark, "cohort", [("stopped",)]), {})
    assert register_and_query() == [(1, "first")]
    cohort_table.append(table(spark, "cohort", [("second",)]), {})
    assert register_and_query() == [(1, "first"), (2, "second")]


@pytest.mark.parametrize(
    "database, name", [(None, "dos_ref"), ("default", "default.dos_ref")]
)
def test_registered_table_reflects_latest_overwrite(spark, warehouse, database, name):
    for product in ("old", "new"):
        stored_df = warehouse.replace(
            "dos_ref", table(spark, "dos_ref", [(product, 1, 2)])
        )
        warehouse.register("dos_ref", database)
        assert_df_equal(spark.sql(f"SELECT * FROM {name}"), stored_df)


def test_uncommitted_version_is_ignored_and_overwritten(spark, warehouse):
    cohort_table = warehouse.versioned("cohort")
    assert cohort_table.latest().isEmpty()
    assert (
        cohort_table.append(table(spark, "cohort", [("first",)]), {"batch": "a"}) == 1
    )
    uncommitted_path = (
        Path(str(cohort_table.location)) / "version_key=2" / "part.parquet"
    )
    write_table(uncommitted_path, [{"hvid": "half written"}], cohort_table.schema)
    assert values(cohort_table.read(), "version_key", "hvid") == [(1, "first")]
    assert (
        cohort_table.append(table(spark, "cohort", []), {"batch": "b"}, skip_empty=True)
        is None
    )
    assert cohort_table.latest_note() == {"batch": "a"}
    assert (
        cohort_table.append(table(spark, "cohort", [("second",)]), {"batch": "c"}) == 2
    )
    assert values(cohort_table.read(), "version_key", "hvid") == [
        (1, "first"),
        (2, "second"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_all_but_retained_results(spark):
    with scratch_scope() as retain:
        (temp_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "passing")]
        )
        temp_files = [Location(spark, path) for path in temp_df.inputFiles()]
        retained_df = retain(temp_df, "kept")
    assert temp_files and not any(file.exists() for file in temp_files)
    assert retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "anything"
        )
