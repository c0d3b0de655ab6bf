"""Test that streams converge to the batch result regardless of arrival order or failures."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.frames import assert_df_equal, table, values
from tests.support.odd_tables import make_edge_case_tables, write_table
from tests.support.stops import fail_before_metadata_write
from therapyflow import Inputs
from therapyflow.cli import STREAMS, main
from therapyflow.sources import schemas
from therapyflow.sources.versions import VersionedTable
from therapyflow.streaming import jobs
from therapyflow.streaming.landing import Landing
from therapyflow.streaming.upserts import UpsertTable


def write_landing_file(folder, table_name, part, rows):
    write_table(
        folder / table_name / f"part-{part}.parquet", rows, schemas.INPUTS[table_name]
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_restarted_stream_processes_rows_exactly_once(
    spark, odd_dir, odd_expected, warehouse, tmp_path, stream
):
    tables = make_edge_case_tables()
    inputs = Inputs(spark, odd_dir)
    for rows in tables.values():
        random.Random(4).shuffle(rows)

    def ingest_parts(*parts):
        for name in ("medical_claims", "pharmacy_claims", "sales_long"):
            for part in parts:
                write_landing_file(tmp_path, name, part, tables[name][part::3])
        STREAMS[stream](
            Landing(spark, str(tmp_path), 1), inputs, warehouse
        ).awaitTermination()

    with fail_before_metadata_write("version_key=2/_commit.json"), pytest.raises(
        StreamingQueryException
    ):
        ingest_parts(0, 1)
    ingest_parts(2)
    assert_df_equal(
        jobs.get_live_table(warehouse, f"live_{stream}").read(),
        odd_expected[f"live_{stream}"],
    )


def test_late_fill_merges_episodes_and_replay_is_idempotent(
    spark, odd_dir, warehouse, tmp_path
):
    ndc_ref = table(spark, "ndc_ref", [("NDC", "1", "A")])
    inputs = Inputs(spark, odd_dir, frames={"ndc_ref": ndc_ref}, batch="b")

    def ingest_fills(*service_dates):
        defaults = {
            "hvid": "p",
            "ndc_code": "1",
            "days_supply": "30",
            "pt_batch_id": "b",
        }
        fills = table(
            spark,
            "pharmacy_claims",
            [defaults | {"date_service": day} for day in service_dates],
        )
        fills.write.parquet(str(tmp_path / "pharmacy_claims"), mode="append")
        jobs.follow_episodes(
            Landing(spark, str(tmp_path)), inputs, warehouse
        ).awaitTermination()
        episodes = jobs.get_live_table(warehouse, "live_episodes").read()
        return values(episodes, "episode_start", "episode_end", "claim_rows")

    assert len(ingest_fills("2020-01-01", "2020-04-01")) == 2
    # Simulate a failure between writing the micro-batch and committing it to the checkpoint.
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "warehouse/live_episodes/_checkpoint/commits" / commit_file).unlink(
            missing_ok=True
        )
    assert ingest_fills("2020-02-15") == [("2020-01-01", "2020-05-31", 3)]


def test_stream_rejects_restart_with_different_delivery(
    spark, odd_dir, warehouse, tmp_path
):
    write_landing_file(tmp_path, "pharmacy_claims", 0, [])
    landing = Landing(spark, str(tmp_path))
    inputs = Inputs(spark, odd_dir)
    jobs.follow_episodes(landing, inputs.using("first"), warehouse).awaitTermination()
    with pytest.raises(ValueError, match="follows delivery first"):
        jobs.follow_episodes(landing, inputs.using("second"), warehouse)


def test_micro_batch_reads_and_compacts_only_affected_buckets(spark, warehouse):
    def make_episodes(patient_ids, claim_rows):
        rows = [
            {"hvid": f"p{i}", "product": "a", "claim_rows": claim_rows}
            for i in patient_ids
        ]
        return table(spark, "live_episodes", rows)

    jobs.get_live_table(warehouse, "live_episodes", buckets=8).upsert(
        0, lambda: make_episodes(range(99), 1)
    )
    episodes = jobs.get_live_table(warehouse, "live_episodes")
    episodes.compact_after = 2
    assert len(episodes.read().inputFiles()) == 8
    assert len(episodes.read(only_keys=make_episodes([7], 0)).inputFiles()) == 1
    for batch_id in (1, 2):
        episodes.upsert(batch_id, lambda: make_episodes([7], 5))
    assert len(episodes.table.parts(4)) == 1 and len(episodes.read().inputFiles()) == 8
    assert values(episodes.read().groupBy("claim_rows").count()) == [(1, 98), (5, 1)]


def test_seen_claims_are_stored_by_month_without_streaming_state(
    spark, odd_dir, warehouse, tmp_path
):
    inputs = Inputs(spark, odd_dir).using(
        ndc_ref=table(spark, "ndc_ref", [("NDC", "1", "A")])
    )
    write_landing_file(tmp_path, "medical_claims", 0, [])

    def ingest_claims(part, *claims):
        defaults = {"ndc_code": "1", "pt_batch_id": "b"}
        rows = [
            defaults | {"claim_id": claim_id, "date_service": date(2020, m, 9)}
            for claim_id, m in claims
        ]
        write_landing_file(tmp_path, "pharmacy_claims", part, rows)
        query = jobs.follow_monthly_claims(
            Landing(spark, str(tmp_path)), inputs, warehouse
        )
        query.awaitTermination()
        return query

    assert (
        ingest_claims(
            0, ("x", 1), ("x", 1), ("y", 2), ("z", 3)
        ).lastProgress.stateOperators
        == []
    )
    commit_failure = fail_before_metadata_write(
        "live_monthly_claims/version_key=2/_commit.json"
    )
    with commit_failure, pytest.raises(StreamingQueryException):
        ingest_claims(1, ("x", 1), ("late", 1))
    ingest_claims(2, ("late", 1))
    counts = jobs.get_live_table(warehouse, "live_monthly_claims").read()[
        "month_start", "claims"
    ]
    assert values(counts) == [("2020-01-01", 2), ("2020-02-01", 1), ("2020-03-01", 1)]
    march_keys = table(
        spark, "live_seen_claims", [("b", "RX", "a", "2020-03-01", "other")]
    )
    assert (
        len(
            jobs.get_live_table(warehouse, "live_seen_claims")
            .read(march_keys)
            .inputFiles()
        )
        == 1
    )


def test_upserts_are_compacted_into_full_snapshot(spark, warehouse, tmp_path):
    for part, product in enumerate(["a", None, "a", None]):
        write_landing_file(
            tmp_path,
            "sales_long",
            part,
            [{"product": product, "calendar_quarter": "q"}],
        )
    keys = ["product", "calendar_quarter"]
    landing = Landing(spark, str(tmp_path), 1, state_partitions=2)
    counts = landing.stream("sales_long").groupBy(*keys).count()
    schema = schemas.columns([*keys, "count"], count=schemas.LONG)
    upserts = UpsertTable(
        VersionedTable(warehouse.root / "counts", schema), keys, compact_after=2
    )
    landing.start(upserts.writer(counts)).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert upserts.superseded_versions() == [1, 2, 3]
    assert values(upserts.read()) == [(None, "q", 2), ("a", "q", 2)]
    upserts.compact()
    assert values(upserts.table.latest()) == values(upserts.read())


def test_cli_streams_from_landing_directory(
    spark, odd_dir, odd_expected, warehouse, tmp_path
):
    write_landing_file(tmp_path, "sales_long", 0, make_edge_case_tables()["sales_long"])
    path_args = [
        "--tables",
        odd_dir,
        "--output",
        str(warehouse.root),
        "--landing",
        str(tmp_path),
    ]
    main(["follow", "national_sales", *path_args])
    actual = jobs.get_live_table(warehouse, "live_national_sales").read()
    assert_df_equal(actual, odd_expected["live_national_sales"])
