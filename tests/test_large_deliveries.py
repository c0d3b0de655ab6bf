"""Test that large batches produce exact results without shuffling most of their rows."""

import pytest

from tests.support.frames import assert_df_equal, make_df, values
from tests.support.plans import shuffled
from therapyflow.operators import deliveries, skew
from therapyflow.operators.claims import filter_batch, drop_withdrawn
from therapyflow.sources.scratch import materialize

ROWS, CODE_BYTES = 4000, 512
CLAIMS_SCHEMA = """claim_id string, hvid string, ndc_code string, logical_delete_reason string,
            pt_batch_id string"""


@pytest.fixture(scope="module")
def feeds(spark):
    """Return synthetic claims: a large batch with incompressible codes, and a small batch."""
    hash_exprs = ", ".join(
        f"sha2(concat(id, '-{part}'), 512)" for part in range(CODE_BYTES // 128)
    )
    bulk_df = spark.range(ROWS).selectExpr(
        "string(id)", "string(id % 50)", f"concat({hash_exprs})", "string(NULL)", "'1'"
    )
    edge_case_rows = [
        *[("copied", "p", "x", None, "1")] * 3,
        # These rows differ, but their hashes collide because the hash function skips nulls.
        ("alike", "p", None, None, "1"),
        ("alike", None, "p", None, "1"),
        ("7", "p", "corrected", None, "2"),
        ("8", "p", "x", "", "2"),
    ]
    claims_df = make_df(spark, CLAIMS_SCHEMA, edge_case_rows).union(bulk_df)
    return materialize(
        claims_df.selectExpr("*", "'RX' AS source", "date(NULL) AS date_service"),
        "feed",
    )


@pytest.mark.parametrize("batch, earlier", [("1", "0"), ("2", "1")])
def test_upsert_does_not_shuffle_unique_or_unchanged_rows(
    spark, feeds, as_if_large, batch, earlier
):
    existing_df = filter_batch(feeds, earlier)
    batch_df = filter_batch(feeds, batch)
    with shuffled(spark) as shuffle_metrics:
        merged = (
            deliveries.upsert_delivery(existing_df, batch_df)
            .select(feeds.columns)
            .toArrow()
        )
    unchanged_df = existing_df.join(batch_df, deliveries.CLAIM_KEY, "left_anti")
    assert_df_equal(
        merged, drop_withdrawn(batch_df).distinct().unionByName(unchanged_df)
    )
    assert shuffle_metrics["bytes"] < ROWS * CODE_BYTES / 4


@pytest.mark.parametrize("keys, kind", [(20, "bigint"), (20, "int"), (900, "bigint")])
def test_anti_join_matches_builtin_left_anti_join(spark, as_if_large, keys, kind):
    skewed_df = spark.range(1000).selectExpr(
        "if(id % 3 = 0, 5, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(keys).selectExpr(f"{kind}(nullif(id, 2)) AS key")
    assert_df_equal(
        skew.anti_join(skewed_df, lookup_df, ["key"]),
        skewed_df.join(lookup_df, "key", "left_anti"),
    )


def test_profile_counts_duplicates_without_shuffling_full_rows(
    spark, feeds, as_if_large
):
    with shuffled(spark) as shuffle_metrics:
        profile = values(deliveries.profile_batches(feeds, "2"))
    assert profile == [
        ("RX", "1", ROWS + 5, ROWS + 2, 51, 0, 1, ROWS + 5, 2, None, None, False),
        ("RX", "2", 2, 2, 1, 1, 0, 2, 0, None, None, True),
    ]
    assert shuffle_metrics["bytes"] < ROWS * CODE_BYTES / 4
