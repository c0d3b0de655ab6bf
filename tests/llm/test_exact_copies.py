"""Tests for the cuckoo filter and the exact-duplicate index built on it."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    make_doc_rows,
    sort_rows,
    random_text,
)
from tests.support.frames import make_df, values
from tests.support.plans import shuffled
from therapyflow.llm.cuckoo import CuckooFilter
from therapyflow.llm.exact_copies import (
    FILTERS_SCHEMA,
    CopyIndex,
    _filter_content_by_digests,
    drop_exact_duplicates,
)
from therapyflow.sources.scratch import materialize


def test_cuckoo_filter_resizes_on_overflow_and_supports_deletion():
    rng = random.Random(0)
    digests = [rng.getrandbits(64) - 2**63 for _ in range(35_000)]
    inserted = digests[:15_000]
    absent = digests[15_000:]
    cuckoo = CuckooFilter()
    for count, digest in enumerate(inserted, 1):
        if not cuckoo.insert(digest):
            cuckoo = cuckoo.grown(inserted[:count])
    assert len(bytes(cuckoo)) == 2 * 16_384

    cuckoo = CuckooFilter(bytes(cuckoo))
    for digest in inserted[:5000]:
        cuckoo.delete(digest)
    assert all(digest in cuckoo for digest in inserted[5000:])
    assert sum(digest in cuckoo for digest in inserted[:5000] + absent) < 15


def test_keeps_one_row_per_duplicate_group(spark):
    rows = EDGE_CASE_ROWS + make_doc_rows(
        [f"Text {i % 7 * (i % 3)}" for i in range(300)]
    )
    expected = []
    for content in {lower(text) for _, text, _ in rows}:
        ids = [
            doc_id
            for (doc_id,) in sort_rows(
                row[:1] for row in rows if lower(row[1]) == content
            )
        ]
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, doc_id in enumerate(ids, 1):
            expected.append((doc_id, ids[-1], len(ids), rank == len(ids), digest))
    actual_df = (
        CopyIndex.of(documents(spark, rows).repartition(3)).copies().drop("text_hash")
    )
    assert values(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("hot_id", [7, None])
def test_identical_rows_are_spread_across_partitions(
    spark, as_if_large, configure, hot_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(hot_id, "again")] * 600 + make_doc_rows([f"text {i}" for i in range(1200)])
    copies_df = CopyIndex.of(documents(spark, rows).repartition(4)).copies()
    is_duplicate = F.col("group_size") == 600
    partition_counts_df = copies_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(is_duplicate), F.count_if(is_duplicate & F.col("kept"))
    )
    _, duplicate_counts, kept_counts = zip(*partition_counts_df.collect())
    assert (
        sum(duplicate_counts) == 600
        and max(duplicate_counts) < 300
        and sum(kept_counts) == 1
    )


def test_reloaded_index_supports_inserts_and_deletes(spark, tmp_path, explain):
    initial_rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        *make_doc_rows([f"text {i}" for i in range(200)]),
    ]
    CopyIndex.of(documents(spark, initial_rows), buckets=3).save(
        str(tmp_path / "index")
    )
    index = CopyIndex.load(spark, str(tmp_path / "index"))
    index = index.insert(documents(spark, [(4, "c"), (0, "a")]))
    index = index.delete(
        make_df(spark, "doc_id long", [(2,), (3,), (3,), (77,), (None,)])
    )

    query_docs = documents(
        spark, [(10, "A"), (11, "b"), (12, "C"), (13, None), (None, "TEXT 199")]
    )
    expected = [(None, 299, 1), (10, 1, 2), (11, None, 0), (12, 4, 1), (13, None, 0)]
    assert values(index.lookup(query_docs)) == expected
    assert (
        index.filters.agg(F.sum(F.size(F.array_distinct("digests")))).first()[0] == 202
    )
    assert "In(bucket" in explain(
        _filter_content_by_digests(index.content, index.content), "formatted"
    )


def compute_text_digest(text: str) -> int:
    return int.from_bytes(
        hashlib.sha256(text.encode()).digest()[:8], "little", signed=True
    )


def suspects(index: CopyIndex) -> set[int]:
    return {digest for row in index.filters.collect() for digest in row.suspects}


def collect_dropped_duplicates(index: CopyIndex) -> list[tuple]:
    return values(index.copies().filter("NOT kept"), "doc_id", "keep_id")


def test_only_filter_hits_are_compared_after_resize_and_delete(spark):
    index = CopyIndex.of(documents(spark, [(1, "a"), (2, "b"), (3, "b")]), buckets=1)
    initial_size = len(index.filters.first().slots)
    index = index.insert(
        documents(spark, make_doc_rows([f"text {i}" for i in range(100)]))
    )
    assert len(index.filters.first().slots) > 10 * initial_size
    index = index.delete(make_df(spark, "doc_id long", [(2,), (3,)]))
    new_docs = documents(spark, [(4, "A"), (5, "b")])
    updated_index = index.insert(new_docs)
    assert suspects(updated_index) == {
        compute_text_digest("a")
    } and collect_dropped_duplicates(updated_index) == [(1, 4)]

    zeroed_filters = index.filters.withColumn(
        "slots", F.lit(bytes(len(index.filters.first().slots)))
    )
    assert (
        collect_dropped_duplicates(
            replace(index, filters=zeroed_filters).insert(new_docs)
        )
        == []
    )


def test_false_positive_is_not_dropped_and_stays_indexed_after_colliding_doc_is_deleted(
    spark,
):
    # Find two texts with the same fingerprint and candidate buckets in a minimum-size filter.
    seen, locate = {}, CuckooFilter()._locate
    texts = (f"text {i}" for i in range(10**6))
    second_text = next(
        t for t in texts if seen.setdefault(str(locate(compute_text_digest(t))), t) != t
    )
    first_text = seen[str(locate(compute_text_digest(second_text)))]

    index = CopyIndex.of(documents(spark, [(1, first_text)]), 1).insert(
        documents(spark, [(2, second_text)])
    )
    assert (
        suspects(index) == {compute_text_digest(second_text)}
        and collect_dropped_duplicates(index) == []
    )
    index = index.delete(make_df(spark, "doc_id long", [(1,)]))
    query_docs = documents(spark, [(3, first_text), (4, second_text)])
    assert values(index.lookup(query_docs)) == [(3, None, 0), (4, 2, 1)]


def test_unique_texts_are_not_shuffled(spark, as_if_large):
    texts = [random_text(seed % 980, 600) for seed in range(1000)]
    docs = materialize(documents(spark, make_doc_rows(texts, first=0)), "documents")
    with shuffled(spark) as shuffle_metrics:
        deduped_rows = values(drop_exact_duplicates(docs), "doc_id", "text")
    assert deduped_rows == list(enumerate(texts))[20:]
    assert shuffle_metrics["bytes"] < sum(map(len, texts)) / 3


def test_digest_collisions_are_resolved_by_comparing_content(spark):
    index = CopyIndex.of(documents(spark, [(1, "a"), (2, "b"), (3, "a")]), buckets=1)
    colliding_index = replace(
        index,
        content=index.content.withColumn("digest", F.lit(7).cast("long")),
        filters=make_df(spark, FILTERS_SCHEMA, [(0, b"", [7, 7], [7])]),
    )
    actual = values(colliding_index.copies(), "doc_id", "keep_id", "kept")
    assert actual == [(1, 3, False), (2, 2, True), (3, 3, True)]


def test_loading_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(Exception, match="_index.json"):
        CopyIndex.load(spark, str(tmp_path))
