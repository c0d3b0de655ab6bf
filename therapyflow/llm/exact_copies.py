"""Exact deduplication using an index of cuckoo filters.

A document's content is its ASCII-lowercased text, and its digest is 64 bits of that content's
SHA-256. Digests are partitioned into buckets, each with a cuckoo filter and the content of its live
documents. Every document probes the filter on insert. A miss means it is new, so no content
comparison is needed. A hit marks the digest as a duplicate candidate (`suspects`): its documents
are duplicates if their content is equal. Each filter's digests are also stored, but are only used
to resize it or delete from it.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.cuckoo import CuckooFilter
from therapyflow.llm.documents import select_with_text_hash
from therapyflow.llm.survivors import deduplicate_by_verdicts
from therapyflow.operators.bloom import build_bloom_predicate
from therapyflow.operators.skew import salted_join, num_tasks_by_bytes
from therapyflow.sources.files import Location
from therapyflow.sources.schemas import empty_dataframe

# Target bucket size for a new index. A task can handle twenty times as many documents.
DOCUMENTS_PER_BUCKET = 250_000
# Maximum number of bucket ids pushed down to a scan of stored content to skip all other buckets.
MAX_PUSHDOWN_BUCKETS = 1000
INDEX_METADATA_FILE = "_index.json"
FILTERS_SCHEMA = "bucket long, slots binary, digests array<long>, suspects array<long>"
PROBES_SCHEMA = "bucket long, digest long"
CONTENT_SCHEMA = "bucket long, digest long, doc_id long, text_hash long, text_sha256 string, content string"


def _hash_texts(texts: pa.Array) -> tuple[pa.Array, list[bytes], np.ndarray]:
    content = pc.ascii_lower(texts)
    hashes = [hashlib.sha256(text.as_buffer()).digest() for text in content]
    return (
        content,
        hashes,
        np.frombuffer(b"".join(value[:8] for value in hashes), "<i8"),
    )


def _build_content_rows(batch: pa.RecordBatch, buckets: int) -> tasks.ColumnBatch:
    content, hashes, digests = _hash_texts(batch["text"])
    return {
        "bucket": digests % buckets,
        "digest": digests,
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "text_sha256": [value.hex() for value in hashes],
        "content": content,
    }


def _build_probes(batch: pa.RecordBatch, buckets: int) -> tasks.ColumnBatch:
    """Emit each digest at most twice per batch, so heavily duplicated texts cannot skew a bucket."""
    unique_digests, counts = np.unique(
        _hash_texts(batch["text"])[2], return_counts=True
    )
    digests = np.repeat(unique_digests, np.minimum(counts, 2))
    return {"bucket": digests % buckets, "digest": digests}


class _FilterBucket:
    """A cuckoo filter, its inserted `digests`, and the duplicate candidates in `suspects`."""

    def __init__(self, stored: pa.Table) -> None:
        self.filter = CuckooFilter(*stored["slots"].to_pylist())
        digests, candidates = tasks.flatten_list_columns(stored, "digests", "suspects")
        self.digests = digests.tolist()
        self.suspects = set(candidates.tolist())

    def insert(self, digest: int) -> None:
        """Insert a digest, marking it as a duplicate candidate on a filter hit.

        A first hit may be a false positive, so it still gets its own fingerprint, which remains if
        the colliding digest is deleted.
        """
        if digest in self.filter:
            if digest in self.suspects:
                return
            self.suspects.add(digest)
        self.digests.append(digest)
        if not self.filter.insert(digest):
            self.filter = self.filter.grown(self.digests)

    def delete(self, dead: set[int]) -> None:
        for digest in filter(dead.__contains__, self.digests):
            self.filter.delete(digest)
        self.digests = [digest for digest in self.digests if digest not in dead]
        self.suspects -= dead

    def row(self, bucket_ids: pa.ChunkedArray) -> tasks.ColumnBatch:
        list_columns = {"digests": [self.digests], "suspects": [sorted(self.suspects)]}
        return {"bucket": bucket_ids[:1], "slots": [bytes(self.filter)]} | list_columns


def _apply_insertions(stored: pa.Table, probes: pa.Table) -> tasks.ColumnBatch:
    bucket = _FilterBucket(stored)
    for digest in sorted(probes["digest"].to_pylist()):
        bucket.insert(digest)
    return bucket.row((stored or probes)["bucket"])


def _apply_deletions(stored: pa.Table, dead: pa.Table) -> tasks.ColumnBatch:
    bucket = _FilterBucket(stored)
    bucket.delete(set(dead["digest"].to_pylist()))
    return bucket.row(stored["bucket"])


def _probe_filter(stored: pa.Table, probes: pa.Table) -> tasks.ColumnBatch:
    cuckoo_filter = CuckooFilter(*stored["slots"].to_pylist())
    hits = [
        digest
        for digest in probes["digest"].unique().to_pylist()
        if digest in cuckoo_filter
    ]
    return {"bucket": probes["bucket"][: len(hits)], "digest": hits}


def _filter_content_by_digests(
    content_df: DataFrame, digests_df: DataFrame
) -> DataFrame:
    """Filter `content_df` to the materialized `digests_df`, pruning other buckets where possible."""
    buckets = digests_df.select("bucket").distinct().take(MAX_PUSHDOWN_BUCKETS + 1)
    if len(buckets) <= MAX_PUSHDOWN_BUCKETS:
        content_df = content_df.filter(
            F.col("bucket").isin([bucket for (bucket,) in buckets])
        )
    return salted_join(content_df, digests_df.select("digest"), ["digest"], "left_semi")


def _group_duplicates(content_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return content_df.groupBy("digest", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), *extra_aggs
    )


@dataclass(frozen=True)
class CopyIndex:
    """Immutable deduplication index of a corpus's live documents. Each change returns a new index.

    Null and empty texts are equal. Every inserted row counts as a document, even a duplicate row.
    Exactly one row is kept per group of equal texts: the one with the largest id, with nulls lowest.
    """

    buckets: int
    filters: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame, buckets: int | None = None) -> "CopyIndex":
        """Build an index of `docs_df`. Pass more `buckets` if it will grow many times larger."""
        buckets = buckets or max(
            num_tasks_by_bytes(docs_df), docs_df.count() // DOCUMENTS_PER_BUCKET
        )
        spark = docs_df.sparkSession
        return cls(
            buckets,
            empty_dataframe(spark, FILTERS_SCHEMA),
            empty_dataframe(spark, CONTENT_SCHEMA),
        ).insert(docs_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CopyIndex":
        folder = Location(spark, path)
        return cls(
            (folder / INDEX_METADATA_FILE).read_note()["buckets"],
            spark.read.schema(FILTERS_SCHEMA).parquet(str(folder / "filters")),
            spark.read.schema(CONTENT_SCHEMA).parquet(str(folder / "content")),
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder. An unsaved index reads its content from the inputs."""
        folder = Location(self.content.sparkSession, path)
        sort_keys = ["bucket", "digest", "doc_id"]
        partitioned_df = self.content.repartitionByRange(
            tasks.partition_count(self.content), *sort_keys
        )
        partitioned_df.sortWithinPartitions(*sort_keys).write.parquet(
            str(folder / "content")
        )
        self.filters.write.parquet(str(folder / "filters"))
        (folder / INDEX_METADATA_FILE).write_note({"buckets": self.buckets})

    def insert(self, docs_df: DataFrame) -> "CopyIndex":
        """Add documents. A filter that overflows is rebuilt larger from its stored digests."""
        filters_df = self._changed_filters(self._probes_of(docs_df), _apply_insertions)
        return CopyIndex(
            self.buckets,
            filters_df,
            self.content.unionByName(self._content_of(docs_df)),
        )

    def delete(self, ids_df: DataFrame) -> "CopyIndex":
        """Remove the documents whose `doc_id` is in `ids_df`; unknown and null ids are ignored."""
        ids_df = ids_df.select(F.col("doc_id").cast("long")).distinct()
        deleted_df = salted_join(self.content, ids_df, ["doc_id"], "left_semi")
        remaining_df = salted_join(self.content, ids_df, ["doc_id"], "left_anti")
        affected_digests_df = tasks.store(
            deleted_df.select("bucket", "digest").distinct(), "deleted"
        )
        live_digests_df = (
            _filter_content_by_digests(remaining_df, affected_digests_df)
            .select("digest")
            .distinct()
        )
        orphaned_digests_df = affected_digests_df.join(
            live_digests_df, "digest", "left_anti"
        )
        return CopyIndex(
            self.buckets,
            self._changed_filters(orphaned_digests_df, _apply_deletions),
            remaining_df,
        )

    def lookup(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id` with the `keep_id` and `group_size` of its indexed duplicates.

        Rows with no match get a null `keep_id` and a `group_size` of 0.
        """
        cogroup_dfs = (self.filters.select("bucket", "slots"), self._probes_of(docs_df))
        num_partitions = tasks.partition_count(docs_df)
        hits_df = tasks.map_cogroups(
            cogroup_dfs, "bucket", num_partitions, _probe_filter, PROBES_SCHEMA
        )
        groups_df = _group_duplicates(
            _filter_content_by_digests(self.content, tasks.store(hits_df, "hits"))
        )
        joined_df = salted_join(
            self._content_of(docs_df), groups_df, ["digest", "content"], "left"
        )
        return joined_df.select("doc_id", "keep_id", "group_size").fillna(
            {"group_size": 0}
        )

    def copies(self) -> DataFrame:
        """Return the deduplication result for each live row.

        Columns: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `text_hash`.
        """
        hits_df = self.filters.select(
            F.explode("suspects").alias("digest"), F.lit(True).alias("hit")
        )
        hits_df = tasks.store(hits_df, "suspects")
        # Null out content that the Bloom filter rules out, to keep it out of any join shuffle.
        candidate_content = F.when(
            build_bloom_predicate(hits_df, ["digest"]), F.col("content")
        )
        flagged_df = salted_join(
            self.content.withColumn("content", candidate_content),
            hits_df,
            ["digest"],
            "left",
        )
        is_hit = F.col("hit").isNotNull()
        # Once materialized, the row ids distinguish identical rows without co-locating them.
        flagged_df = flagged_df.withColumn("row", F.monotonically_increasing_id())
        flagged_df = tasks.store(
            flagged_df.withColumn("content", F.when(is_hit, F.col("content"))), "hits"
        )

        candidates_df = flagged_df.filter(is_hit)
        keep_row = F.max(F.struct("doc_id", "text_hash", "row"))["row"].alias(
            "keep_row"
        )
        verified_df = salted_join(
            candidates_df,
            _group_duplicates(candidates_df, keep_row),
            ["digest", "content"],
        )
        singleton_columns = {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "kept": F.lit(True),
        }
        return (
            verified_df.withColumn("kept", F.col("row") == F.col("keep_row"))
            .drop("keep_row")
            .unionByName(flagged_df.filter(~is_hit).withColumns(singleton_columns))
            .select(
                "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
            )
        )

    def _content_of(self, docs_df: DataFrame) -> DataFrame:
        build_rows = partial(_build_content_rows, buckets=self.buckets)
        return tasks.map_texts(
            select_with_text_hash(docs_df), build_rows, CONTENT_SCHEMA
        )

    def _probes_of(self, docs_df: DataFrame) -> DataFrame:
        texts_df = select_with_text_hash(docs_df).select("text")
        return tasks.map_batches(
            texts_df, partial(_build_probes, buckets=self.buckets), PROBES_SCHEMA
        )

    def _changed_filters(
        self,
        digests_df: DataFrame,
        update_fn: Callable[[pa.Table, pa.Table], tasks.ColumnBatch],
    ) -> DataFrame:
        cogroup_dfs = (self.filters, digests_df)
        num_partitions = min(self.buckets, max(map(tasks.partition_count, cogroup_dfs)))
        updated_df = tasks.map_cogroups(
            cogroup_dfs, "bucket", num_partitions, update_fn, FILTERS_SCHEMA
        )
        return tasks.store(updated_df, "cuckoo-filters")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate `docs_df`, keeping one row per group of equal texts."""
    return deduplicate_by_verdicts(docs_df, CopyIndex.of(docs_df).copies())
