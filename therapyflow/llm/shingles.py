"""Per-document sets of word n-grams (shingles), globally ordered by ascending document frequency.

Documents are partitioned into chunks. Each chunk sends one pre-aggregated count per shingle to that
shingle's bucket and receives the corpus-wide document frequency. A shingle that occurs in every
document therefore costs only one entry per chunk.

Buckets count by cell, which is 32 bits of a shingle's 64-bit hash. Collisions overestimate a
shingle's frequency, but they change the order identically for all documents, so no pair is missed.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.documents import select_with_text_hash
from therapyflow.llm.text import Runs, hash_words, splitmix64_finalize, split_words

CHUNK_BYTES = 8 * 2**20
COUNTS_SCHEMA = "bucket long, chunk long, cells array<int>, documents array<int>"
FREQUENCIES_SCHEMA = "chunk long, bucket long, frequencies array<byte>"
SETS_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, shared array<long>"
)


def _hash_shingles(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words, text_runs = split_words(pc.ascii_lower(batch))
    word_hashes = hash_words(words)
    words_remaining = text_runs.sizes[text_runs.owner] - text_runs.place
    shingles = word_hashes
    for offset in range(1, width):
        shingles = splitmix64_finalize(shingles) + np.roll(word_hashes, -offset) * (
            words_remaining > offset
        )
    is_shingle = (words_remaining >= width) | (text_runs.place == 0)
    shingles = shingles[is_shingle]
    shingle_runs = Runs.of_sizes(text_runs.sums(is_shingle))
    for start, stop in pairwise(shingle_runs.bounds):
        shingles[start:stop].sort()
    is_first_occurrence = (shingle_runs.place == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], shingle_runs.sums(is_first_occurrence)


def _hash_chunk_shingles(chunk: pa.Table, width: int) -> tuple[np.ndarray, Runs]:
    batches = tasks.split_batches(chunk.to_batches())
    shingles, sizes = zip(*(_hash_shingles(batch["text"], width) for batch in batches))
    return np.concatenate(shingles), Runs.of_sizes(np.concatenate(sizes))


def _shingles_to_cells(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the upper 32 bits and its cell in the lower 32 bits."""
    return shingles % (buckets << 32)


def _count_chunk_cells(chunk: pa.Table, width: int, buckets: int) -> tasks.ColumnBatch:
    shingles, _ = _hash_chunk_shingles(chunk, width)
    cells, doc_counts = np.unique(
        _shingles_to_cells(shingles, buckets), return_counts=True
    )
    columns = tasks.pack_by_key(
        "bucket",
        cells >> 32,
        cells=cells.astype(np.int32),
        documents=doc_counts.astype(np.int32),
    )
    return columns | {"chunk": pa.repeat(chunk["chunk"][0], len(columns["bucket"]))}


def _compute_bucket_frequencies(counts: pa.Table) -> tasks.ColumnBatch:
    """Compute each cell's document frequency as `ceil(3 * log2(n))`; 0 means one document."""
    cells, doc_counts = tasks.flatten_list_columns(counts, "cells", "documents")
    _, cell_indices = np.unique(cells, return_inverse=True)
    frequencies = np.ceil(3 * np.log2(np.bincount(cell_indices, doc_counts))).astype(
        np.int8
    )
    request_runs = Runs.of_sizes(pc.list_value_length(counts["cells"]).to_numpy())
    return {
        "chunk": counts["chunk"],
        "bucket": counts["bucket"],
        "frequencies": request_runs.lists(frequencies[cell_indices]),
    }


def _build_ordered_sets(
    chunk: pa.Table, replies: pa.Table, width: int, buckets: int, min_percent: int
) -> tasks.ColumnBatch:
    shingles, shingle_runs = _hash_chunk_shingles(chunk, width)
    _, cell_indices = np.unique(
        _shingles_to_cells(shingles, buckets), return_inverse=True
    )
    frequencies = tasks.flatten_list_columns(replies.sort_by("bucket"), "frequencies")[
        0
    ][cell_indices]
    is_candidate = (shingle_runs.sizes > 0) & (
        100 * shingle_runs.sums(frequencies > 0) >= min_percent * shingle_runs.sizes
    )

    set_hashes = [None] * len(chunk)
    shared_shingles = [None] * len(chunk)
    seen_hashes = set()
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(shingle_runs.bounds[row], shingle_runs.bounds[row + 1])
        set_hashes[row] = hashlib.sha256(shingles[doc_slice]).digest()[:16]
        if set_hashes[row] not in seen_hashes:
            seen_hashes.add(set_hashes[row])
            sort_keys = frequencies[doc_slice].astype(np.int64) << 56 | (
                shingles[doc_slice] >> 8
            ).view(np.int64)
            shared_shingles[row] = np.sort(sort_keys[frequencies[doc_slice] > 0])
    return {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "n_shingles": shingle_runs.sizes,
        "set_hash": set_hashes,
        "shared": shared_shingles,
    }


def assign_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Assign each document to a `chunk` of about `CHUNK_BYTES`; return the rows and chunk count.

    The assignment must be the same on every read, so it uses a hash of the id and text. If the
    duplicates of one id could fill a chunk, rows are instead hashed by a generated row id and
    materialized.
    """
    hashed_df = select_with_text_hash(docs)
    row_bytes = F.octet_length("text").cast("long") + tasks.ROW_OVERHEAD_BYTES
    id_sizes_df = hashed_df.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("largest")
    )
    total_bytes, max_duplicate_bytes = id_sizes_df.agg(
        F.sum("size"), F.max(F.col("size") - F.col("largest"))
    ).first()
    num_chunks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // CHUNK_BYTES + 1,
    )

    def assign_by_hash(*key_cols: Column | str) -> DataFrame:
        return hashed_df.withColumn(
            "chunk", F.pmod(F.xxhash64(*key_cols), F.lit(num_chunks))
        )

    if (max_duplicate_bytes or 0) < CHUNK_BYTES:
        return assign_by_hash("doc_id", "text_hash"), num_chunks
    return (
        tasks.store(assign_by_hash(F.monotonically_increasing_id()), "chunks"),
        num_chunks,
    )


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `set_hash` and `shared` for each row.

    `shared` lists the shingles that may also occur in other documents, as ascending integers with
    the frequency in the top byte. It is populated for only one row per `set_hash` in each chunk.
    `set_hash` is null if fewer than `min_percent` of the shingles are shared, since no other
    document can then be similar.
    """
    chunked_df, num_chunks = assign_chunks(docs)
    num_partitions = tasks.partition_count(docs)
    count_cells = partial(_count_chunk_cells, width=width, buckets=num_chunks)
    counts_df = tasks.map_groups(
        chunked_df, "chunk", num_partitions, count_cells, COUNTS_SCHEMA
    )
    frequencies_df = tasks.map_groups(
        counts_df,
        "bucket",
        num_partitions,
        _compute_bucket_frequencies,
        FREQUENCIES_SCHEMA,
    )
    build_sets = partial(
        _build_ordered_sets, width=width, buckets=num_chunks, min_percent=min_percent
    )
    return tasks.map_cogroups(
        (chunked_df, frequencies_df), "chunk", num_partitions, build_sets, SETS_SCHEMA
    )
