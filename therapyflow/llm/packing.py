"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal free
space. It can therefore run on counts, with time and memory that depend on the capacity rather than
the corpus size. The plan has one slot per piece, looked up by rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.documents import uniform, unnest_columns, nest_columns
from therapyflow.llm.ranks import with_exclusive_prefix_sums
from therapyflow.llm.text import Runs
from therapyflow.llm.tokenizing import Encoder, sanitize_documents, pack_token_ids

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotAllocation(NamedTuple):
    """Slots for equal-length `pieces`: `each` per sequence from `first_sequence`, at `offset`."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots by best-fit decreasing, given the number of pieces of each length.

    Sequences with the same layout form a group. Each length adds at most three groups, and a group
    holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the plan.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan: list[SlotAllocation] = []
    groups: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, n_sequences = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                n_sequences = -(-remaining // (capacity // length))
                next_sequence += n_sequences
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    total - remaining,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    groups, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def _split_batch(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int
) -> tasks.ColumnBatch:
    token_ids, documents = encoder(batch["text"])
    pieces = Runs.of_sizes(-(-documents.sizes // capacity))
    starts = pieces.place * capacity
    lengths = np.minimum(documents.sizes[pieces.owner] - starts, capacity)
    return {
        "doc_id": batch["doc_id"].take(pieces.owner),
        "piece": pieces.place,
        "start": starts,
        "length": lengths,
        "ids": pack_token_ids(token_ids, Runs.of_sizes(lengths)),
    }


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row, splitting those longer than `capacity` into full pieces and a remainder.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length` and
    its token `ids`. A null or empty text yields one piece holding only the end token. Rows with
    duplicate or null ids each produce their own pieces.
    """
    split_batch = partial(_split_batch, encoder=encoder, capacity=capacity)
    return tasks.map_texts(sanitize_documents(docs), split_batch, PIECES_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, both contiguous from 0.

    Pieces of equal `length` are ranked by a hash of `doc_id`, `piece` and their row number within
    that key. Duplicate rows are therefore all assigned, and share a sequence only by chance.
    Raises ValueError if a length is null or out of range.
    """
    keys = {"length": F.col("length"), "name": F.struct("doc_id", "piece")}
    stored = tasks.store(
        nest_columns(pieces, number=F.monotonically_increasing_id(), **keys), "pieces"
    )
    plan = plan_slots(dict(stored.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotAllocation._fields)).T
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), SlotAllocation._fields)
    )

    length, piece_key, row_id, copy_index = map(
        F.col, ["length", "name", "number", "copy"]
    )
    indexed = with_exclusive_prefix_sums(
        stored.drop("row"), piece_key, uniform(row_id), row_id, copy=F.lit(1)
    )
    indexed = tasks.store(indexed, "copies")
    ranked = with_exclusive_prefix_sums(
        indexed,
        length,
        uniform(piece_key, copy_index),
        piece_key,
        copy_index,
        rank=F.lit(1),
    )
    slot_index = F.col("rank") - F.col("first_rank")
    assigned_pieces = ranked.join(F.broadcast(slots), "length").filter(
        (slot_index >= 0) & (slot_index < F.col("pieces"))
    )
    return unnest_columns(
        assigned_pieces.join(stored.select("number", "row"), "number"),
        sequence_id=F.col("first_sequence") + F.floor(slot_index / F.col("each")),
        offset=F.col("offset") + slot_index % F.col("each") * length,
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`, in order.

    Duplicate pieces are preserved, as are null ids in `doc_ids`. If any piece has null `ids`, the
    sequence's `ids` are null.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
