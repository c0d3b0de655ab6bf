"""Test histogram-based packing against a per-piece best-fit-decreasing reference."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    make_doc_rows,
    sort_rows,
    random_text,
    token_ids,
)
from tests.support.frames import values
from therapyflow.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    assign_pieces_to_sequences,
    plan_slots,
)
from therapyflow.llm.queries import TOKENIZER_FILE
from therapyflow.llm.tokenizing import Encoder
from therapyflow.sources.scratch import materialize

CAPACITY = 100


def best_fit_loads(lengths: list[int]) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 20), max_size=15))
def test_plan_matches_best_fit_decreasing(histogram):
    loads, assigned_counts = Counter(), Counter()
    for slots in plan_slots(histogram, CAPACITY):
        assert slots.first_rank == assigned_counts[slots.length]
        assigned_counts[slots.length] += slots.pieces
        for i in range(slots.pieces // slots.each):
            assert loads[slots.first_sequence + i] == slots.offset
            loads[slots.first_sequence + i] += slots.each * slots.length
    assert assigned_counts == Counter(histogram)
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_loads(list(assigned_counts.elements()))


def test_plan_size_does_not_grow_with_corpus_size():
    plan = plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048)
    assert len(plan) < 20_000
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_slots({9: 1}, 8)


def test_packs_each_piece_exactly_once_without_gaps(spark):
    rows = EDGE_CASE_ROWS + make_doc_rows(
        [random_text(seed, seed % 30) for seed in range(150)] + ["la " * 99]
    )
    pieces = split_into_pieces(
        documents(spark, rows), Encoder(spark, TOKENIZER_FILE, 0), CAPACITY
    )
    packed_df = materialize(assign_pieces_to_sequences(pieces, CAPACITY), "placed")
    expected = [
        (
            doc_id,
            start // CAPACITY,
            start,
            token_ids_to_bytes(token_ids(text, 0)[start : start + CAPACITY]),
        )
        for doc_id, text, _ in rows
        for start in range(0, len(token_ids(text, 0)), CAPACITY)
    ]
    assert values(packed_df, "doc_id", "piece", "start", "ids") == sort_rows(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in values(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        assert (4 * offset, 4 * length) == (len(sequences[sequence_id]), len(ids))
        sequences[sequence_id] += ids
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == best_fit_loads([len(ids) // 4 for *_, ids in expected])
    assert values(assemble_sequences(packed_df), "sequence_id", "ids") == list(
        sequences.items()
    )


def test_duplicate_pieces_share_a_sequence_only_by_chance(spark):
    pieces = spark.range(4000).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", "10L AS length"
    )
    assignments = values(
        assign_pieces_to_sequences(pieces, CAPACITY), "sequence_id", "offset", "doc_id"
    )
    # Each of the 2,000 documents shares a sequence with its duplicate with probability 9/3,999.
    assert (
        len({(sequence_id, doc_id) for sequence_id, _, doc_id in assignments})
        > 4000 - 15
    )
    repacked_df = assign_pieces_to_sequences(pieces.repartition(3), CAPACITY)
    assert values(repacked_df, "sequence_id", "offset", "doc_id") == assignments
