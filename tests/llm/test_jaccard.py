"""Test the Jaccard join and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    make_doc_rows,
    sort_rows,
    random_text,
    words,
)
from tests.support.frames import make_df, values
from therapyflow.llm import jaccard
from therapyflow.llm.components import connected_components
from therapyflow.llm.jaccard import JaccardJoin


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(
    shingle_sets: list[frozenset], min_percent: int
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def expected_components(rows: list[tuple], width: int, min_percent: int) -> list[tuple]:
    shingle_sets = [shingles(row[1], width) for row in rows]
    components = find_components(
        len(rows), find_similar_pairs(shingle_sets, min_percent)
    )
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(zip([row[0] for row in rows], map(len, shingle_sets), min_ids))


def make_near_duplicates(seed: int) -> list[str]:
    """Generate star- and chain-shaped clusters of edited texts, mostly near typical thresholds."""
    rng, texts = random.Random(seed), []
    for cluster in range(14):
        num_words = rng.choice([6, 25, 60, 150, 700])
        vocab_size = rng.choice([8, 900])
        base = words(random_text(1000 + cluster, num_words, vocab_size))
        for _ in range(18):
            variant = base[rng.randrange(3) :]
            for _ in range(rng.randrange(2 + len(base) // 40)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "Y", "y"])
            texts.append(rng.choice([" ", "\n", " \t"]).join(variant))
            base = [*variant, "more", "words"] if cluster % 2 else base
    return rng.sample(texts, len(texts))


def test_components_match_reference_when_postings_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_POSTINGS", 3)
    unique_words = [f"mark{i}" for i in range(23)]
    at_threshold = [" ".join(unique_words), " ".join(unique_words[:20])]
    below_threshold = " ".join(unique_words[4:])
    rows = EDGE_CASE_ROWS + make_doc_rows(
        [*at_threshold, below_threshold, *make_near_duplicates(1)]
    )
    actual = values(JaccardJoin(documents(spark, rows), 4, 85).components())
    assert actual == expected_components(rows, 4, 85)
    assert {(100, 20, 100), (101, 17, 100), (102, 16, 102)} < set(actual)


def test_links_members_and_link_counts_match_reference(spark):
    rows = make_doc_rows([None, "", "one", "ONE", *make_near_duplicates(2)], first=0)
    shingle_sets = [shingles(text, 3) for _, text, _ in rows]
    edges = find_similar_pairs(shingle_sets, 70)
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    join = JaccardJoin(documents(spark, rows), 3, 70)

    assert values(join.members(), "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )
    assert values(join.links()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if (representative_ids[a], representative_ids[b]) == (a, b)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    assert values(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(rows))
    ]


def test_connected_components_on_chain_and_star_graphs_without_broadcast(
    spark, as_if_large
):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(20, 60)],
        (70, 70),
        (71, None),
    ]
    components_df = connected_components(
        make_df(spark, "left_id long, right_id long", edges)
    )
    expected_star = [(node, 20) for node in [*range(21, 60), 99]]
    assert values(components_df) == [(node, 0) for node in range(1, 12)] + expected_star


def test_rejects_invalid_min_percent(spark):
    with pytest.raises(ValueError, match="percentage"):
        JaccardJoin(documents(spark, []), min_percent=0)
