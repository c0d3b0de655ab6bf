"""The trunk of a suffix tree: the frequent contexts and their next-token counts.

The set of contexts is small enough to broadcast. The counts grow with the corpus, so they stay in
a table bucketed by next token, which spreads each context's counts across all tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.routing import (
    FieldArrays,
    RecordLayout,
    Routes,
    pack_single_row,
    unpack_records,
    layout_to_schema,
    pack_by_route,
)
from therapyflow.llm.text import Runs, hash_words, splitmix64_finalize, split_words

# The end-of-text token, and the padding token for contexts before a text's first word.
END, START = np.uint64(1), np.uint64(2)
ROOT_NODE = 0
# At 29 bytes per node, this caps the broadcast at 116 MiB.
MAX_NODES = 2**22
# Maximum tokens a task processes at once, regardless of text length or bucket size.
MAX_CHUNK_TOKENS = 2**19
ENTRY_LAYOUT = {"token": "u8", "node": "i4", "count": "i8"}
BATCH_ENTRY_LAYOUT = ENTRY_LAYOUT | {"count": "u4"}
NODE_STAT_COLUMNS = ["totals", "different", "singles"]
COUNTS_SCHEMA = layout_to_schema(ENTRY_LAYOUT, "bucket")


def make_composite_keys(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Combine each hash and small integer ID into a 64-bit key. ID 0 leaves the hash unchanged."""
    return hashes + ids.astype(np.uint64) * 0x9E3779B97F4A7C15


def argsort_with_boundaries(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `hashes` and a mask marking the start of each run of equals.

    Sorting values is several times faster than an argsort or building a large hash table, so each
    index is packed into the low bits of its hash. A second sort fixes the rare hashes that differ
    only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        correction = np.argsort(hashes, kind="stable")
        order = order[correction]
        hashes = hashes[correction]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return order, is_first


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each hash, and the index of one occurrence of each code."""
    order, is_first = argsort_with_boundaries(hashes)
    codes = np.empty(len(hashes), np.intp)
    codes[order] = np.cumsum(is_first) - 1
    return codes, order.take(np.flatnonzero(is_first))


def iter_chunk_slices(size: int) -> Iterator[slice]:
    """Split `size` items evenly into one or more slices of at most `MAX_CHUNK_TOKENS`."""
    num_chunks = size // MAX_CHUNK_TOKENS + 1
    return (
        slice(size * i // num_chunks, size * (i + 1) // num_chunks)
        for i in range(num_chunks)
    )


def smoothed_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    different: np.ndarray,
    parent_probs: np.ndarray,
    left_out: int = 0,
) -> np.ndarray:
    """Compute next-token probabilities by absolute discounting; leave-one-out if `left_out` is 1."""
    backoff = different - (counts == 1) if left_out else different
    discounted = np.maximum(counts - (left_out + 1), 0)
    return (discounted + np.maximum(backoff, 1) * parent_probs) / np.maximum(
        totals - left_out, 1
    )


class TokenBatch:
    """A batch of texts as one `stream` of hashes, delimited by an END and `depth` START tokens.

    `places` holds the stream positions of each text's words and its closing END token.
    """

    def __init__(self, batch: pa.Array, depth: int) -> None:
        words, texts = split_words(pc.ascii_lower(batch))
        markers = np.tile([END] + [START] * depth, len(texts.bounds))
        self.stream = np.insert(
            hash_words(words), np.repeat(texts.bounds, depth + 1), markers
        )
        self.texts = Runs.of_sizes(texts.sizes + 1)
        self.places = np.arange(depth + 1, depth + 1 + self.texts.bounds[-1])
        self.places += np.repeat(depth * np.arange(len(batch)), self.texts.sizes)

    def stops(self, part: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Return exclusive n-gram ends (at each token, then after each END) and their text indices."""
        positions = self.places[part]
        text_idx = self.texts.owner[part]
        ends = np.flatnonzero(self.stream.take(positions) == END)
        return np.append(positions, positions[ends] + 1), np.append(
            text_idx, text_idx[ends]
        )

    def longer_contexts(
        self, contexts: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the contexts at `positions` to `depth` tokens. Depth 1 gives the token's hash."""
        return splitmix64_finalize(contexts) + self.stream[positions - depth]


def token_hashes(batch: pa.Array) -> np.ndarray:
    return TokenBatch(batch, 0).stream[1:]


def map_tokens(
    docs: DataFrame,
    depth: int,
    func: Callable[[pa.RecordBatch, TokenBatch, slice], tasks.ColumnBatch],
    layout: RecordLayout,
) -> DataFrame:
    """Tokenise each batch of `docs` and apply `func` to each chunk of its tokens."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.ColumnBatch]:
        for batch in tasks.split_batches(batches):
            tokens = TokenBatch(batch["text"], depth)
            yield from (
                func(batch, tokens, part)
                for part in iter_chunk_slices(len(tokens.places))
            )

    return tasks.map_partitions(docs, process_partition, layout_to_schema(layout))


@dataclass(frozen=True)
class Trunk:
    """Per-node arrays, root first: context hash, parent, total and distinct next-token counts."""

    depth: int
    contexts: np.ndarray
    parents: np.ndarray
    retained: np.ndarray | None = None
    totals: np.ndarray | None = None
    different: np.ndarray | None = None

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.contexts)

    @cached_property
    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self.parents), np.int32)
        for _ in range(self.depth):
            depths[1:] = depths[self.parents[1:]] + 1
        return depths

    @cached_property
    def states(self) -> np.ndarray:
        """The node ID of each node's longest retained suffix."""
        return self._longest_suffixes(self.retained)

    @cached_property
    def stems(self) -> np.ndarray:
        """The node ID of each node's single-token suffix."""
        return self._longest_suffixes(self.depths == 1)

    def _longest_suffixes(self, is_eligible: np.ndarray) -> np.ndarray:
        nodes = np.arange(len(self.parents), dtype=np.int32)
        for _ in range(self.depth):
            nodes = np.where(is_eligible[nodes], nodes, self.parents[nodes])
        return nodes

    def nodes_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the node ID of each context, or -1 if it is not in the trunk."""
        return self._index.get_indexer(contexts)

    def spell(self, nodes: np.ndarray) -> np.ndarray:
        """Decode each node into a column of tokens, most recent first, zero-padded to `depth`."""
        tokens = np.zeros((self.depth, len(nodes)), np.uint64)
        idx = np.arange(len(nodes))
        while len(non_root := np.flatnonzero(nodes != ROOT_NODE)):
            idx = idx[non_root]
            children = nodes[non_root]
            nodes = self.parents[nodes[non_root]]
            tokens[self.depths[nodes], idx] = self.contexts[
                children
            ] - splitmix64_finalize(self.contexts[nodes])
        return tokens

    def descend(
        self, tokens: TokenBatch, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the deepest node matching the tokens before each position, and its branch context.

        A node at maximum depth has no branch, so its own context is returned.
        """
        branches = tokens.stream[positions - 1]
        deepest = np.maximum(self.nodes_of(branches), ROOT_NODE)
        rows = np.flatnonzero(deepest != ROOT_NODE)
        contexts = branches[rows]
        for depth in range(2, self.depth + 1):
            branches[rows] = contexts = tokens.longer_contexts(
                contexts, positions[rows], depth
            )
            nodes = self.nodes_of(contexts)
            matched = np.flatnonzero(nodes >= 0)
            rows, contexts = rows[matched], contexts[matched]
            deepest[rows] = nodes[matched]
        return deepest, branches


class BucketCounts:
    """Next-token counts per trunk node, for the tokens in one bucket.

    Counts of 1 are stored only for the root, since smoothing discounts the others to zero.
    """

    def __init__(self, rows: pa.Table, trunk: Trunk) -> None:
        self.entries = unpack_records(rows, ENTRY_LAYOUT)
        self._trunk = trunk
        self._index = pd.Index(
            make_composite_keys(self.entries["token"], self.entries["node"])
        )
        self._counts_or_zero = np.append(self.entries["count"], 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up counts by composite (token, node) key. A plain token hash gives its root count."""
        return self._counts_or_zero[self._index.get_indexer(keys)]

    def _smoothed(
        self,
        tokens: np.ndarray,
        nodes: np.ndarray,
        backoff_nodes: np.ndarray,
        left_out: int,
    ) -> np.ndarray:
        """Return each token's probability at its node, smoothed along the `backoff_nodes` chain."""
        totals = self._trunk.totals
        distinct = self._trunk.different
        path, idx = [], np.arange(len(nodes))
        while len(non_root := np.flatnonzero(nodes != ROOT_NODE)):
            path.append((idx := idx[non_root], nodes[non_root]))
            nodes = backoff_nodes[nodes[non_root]]
        probs = (self.of(tokens) + 1 - left_out) / (
            totals[ROOT_NODE] - left_out + distinct[ROOT_NODE] + 1
        )
        for idx, nodes in reversed(path):
            counts = self.of(make_composite_keys(tokens[idx], nodes))
            probs[idx] = smoothed_probabilities(
                counts, totals[nodes], distinct[nodes], probs[idx], left_out
            )
        return probs

    def chances(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each token's probability given the longest retained suffix of its node."""
        states = self._trunk.states
        return self._smoothed(tokens, states[nodes], states[self._trunk.parents], 0)

    def chances_without_one(self, tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return leave-one-out probabilities for tokens seen at least twice at their nodes."""
        return self._smoothed(tokens, nodes, self._trunk.parents, 1)


def _find_frequent_in_batch(
    batch: pa.RecordBatch, max_depth: int, min_share: float
) -> tasks.ColumnBatch:
    tokens = TokenBatch(batch["text"], max_depth)
    positions, _ = tokens.stops()
    contexts = np.zeros(len(positions), np.uint64)
    total = len(positions)
    levels = [(contexts[:1], contexts[:1], [0], [total])]
    for depth in range(1, max_depth + 1):
        parents = contexts
        contexts = tokens.longer_contexts(contexts, positions, depth)
        codes, unique_idx = factorize_hashes(contexts)
        counts = np.bincount(codes)
        is_frequent = counts >= min_share * total
        idx = unique_idx[is_frequent]
        levels.append(
            (contexts[idx], parents[idx], np.full(len(idx), depth), counts[is_frequent])
        )
        positions = positions[is_frequent[codes]]
        contexts = contexts[is_frequent[codes]]
    columns = (np.concatenate(column).view(np.int64) for column in zip(*levels))
    return dict(zip(["context", "parent", "depth", "count"], columns))


def find_frequent_contexts(docs: DataFrame, max_depth: int, min_share: float) -> Trunk:
    """Find all contexts with at least `min_share` of the tokens, capped at the top `MAX_NODES`.

    Some rarer contexts may be included. Each batch reports only contexts with at least half that
    share, so the undercount is less than the other half. No context is reported more often than
    its sub-contexts, so those are always included too. Frequent text endings also count as
    contexts, although no token follows them.
    """
    find_frequent = partial(
        _find_frequent_in_batch, max_depth=max_depth, min_share=min_share / 2
    )
    schema = "context long, parent long, depth long, count long"
    batch_counts = tasks.map_texts(docs, find_frequent, schema, 2 * tasks.BATCH_BYTES)
    counts = batch_counts.groupBy("depth", "context", "parent").agg(
        F.sum("count").alias("count")
    )
    counts = tasks.store(counts, "contexts")
    total = counts.agg(F.max("count")).first()[0] or 0
    frequent = counts.where(
        (F.col("depth") > 0) & (F.col("count") >= min_share / 2 * total)
    )
    if 2 * max_depth / min_share > MAX_NODES:
        frequent = frequent.orderBy(F.desc("count"), "depth").limit(MAX_NODES)
    nodes = frequent.select("context", "parent").toArrow().sort_by("context")
    contexts, parents = (
        np.append(0, column).view(np.uint64) for column in nodes.columns
    )
    return Trunk(
        max_depth, contexts, pd.Index(contexts).get_indexer(parents).astype(np.int32)
    )


def _sum_counts(token: np.ndarray, node: np.ndarray, count: np.ndarray) -> FieldArrays:
    """Sum the counts by (token, node)."""
    order, is_first = argsort_with_boundaries(make_composite_keys(token, node))
    groups = Runs(np.append(np.flatnonzero(is_first), len(order)))
    idx = order.take(groups.bounds[:-1])
    return {
        "token": token[idx],
        "node": node[idx],
        "count": groups.sums(count.take(order)),
    }


def _emit_batch_entries(
    tokens: TokenBatch, part: slice, trunk: Trunk, routes: Routes
) -> tasks.ColumnBatch:
    """Emit partial counts for the root and for each token's deepest node.

    Buckets are salted by the last token of the context. All contexts on a path share that token,
    so each route can aggregate its counts independently.
    """
    positions = tokens.places[part]
    hashes, (nodes, _) = tokens.stream[positions], trunk.descend(tokens, positions)
    unique_hashes, root_counts = np.unique(hashes, return_counts=True)
    non_root = np.flatnonzero(nodes != ROOT_NODE)
    order, is_first = argsort_with_boundaries(
        make_composite_keys(hashes, nodes).take(non_root)
    )
    starts = np.flatnonzero(is_first)
    unique_idx = non_root.take(order.take(starts))
    entries = {
        "token": np.append(unique_hashes, hashes.take(unique_idx)),
        "node": np.append(
            np.full(len(unique_hashes), ROOT_NODE), nodes.take(unique_idx)
        ),
        "count": np.append(root_counts, np.diff(starts, append=len(non_root))),
    }
    salts = trunk.stems[entries["node"]]
    return pack_by_route(
        routes.route(entries["token"], salts), BATCH_ENTRY_LAYOUT, **entries
    )


def _aggregate_route_counts(
    rows: pa.Table, trunk: Trunk, buckets: int
) -> tasks.ColumnBatch:
    """Aggregate a route's counts and its contribution to each node's `NODE_STAT_COLUMNS`.

    Counts roll up to ancestors, since a token that follows a context also follows its suffixes.
    """
    levels = [list(unpack_records(rows, BATCH_ENTRY_LAYOUT).values())]
    while len(rollup_idx := np.flatnonzero(trunk.depths[levels[-1][1]] > 1)):
        tokens, nodes, counts = (values[rollup_idx] for values in levels[-1])
        levels.append([tokens, trunk.parents[nodes], counts])
    entries = _sum_counts(*map(np.concatenate, zip(*levels)))
    nodes, counts = entries["node"], entries["count"]
    codes, unique_nodes = pd.factorize(nodes)
    sums = [
        np.bincount(codes, weights).astype(int)
        for weights in (counts, None, counts == 1)
    ]
    node_stats = pa.StructArray.from_arrays(
        [unique_nodes, *sums], ["node", *NODE_STAT_COLUMNS]
    )
    return pack_single_row(
        np.flatnonzero((nodes == ROOT_NODE) | (counts > 1)), ENTRY_LAYOUT, **entries
    ) | {
        "bucket": [rows["route"][0].as_py() % buckets],
        "sizes": Runs.of_sizes([len(unique_nodes)]).lists(node_stats),
    }


def _compute_kl_gains(rows: pa.Table, trunk: Trunk) -> tasks.ColumnBatch:
    """Compute what a bucket's stored entries contribute to count(context) * KL(context || parent).

    Uses leave-one-out probabilities; otherwise every sparse context would appear to diverge.
    """
    bucket = BucketCounts(rows, trunk)
    gains = np.zeros(len(trunk.parents))
    for part in iter_chunk_slices(len(bucket.entries["node"])):
        tokens, nodes, counts = (values[part] for values in bucket.entries.values())
        parent_probs = bucket.chances_without_one(tokens, trunk.parents[nodes])
        probs = smoothed_probabilities(
            counts,
            trunk.totals[nodes],
            trunk.different[nodes],
            parent_probs,
            left_out=1,
        )
        gains += np.bincount(nodes, counts * np.log(probs / parent_probs), len(gains))
    nonzero_nodes = np.setdiff1d(np.flatnonzero(gains), ROOT_NODE)
    return {"node": nonzero_nodes, "gain": gains[nonzero_nodes]}


def sum_per_node(parts: DataFrame, trunk: Trunk, column_names: list[str]) -> np.ndarray:
    """Sum `column_names` by node and collect the result as a (columns, nodes) array."""
    table = parts.groupBy("node").sum(*column_names).toArrow()
    sums = np.zeros((len(column_names), len(trunk.parents)))
    sums[:, table["node"].to_numpy()] = [
        column.to_numpy() for column in table.columns[1:]
    ]
    return sums


def fit_trunk(
    docs: DataFrame, trunk: Trunk, routes: Routes, min_divergence: float
) -> tuple[Trunk, DataFrame]:
    """Count the tokens in `docs` and mark the nodes that reach `min_divergence` as retained.

    Returns the fitted trunk and its counts table (`COUNTS_SCHEMA`).
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    num_partitions = tasks.partition_count(docs)
    trunk_bc = broadcast(trunk)
    routes_bc = broadcast(routes)
    entries = map_tokens(
        docs,
        trunk.depth,
        lambda _, tokens, part: _emit_batch_entries(
            tokens, part, trunk_bc.value, routes_bc.value
        ),
        BATCH_ENTRY_LAYOUT,
    )
    rows = tasks.map_groups(
        entries,
        "route",
        num_partitions,
        lambda group: _aggregate_route_counts(
            group, trunk_bc.value, routes_bc.value.buckets
        ),
        f"{COUNTS_SCHEMA}, sizes array<struct<node: int, {': long, '.join(NODE_STAT_COLUMNS)}: long>>",
    )
    rows = tasks.store(rows, "next-tokens")
    totals, distinct, singletons = sum_per_node(
        rows.select(F.inline("sizes")), trunk, NODE_STAT_COLUMNS
    ).astype(int)
    trunk = replace(trunk, totals=totals, different=distinct)

    trunk_stats_bc = broadcast(trunk)
    counts = rows.drop("sizes")
    gains = tasks.map_groups(
        counts,
        "bucket",
        num_partitions,
        lambda group: _compute_kl_gains(group, trunk_stats_bc.value),
        "node int, gain double",
    )
    # A singleton's count is discounted to zero, so its parent probability cancels out of the ratio.
    singleton_gains = singletons * np.log(
        smoothed_probabilities(np.ones_like(totals), totals, distinct, 1.0, 1)
    )
    divergence = sum_per_node(gains, trunk, ["gain"])[0] + singleton_gains
    return replace(trunk, retained=divergence >= min_divergence), counts
