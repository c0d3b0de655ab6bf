"""Build the branches of a suffix tree: all contexts that are too rare for its trunk.

A branch is keyed by its shortest context outside the trunk and is built in that context's bucket.
Each token is shuffled there with its preceding tokens, so a single task builds the whole branch. A
context frequent enough to overload that task goes in the trunk instead, which splits its branch
into one branch per preceding token.

Tokens that precede the branch context only need to be distinguished from their siblings, so only
32 bits of their hashes are shuffled.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from therapyflow.llm import routing, tasks
from therapyflow.llm.routing import (
    FieldArrays,
    RecordLayout,
    Routes,
    hash_to_bucket,
    unpack_records,
    layout_to_schema,
    pack_by_route,
)
from therapyflow.llm.text import splitmix64_finalize
from therapyflow.llm.tree_terms import FOLLOWER_LAYOUT, TERM_LAYOUT, NGrams
from therapyflow.llm.tree_trunk import (
    BucketCounts,
    TokenBatch,
    Trunk,
    factorize_hashes,
    map_tokens,
    smoothed_probabilities,
)

# Shuffle in waves because a token with its context is several times the size of its text.
NUM_TRAINING_WAVES = 3
# After leaving one occurrence out and discounting another, a rarer token has no count left in a node.
# Its probability in the parent then cancels out of the divergence, to which it adds at most 0.
MIN_INFORMATIVE_COUNT = 3
PAIR_LAYOUT = {"branch": "u8", "token": "u8", "node": "i4"}
REPLY_LAYOUT = {"branch": "u8", "token": "u8", "chance": "f8"}
BRANCH_RECORD_LAYOUT = TERM_LAYOUT | FOLLOWER_LAYOUT


def step_layout(depth: int) -> RecordLayout:
    """Return the layout of a step: a token with its branch key, trunk node and preceding tokens."""
    return PAIR_LAYOUT | {f"back_{lag}": "u4" for lag in range(2, depth + 1)}


def build_steps(
    tokens: TokenBatch,
    trunk: Trunk,
    positions: np.ndarray,
    nodes: np.ndarray,
    branches: np.ndarray,
) -> FieldArrays:
    """Build step records for `positions`, zeroing tokens in the branch key to improve compression."""
    steps = {"branch": branches, "token": tokens.stream.take(positions), "node": nodes}
    hashes32 = tokens.stream.astype(np.uint32)
    depths = trunk.depths.take(nodes)
    window_starts = positions - trunk.depth
    for lag in range(2, trunk.depth + 1):
        steps[f"back_{lag}"] = hashes32[trunk.depth - lag :].take(window_starts)
        steps[f"back_{lag}"] *= depths < lag - 1
    return steps


def _hash_pairs(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return splitmix64_finalize(contexts) + tokens


class _BranchTraversal:
    """Level-order traversal of branches. `places` indexes the active steps, currently at `contexts`."""

    def __init__(self, steps: FieldArrays, step_idx: np.ndarray, trunk: Trunk) -> None:
        self.places = step_idx
        self.contexts = steps["branch"][step_idx]
        self._steps = steps
        self._trunk = trunk
        self._depths = trunk.depths[steps["node"][step_idx]]
        self._older = np.array(
            [steps[f"back_{lag}"] for lag in range(2, trunk.depth + 1)]
        )

    def __bool__(self) -> bool:
        return len(self.places) > 0

    def advance(self, mask: np.ndarray) -> None:
        """Extend the contexts in `mask` by one token. Drop the rest and any at maximum depth."""
        active_idx = np.flatnonzero(mask & (self._depths < len(self._older)))
        self.places, depths = self.places[active_idx], self._depths[active_idx]
        if self:
            self.contexts = (
                splitmix64_finalize(self.contexts[active_idx])
                + self._older[depths, self.places]
            )
            self._depths = depths + 1

    def pairs(self) -> np.ndarray:
        return _hash_pairs(self.contexts, self._steps["token"][self.places])

    def grams(
        self, active_idx: np.ndarray, buckets: int, with_token: bool = False
    ) -> NGrams:
        """Return the selected active steps' contexts as n-grams, optionally followed by their tokens."""
        trunk = self._trunk
        step_idx = self.places[active_idx]
        nodes = self._steps["node"][step_idx]
        branches = self._steps["branch"][step_idx]
        tokens = trunk.spell(nodes)
        tokens[trunk.depths[nodes], np.arange(len(active_idx))] = (
            branches - splitmix64_finalize(trunk.contexts[nodes])
        )
        for row, lagged_tokens in zip(tokens[1:], self._older):
            row += lagged_tokens[step_idx]
        if with_token:
            tokens = np.vstack([self._steps["token"][step_idx], tokens])
        return NGrams(trunk, tokens, self._depths[active_idx] + 1 + with_token, buckets)


def _emit_training_steps(
    tokens: TokenBatch, positions: np.ndarray, trunk: Trunk, buckets: int
) -> tasks.ColumnBatch:
    """Emit step records, bucketed by branch, for tokens whose contexts extend beyond the trunk."""
    nodes, branches = trunk.descend(tokens, positions)
    branch_idx = np.flatnonzero(trunk.depths.take(nodes) < trunk.depth)
    order, route_ids, bounds = routing.group_by_route(
        hash_to_bucket(branches.take(branch_idx), buckets)
    )
    order = branch_idx.take(order)
    steps = build_steps(
        tokens, trunk, *(values.take(order) for values in (positions, nodes, branches))
    )
    return {"route": route_ids} | routing.pack_at_bounds(
        bounds, step_layout(trunk.depth), **steps
    )


def _emit_informative_pairs(rows: pa.Table, routes: Routes) -> tasks.ColumnBatch:
    """Emit trunk lookups for (branch, token) pairs seen at least `MIN_INFORMATIVE_COUNT` times."""
    steps = unpack_records(rows, PAIR_LAYOUT)
    keys = _hash_pairs(steps["branch"], steps["token"])
    unique_keys, counts = np.unique(keys, return_counts=True)
    informative_keys = unique_keys[counts >= MIN_INFORMATIVE_COUNT]
    pair_idx = np.empty(len(informative_keys) + 1, np.intp)
    pair_idx[pd.Index(informative_keys).get_indexer(keys)] = np.arange(len(keys))
    pairs = {name: values[pair_idx[:-1]] for name, values in steps.items()}
    return pack_by_route(
        routes.route(pairs["token"], pairs["branch"].view(np.int64)),
        PAIR_LAYOUT,
        **pairs,
    )


def _lookup_trunk_probabilities(
    count_rows: pa.Table, pair_rows: pa.Table, trunk: Trunk, buckets: int
) -> tasks.ColumnBatch:
    pairs = unpack_records(pair_rows, PAIR_LAYOUT)
    probs = BucketCounts(count_rows, trunk).chances_without_one(
        pairs["token"], pairs["node"]
    )
    return pack_by_route(
        hash_to_bucket(pairs["branch"], buckets), REPLY_LAYOUT, chance=probs, **pairs
    )


def _grow_bucket_branches(
    step_rows: pa.Table,
    reply_rows: pa.Table,
    trunk: Trunk,
    routes: Routes,
    min_divergence: float,
) -> tasks.ColumnBatch:
    """Return terms for a bucket's retained contexts, and followers with a nonzero discounted count.

    A context with no informative token cannot diverge, nor can its extensions, so they are pruned.
    """
    if not reply_rows:
        return routing.empty_columns(BRANCH_RECORD_LAYOUT)
    steps = unpack_records(step_rows, step_layout(trunk.depth))
    replies = unpack_records(reply_rows, REPLY_LAYOUT)
    has_reply = pd.Index(pd.unique(replies["branch"])).get_indexer(steps["branch"]) >= 0
    traversal = _BranchTraversal(steps, np.flatnonzero(has_reply), trunk)
    reply_index = pd.Index(_hash_pairs(replies["branch"], replies["token"]))
    parts = []
    # `step_to_pair` maps each step to its latest (context, token) pair. Per pair, track its probability
    # for the divergence test, its cumulative backoff weight to the trunk, and its states' contributions.
    step_to_pair = np.empty(len(steps["node"]), np.intp)
    probs = np.append(replies["chance"], 1.0)
    step_to_pair[traversal.places] = reply_index.get_indexer(traversal.pairs())
    cum_backoff = np.ones(len(probs))
    cum_contributions = np.zeros(len(probs))
    while traversal:
        pair_ids, pair_idx = factorize_hashes(traversal.pairs())
        node_ids, node_idx = factorize_hashes(traversal.contexts[pair_idx])
        counts = np.bincount(pair_ids)
        parent_ids = step_to_pair[traversal.places[pair_idx]]
        totals = np.bincount(node_ids, counts)
        distinct_counts = np.bincount(node_ids)
        parent_probs = probs[parent_ids]
        cum_backoff = cum_backoff[parent_ids]
        cum_contributions = cum_contributions[parent_ids]
        probs = smoothed_probabilities(
            counts,
            totals[node_ids],
            distinct_counts[node_ids],
            parent_probs,
            left_out=1,
        )
        is_state = (
            np.bincount(node_ids, counts * np.log(probs / parent_probs))
            >= min_divergence
        )
        backoff_weights = np.where(is_state, distinct_counts / totals, 1)
        states = traversal.grams(pair_idx[node_idx[is_state]], routes.buckets)
        parts += states.terms(np.log10(backoff_weights[is_state]))

        follower_idx = np.flatnonzero(is_state[node_ids] & (counts > 1))
        contributions = (counts[follower_idx] - 1) / (
            distinct_counts[node_ids[follower_idx]] * cum_backoff[follower_idx]
        )
        lookup_keys = {
            name: steps[name][traversal.places[pair_idx[follower_idx]]]
            for name in ("token", "node")
        }
        followers = traversal.grams(
            pair_idx[follower_idx], routes.buckets, with_token=True
        )
        parts += followers.followers(
            routes,
            earlier=cum_contributions[follower_idx],
            own=contributions,
            **lookup_keys,
        )

        cum_contributions[follower_idx] += contributions
        cum_backoff *= backoff_weights[node_ids]
        step_to_pair[traversal.places] = pair_ids
        traversal.advance(
            (np.bincount(node_ids, counts >= MIN_INFORMATIVE_COUNT) > 0)[node_ids][
                pair_ids
            ]
        )
    return routing.union_parts(BRANCH_RECORD_LAYOUT, *parts)


def grow_branches(
    docs: DataFrame,
    trunk: Trunk,
    counts_df: DataFrame,
    token_routes: Routes,
    buckets: int,
    min_divergence: float,
) -> DataFrame:
    """Return `BRANCH_RECORD_LAYOUT` records for contexts outside the trunk that meet `min_divergence`."""
    trunk_bc, routes_bc = map(
        docs.sparkSession.sparkContext.broadcast, (trunk, token_routes)
    )

    def run_wave(wave: int, num_waves: int, num_partitions: int) -> DataFrame:
        def emit_wave_steps(
            _: pa.RecordBatch, tokens: TokenBatch, chunk: slice
        ) -> tasks.ColumnBatch:
            # All contexts of a branch end in the same token, so hashing it keeps the branch in one wave.
            positions = tokens.places[chunk]
            in_wave = (
                hash_to_bucket(tokens.stream[positions - 1] << 32, num_waves) == wave
            )
            return _emit_training_steps(
                tokens, positions[np.flatnonzero(in_wave)], trunk_bc.value, buckets
            )

        steps_df = map_tokens(
            docs, trunk.depth, emit_wave_steps, step_layout(trunk.depth)
        )
        pairs_df = tasks.map_groups(
            steps_df,
            "route",
            num_partitions,
            lambda rows: _emit_informative_pairs(rows, routes_bc.value),
            layout_to_schema(PAIR_LAYOUT),
        )
        replies_df = tasks.map_cogroups(
            (token_routes.serve(counts_df), pairs_df),
            "route",
            num_partitions,
            lambda count_rows, pair_rows: _lookup_trunk_probabilities(
                count_rows, pair_rows, trunk_bc.value, buckets
            ),
            layout_to_schema(REPLY_LAYOUT),
        )
        return tasks.map_cogroups(
            (steps_df, replies_df),
            "route",
            num_partitions,
            lambda step_rows, reply_rows: _grow_bucket_branches(
                step_rows, reply_rows, trunk_bc.value, routes_bc.value, min_divergence
            ),
            layout_to_schema(BRANCH_RECORD_LAYOUT),
        )

    return routing.run_in_waves(
        docs, token_routes.buckets, NUM_TRAINING_WAVES, "branches", run_wave
    )
