"""Convert a trained suffix tree to a table of additive terms, so scoring shuffles each token once.

Each state backs off to the next shorter state. A token's log probability is therefore its log
probability at the root (its base), plus two gains for each state that is a suffix of the preceding
text: the log backoff weight, and the contribution of the token's own count in that state. The first
gain is keyed by the state's context, and the second by that context followed by the token. Both
keys are n-grams of the text, so a text's score is the sum of the terms of all its n-grams.

N-grams are partitioned like contexts. Those in the trunk are broadcast, and the rest are bucketed
by their shortest suffix outside the trunk. N-grams ending at the same position are thus co-located.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from therapyflow.llm.text import Runs, splitmix64_finalize
from therapyflow.llm.tree_trunk import (
    ROOT_NODE,
    BucketCounts,
    TokenBatch,
    Trunk,
    factorize_hashes,
    sum_per_node,
    iter_chunk_slices,
)

TERM_LAYOUT = {"gram": "u8", "gain": "f8"}
BASE_LAYOUT = {"word": "u8", "base": "f8"}
# A token that follows a state outside the trunk. Computing its gain requires its probability in the
# trunk's `node`, to which shorter states contribute `earlier` and this state contributes `own`.
FOLLOWER_LAYOUT = {
    "token": "u8",
    "node": "i4",
    "earlier": "f8",
    "own": "f8",
    "gram": "u8",
    "home": "u4",
}
SUM_COLUMNS = ["base", "gain"]
TERMS_SCHEMA = layout_to_schema(TERM_LAYOUT | BASE_LAYOUT, "bucket")


class NGrams:
    """Hash `keys` and buckets (`homes`) for n-grams, given as token columns ordered last to first.

    A lookup stops at the first missing suffix, so each n-gram needs zero-gain `stubs` for its suffixes.
    """

    def __init__(
        self, trunk: Trunk, tokens: np.ndarray, lengths: np.ndarray, buckets: int
    ) -> None:
        keys = np.zeros(len(lengths), np.uint64)
        bucket_ids = np.zeros(len(lengths), np.int64)
        in_trunk, stubs = np.ones(len(lengths), bool), []
        for lag, lagged_tokens in enumerate(tokens):
            trunk_idx, branch_idx = (
                np.flatnonzero(mask & (lengths > lag)) for mask in (in_trunk, ~in_trunk)
            )
            stubs.append((keys[branch_idx], bucket_ids[branch_idx]))
            keys[branch_idx] = splitmix64_finalize(keys[branch_idx]) + lagged_tokens[
                branch_idx
            ].astype(np.uint32)
            keys[trunk_idx] = extended_keys = (
                splitmix64_finalize(keys[trunk_idx]) + lagged_tokens[trunk_idx]
            )
            bucket_ids[trunk_idx] = hash_to_bucket(extended_keys, buckets)
            in_trunk[trunk_idx] = trunk.nodes_of(extended_keys) >= 0
        self.keys, self.homes = keys, bucket_ids
        suffixes, suffix_buckets = map(np.concatenate, zip(*stubs))
        unique_idx = factorize_hashes(suffixes)[1]
        self.stubs = pack_by_route(
            suffix_buckets[unique_idx],
            TERM_LAYOUT,
            gram=suffixes[unique_idx],
            gain=np.zeros(len(unique_idx)),
        )

    def terms(self, gains: np.ndarray) -> list[tasks.ColumnBatch]:
        return [
            pack_by_route(self.homes, TERM_LAYOUT, gram=self.keys, gain=gains),
            self.stubs,
        ]

    def followers(
        self, routes: Routes, **fields: np.ndarray
    ) -> list[tasks.ColumnBatch]:
        route_ids = routes.route(fields["token"], self.keys.view(np.int64))
        return [
            pack_by_route(
                route_ids, FOLLOWER_LAYOUT, gram=self.keys, home=self.homes, **fields
            ),
            self.stubs,
        ]


def _compute_trunk_terms(
    counts: BucketCounts, chunk: slice, trunk: Trunk, buckets: int
) -> list[tasks.ColumnBatch]:
    """Compute the base terms and trunk-state gains for a chunk of token counts."""
    tokens, nodes, token_counts = (values[chunk] for values in counts.entries.values())
    words = tokens[nodes == ROOT_NODE]
    unigram_counts = token_counts[nodes == ROOT_NODE]
    bases = pack_by_route(
        hash_to_bucket(words, buckets),
        BASE_LAYOUT,
        word=words,
        base=np.log10(unigram_counts + 1),
    )
    retained_idx = np.flatnonzero(trunk.retained[nodes])
    tokens = tokens[retained_idx]
    nodes = nodes[retained_idx]
    token_counts = token_counts[retained_idx]
    backoff_mass = trunk.different[nodes] * counts.chances(tokens, trunk.parents[nodes])
    ngrams = NGrams(
        trunk, np.vstack([tokens, trunk.spell(nodes)]), trunk.depths[nodes] + 1, buckets
    )
    return [bases, *ngrams.terms(np.log10(1 + (token_counts - 1) / backoff_mass))]


def _compute_route_terms(
    count_rows: pa.Table, follower_rows: pa.Table, trunk: Trunk, buckets: int
) -> tasks.ColumnBatch:
    """Compute a route's follower gains. A bucket's first route also emits the bucket's trunk terms."""
    counts = BucketCounts(count_rows, trunk)
    followers = unpack_records(follower_rows, FOLLOWER_LAYOUT)
    lower_order_mass = (
        counts.chances(followers["token"], followers["node"]) + followers["earlier"]
    )
    gains = np.log10(1 + followers["own"] / lower_order_mass)
    parts = [
        pack_by_route(
            followers["home"], TERM_LAYOUT, gram=followers["gram"], gain=gains
        )
    ]
    if count_rows["route"][0].as_py() < buckets:
        for chunk in iter_chunk_slices(len(counts.entries["node"])):
            parts += _compute_trunk_terms(counts, chunk, trunk, buckets)
    return routing.union_parts(TERM_LAYOUT | BASE_LAYOUT, *parts)


def _merge_bucket_terms(rows: pa.Table, trunk: Trunk) -> tasks.ColumnBatch:
    """Sum a bucket's terms by n-gram and pack them into one row, with trunk nodes in `frequent`."""
    records = unpack_records(rows, TERM_LAYOUT | BASE_LAYOUT)
    keys = np.append(records["word"], records["gram"])
    group_ids, unique_idx = factorize_hashes(keys)
    ngrams = keys[unique_idx]
    ids_by_column = np.split(group_ids, [len(records["word"])])
    sums = [
        np.bincount(ids, records[name], len(ngrams)).astype(float)
        for ids, name in zip(ids_by_column, SUM_COLUMNS)
    ]
    nodes = trunk.nodes_of(ngrams)
    frequent = pa.StructArray.from_arrays(
        [x[nodes >= 0] for x in (nodes, *sums)], ["node", *SUM_COLUMNS]
    )
    return (
        {"bucket": rows["route"][:1]}
        | routing.pack_single_row(nodes < 0, TERM_LAYOUT, gram=ngrams, gain=sums[1])
        | routing.pack_single_row(
            (nodes < 0) & (sums[0] > 0), BASE_LAYOUT, word=ngrams, base=sums[0]
        )
        | {"frequent": Runs.of_sizes([len(frequent)]).lists(frequent)}
        # Only a state's backoff weight produces a negative gain.
        | {"states": [np.count_nonzero(records["gain"] < 0)]}
    )


def build_term_table(
    trunk: Trunk,
    counts_df: DataFrame,
    branches_df: DataFrame,
    token_routes: Routes,
    num_partitions: int,
) -> DataFrame:
    """Build `TERMS_SCHEMA` rows, plus their `frequent` n-grams and count of non-trunk `states`."""
    trunk_bc = counts_df.sparkSession.sparkContext.broadcast(trunk)
    buckets = token_routes.buckets
    is_follower = F.length("token") > 0
    route_terms_df = tasks.map_cogroups(
        (token_routes.serve(counts_df), branches_df.where(is_follower)),
        "route",
        num_partitions,
        lambda count_rows, follower_rows: _compute_route_terms(
            count_rows, follower_rows, trunk_bc.value, buckets
        ),
        layout_to_schema(TERM_LAYOUT | BASE_LAYOUT),
    )
    branch_terms_df = branches_df.where(~is_follower).select(
        "route", *TERM_LAYOUT, *[F.lit(b"").alias(name) for name in BASE_LAYOUT]
    )
    return tasks.map_groups(
        route_terms_df.unionByName(branch_terms_df),
        "route",
        num_partitions,
        lambda rows: _merge_bucket_terms(rows, trunk_bc.value),
        f"{TERMS_SCHEMA}, frequent array<struct<node: long, base: double, gain: double>>, states long",
    )


@dataclass(frozen=True)
class FrequentGrams:
    """Trunk nodes as n-grams, each with its base and the summed gains of all its suffixes.

    The depth of this `trunk` is the maximum n-gram length, one more than the maximum context length.
    """

    trunk: Trunk
    base: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, trunk: Trunk, terms_df: DataFrame) -> "FrequentGrams":
        bases, node_gains = sum_per_node(
            terms_df.select(F.inline("frequent")), trunk, SUM_COLUMNS
        )
        states = np.flatnonzero(trunk.retained)
        node_gains[states] += np.log10(trunk.different[states] / trunk.totals[states])
        cum_gains = node_gains
        for _ in range(1, trunk.depth):
            cum_gains = node_gains + cum_gains[trunk.parents]
        return cls(
            Trunk(trunk.depth + 1, trunk.contexts, trunk.parents),
            bases[trunk.stems],
            cum_gains,
        )

    @property
    def lookup_layout(self) -> RecordLayout:
        """Layout of a lookup: the shortest non-trunk n-gram and its preceding tokens, nearest first."""
        return {"branch": "u8"} | {
            f"older_{lag}": "u4" for lag in range(1, self.trunk.depth)
        }

    def older_tokens(
        self, tokens: TokenBatch, positions: np.ndarray, nodes: np.ndarray
    ) -> FieldArrays:
        """Return the tokens preceding each branch key.

        Tokens beyond the maximum n-gram length are zeroed to improve compression.
        """
        hashes32 = tokens.stream.astype(np.uint32)
        lengths = self.trunk.depths.take(nodes) + 1
        positions, fields = positions - lengths, {}
        for lag in range(1, self.trunk.depth):
            positions -= 1
            fields[f"older_{lag}"] = hashes32.take(positions, mode="clip")
            fields[f"older_{lag}"] *= lengths <= self.trunk.depth - lag
        return fields


def lookup_terms(term_rows: pa.Table, lookups: FieldArrays, runs: Runs) -> FieldArrays:
    """Return `SUM_COLUMNS` totals and known-token counts per run of `lookups` against a bucket's terms."""
    terms = unpack_records(term_rows, TERM_LAYOUT | BASE_LAYOUT)
    num_runs = len(runs.sizes)
    ngram_index = pd.Index(terms["gram"])
    bases = np.zeros(len(terms["gram"]))
    bases[ngram_index.get_indexer(terms["word"])] = terms["base"]
    branches, *lagged_tokens = lookups.values()
    term_idx = ngram_index.get_indexer(branches)
    lookup_idx = np.flatnonzero(term_idx >= 0)
    term_idx = term_idx.take(lookup_idx)
    run_ids = runs.owner.take(lookup_idx)
    bases = bases.take(term_idx)
    sums = {
        "base": np.bincount(run_ids, bases, num_runs),
        "n_known": np.bincount(run_ids, bases > 0, num_runs),
        "gain": np.bincount(run_ids, terms["gain"].take(term_idx), num_runs),
    }
    for tokens in lagged_tokens:
        term_idx = ngram_index.get_indexer(
            splitmix64_finalize(terms["gram"].take(term_idx)) + tokens.take(lookup_idx)
        )
        hits = np.flatnonzero(term_idx >= 0)
        lookup_idx = lookup_idx.take(hits)
        term_idx = term_idx.take(hits)
        run_ids = run_ids.take(hits)
        sums["gain"] += np.bincount(run_ids, terms["gain"].take(term_idx), num_runs)
    return sums
