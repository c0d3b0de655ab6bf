"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end-of-text token per text.
Each tree node is a context of preceding tokens; its parent drops the oldest token. A context,
however rare, is retained if its next-token distribution diverges from its parent's. Each token is
scored in the state given by the longest retained suffix of the preceding text.

Distributions are smoothed over the retained suffixes of a state. Each token observed after a
context is discounted by one count, and that mass is redistributed according to the next shorter
state. The root uses add-one smoothing, with one extra entry for all unknown tokens. The divergence
test runs before pruning, so it smooths over all suffixes.

The tree is built in two parts (see `tree_trunk` and `tree_branches`) and stored as the additive
terms of `tree_terms`. Scoring a token requires a lookup in one bucket of these terms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm import routing, tasks
from therapyflow.llm.documents import select_id_and_text, replicate_rows
from therapyflow.llm.routing import (
    FieldArrays,
    Routes,
    run_in_waves,
    sample_for_hot_keys,
    unpack_records,
    layout_to_schema,
    pack_by_route,
)
from therapyflow.llm.text import Runs, splitmix64_finalize
from therapyflow.llm.tree_branches import grow_branches
from therapyflow.llm.tree_terms import (
    TERMS_SCHEMA,
    FrequentGrams,
    build_term_table,
    lookup_terms,
)
from therapyflow.llm.tree_trunk import (
    ROOT_NODE,
    TokenBatch,
    Trunk,
    fit_trunk,
    find_frequent_contexts,
    make_composite_keys,
    map_tokens,
    token_hashes,
)
from therapyflow.sources.files import COMMIT_MARKER, Location
from therapyflow.sources.scratch import scratch_scope

# Bytes of input text per bucket of counts or terms, or per route to a bucket.
ROUTE_BYTES = 12 * 2**20
BRANCH_BUCKETS_PER_ROUTE = 3
TRUNK_SHARE = 1e-5
SCORING_WAVES = 3
# `variant` is a hash of the text, with the lowest bit set when the id is null.
DOCUMENT_LAYOUT = {"doc_id": "i8", "variant": "i4"}
# Document keys are run-length encoded: one entry covers all consecutive `lookups` on a route.
LOOKUP_LAYOUT = {"visitor_id": "i8", "visitor_variant": "i4", "lookups": "u4"}
SUMS_LAYOUT = {
    "base": "f8",
    "gain": "f8",
    "n_tokens": "u4",
    "n_known": "u4",
    "ends": "u4",
}
RESPONSE_LAYOUT = DOCUMENT_LAYOUT | SUMS_LAYOUT
TOTALS_SCHEMA = f"doc_id long, variant int, {' double, '.join(SUMS_LAYOUT)} double"
SIZE_FIELDS = ["buckets", "train_tokens", "vocabulary", "states"]


def _find_branches(batch: pa.Array, trunk: Trunk) -> np.ndarray:
    tokens = TokenBatch(batch, trunk.depth)
    return trunk.descend(tokens, tokens.stops()[0])[1]


def _sum_frequent_ngrams(
    frequent: FrequentGrams, nodes: np.ndarray, doc_indices: np.ndarray, n_tokens: int
) -> FieldArrays:
    """Aggregate the `SUMS_LAYOUT` fields per text over the n-grams in the trunk.

    Entries beyond the first `n_tokens` are positions that follow an end-of-text token.
    """
    base_terms = frequent.base.take(nodes)
    num_docs = doc_indices.max() + 1
    return {
        "base": np.bincount(doc_indices, base_terms),
        "gain": np.bincount(doc_indices, frequent.gain.take(nodes)),
        "n_tokens": np.bincount(doc_indices[:n_tokens]),
        "n_known": np.bincount(doc_indices, base_terms > 0),
        "ends": np.bincount(doc_indices[n_tokens:], minlength=num_docs),
    }


def _build_lookup_requests(
    batch: pa.RecordBatch,
    tokens: TokenBatch,
    part: slice,
    frequent: FrequentGrams,
    routes: Routes,
) -> tasks.ColumnBatch:
    """Route a token slice's rare n-grams to their buckets for lookup.

    Frequent n-grams are summed locally, and their partial sums go to an arbitrary bucket.
    """
    positions, doc_indices = tokens.stops(part)
    nodes, branches = frequent.trunk.descend(tokens, positions)
    doc_ids, variants, salts = (
        batch[name].to_numpy() for name in [*DOCUMENT_LAYOUT, "salt"]
    )
    sums = _sum_frequent_ngrams(frequent, nodes, doc_indices, part.stop - part.start)
    docs_in_slice = np.flatnonzero(sums["n_tokens"])
    sums = {
        name: x[docs_in_slice]
        for name, x in (sums | {"doc_id": doc_ids, "variant": variants}).items()
    }
    partial_sums = pack_by_route(
        routing.hash_to_bucket(salts[docs_in_slice].view(np.uint64), routes.buckets),
        RESPONSE_LAYOUT,
        **sums,
    )

    sort_order, unique_routes, bounds = routing.group_by_route(
        routes.route(branches, salts.take(doc_indices) + positions)
    )
    doc_indices, positions, nodes, branches = (
        x.take(sort_order) for x in (doc_indices, positions, nodes, branches)
    )
    is_run_start = np.append(True, doc_indices[1:] != doc_indices[:-1])
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    lookup_runs = (
        doc_ids[doc_indices[run_starts]],
        variants[doc_indices[run_starts]],
        np.diff(run_starts, append=len(doc_indices)),
    )
    older_tokens = frequent.older_tokens(tokens, positions, nodes)
    requests = (
        {"route": unique_routes}
        | routing.pack_at_bounds(
            bounds, frequent.lookup_layout, branch=branches, **older_tokens
        )
        | routing.pack_at_bounds(
            run_starts.searchsorted(bounds),
            LOOKUP_LAYOUT,
            **dict(zip(LOOKUP_LAYOUT, lookup_runs)),
        )
    )
    return routing.union_parts(
        frequent.lookup_layout | LOOKUP_LAYOUT | RESPONSE_LAYOUT, requests, partial_sums
    )


def _document_keys(fields: FieldArrays) -> np.ndarray:
    return make_composite_keys(fields["doc_id"].view(np.uint64), fields["variant"])


def _sum_by_document(fields: FieldArrays) -> FieldArrays:
    group_ids, unique_keys = pd.factorize(_document_keys(fields))
    representative_rows = np.empty(len(unique_keys), np.intp)
    representative_rows[group_ids] = np.arange(len(group_ids))
    key_fields = {name: fields[name][representative_rows] for name in DOCUMENT_LAYOUT}
    return key_fields | {
        name: np.bincount(group_ids, fields[name]) for name in SUMS_LAYOUT
    }


def _build_lookup_responses(
    terms: pa.Table, rows: pa.Table, layout: routing.RecordLayout, num_groups: int
) -> tasks.ColumnBatch:
    """Sum one route's n-gram terms per document and hash-partition the sums into `num_groups`."""
    if not rows:
        return routing.empty_columns(RESPONSE_LAYOUT)
    *key_arrays, lookup_counts = unpack_records(rows, LOOKUP_LAYOUT).values()
    lookup_sums = dict.fromkeys(SUMS_LAYOUT, np.zeros_like(lookup_counts)) | dict(
        zip(DOCUMENT_LAYOUT, key_arrays)
    )
    lookup_sums |= lookup_terms(
        terms, unpack_records(rows, layout), Runs.of_sizes(lookup_counts)
    )
    partial_sums = unpack_records(rows, RESPONSE_LAYOUT)
    sums = _sum_by_document(
        {
            name: np.append(lookup_sums[name], partial_sums[name])
            for name in RESPONSE_LAYOUT
        }
    )
    return pack_by_route(
        routing.hash_to_bucket(splitmix64_finalize(_document_keys(sums)), num_groups),
        RESPONSE_LAYOUT,
        **sums,
    )


def _to_per_row_scores(totals: DataFrame, unknown: float) -> DataFrame:
    """Expand per-document totals into one score per input row.

    Duplicate rows were summed together. Each contributed one end-of-text token, so `ends` gives the
    number of rows to restore. Base terms are relative to `unknown`, the log probability of an
    out-of-vocabulary token.
    """
    row_sums = {name: F.col(name) / F.col("ends") for name in SUMS_LAYOUT}
    base_score = row_sums["base"] + unknown * row_sums["n_tokens"]
    return replicate_rows(totals, F.col("ends")).select(
        F.when(F.col("variant") % 2 == 0, F.col("doc_id")).alias("doc_id"),
        *[row_sums[name].cast("long").alias(name) for name in ("n_tokens", "n_known")],
        base_score.alias("base_score"),
        (base_score + row_sums["gain"]).alias("score"),
    )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained probabilistic suffix tree.

    `states` is the number of retained contexts, `train_tokens` the number of training tokens, and
    `vocabulary` the vocabulary size.
    """

    frequent: FrequentGrams
    terms: DataFrame
    buckets: int
    train_tokens: int
    vocabulary: int
    states: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        max_depth: int = 4,
        trunk_share: float = TRUNK_SHARE,
        min_divergence: float = 3.0,
    ) -> "SuffixTreeModel":
        """Train a model on every token of `docs`, including those in duplicate rows.

        A context of up to `max_depth` tokens is retained if its count times its divergence from its
        parent reaches `min_divergence` nats. Contexts that precede `trunk_share` of all tokens, or
        enough tokens to fill a bucket, form the trunk; this affects the execution plan but not the
        scores. With empty input, every token is unknown and has probability 1.
        """
        if max_depth < 1 or min_divergence <= 0:
            raise ValueError("max_depth and min_divergence must be positive")
        docs = select_id_and_text(docs).select("text")
        text_bytes = tasks.estimate_text_bytes(docs)
        num_buckets = tasks.compute_num_groups(
            docs.sparkSession, text_bytes, ROUTE_BYTES
        )
        num_branch_buckets = BRANCH_BUCKETS_PER_ROUTE * num_buckets
        min_share = min(trunk_share, 1 / num_branch_buckets)
        with scratch_scope() as keep:
            sample_df = sample_for_hot_keys(docs, text_bytes, min_share)
            trunk = find_frequent_contexts(sample_df, max_depth, min_share)
            token_routes = Routes.balanced(
                sample_df, token_hashes, num_buckets, num_buckets
            )
            trunk, counts = fit_trunk(docs, trunk, token_routes, min_divergence)
            branches = grow_branches(
                docs, trunk, counts, token_routes, num_branch_buckets, min_divergence
            )
            terms_df = build_term_table(
                trunk, counts, branches, token_routes, tasks.partition_count(docs)
            )
            terms_df = tasks.store(terms_df, "terms", keep)
        num_states = trunk.retained.sum() + (
            terms_df.agg(F.sum("states")).first()[0] or 0
        )
        sizes = map(
            int,
            (
                num_buckets,
                trunk.totals[ROOT_NODE],
                trunk.different[ROOT_NODE],
                num_states,
            ),
        )
        return cls(
            FrequentGrams.of(trunk, terms_df),
            terms_df.drop("frequent", "states"),
            *sizes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTreeModel":
        """Load a model written by `save`, collecting only the trunk to the driver.

        Fails if the directory has no commit marker.
        """
        model_dir = Location(spark, path)
        metadata = (model_dir / COMMIT_MARKER).read_note()
        nodes = spark.read.parquet(str(model_dir / "nodes")).toArrow().sort_by("node")
        contexts, parents, *sums = (
            column.to_numpy() for column in nodes.drop("node").columns
        )
        return cls(
            FrequentGrams(
                Trunk(metadata["longest_gram"], contexts.view(np.uint64), parents),
                *sums,
            ),
            spark.read.schema(TERMS_SCHEMA).parquet(str(model_dir / "terms")),
            *(metadata[name] for name in SIZE_FIELDS),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory so that later applications can score with it."""
        spark = self.terms.sparkSession
        trunk = self.frequent.trunk
        model_dir = Location(spark, path)
        self.terms.write.parquet(str(model_dir / "terms"))
        nodes = {
            "node": np.arange(len(trunk.parents)),
            "context": trunk.contexts.view(np.int64),
        }
        nodes |= {
            "parent": trunk.parents,
            "base": self.frequent.base,
            "gain": self.frequent.gain,
        }
        spark.createDataFrame(pa.table(nodes)).write.parquet(str(model_dir / "nodes"))
        sizes = {name: getattr(self, name) for name in SIZE_FIELDS}
        (model_dir / COMMIT_MARKER).write_note({"longest_gram": trunk.depth} | sizes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 text probabilities for each row.

        `n_known` counts in-vocabulary tokens. `score` uses the full tree and `base_score` only its
        root. A null or empty text contains just the end-of-text token. Duplicate rows, and rows
        with equal or null ids, each get their own result.
        """
        spark = docs.sparkSession
        layout = self.frequent.lookup_layout
        docs = select_id_and_text(docs)
        text_bytes = tasks.estimate_text_bytes(docs)
        num_groups = tasks.compute_num_groups(spark, text_bytes, ROUTE_BYTES)
        frequent_bc = spark.sparkContext.broadcast(self.frequent)
        # Balance routes on the scoring input, whose hot keys may have been rare in training.
        with scratch_scope():
            sample_df = sample_for_hot_keys(
                docs, text_bytes, min(TRUNK_SHARE, 1 / num_groups)
            )
            term_routes = Routes.balanced(
                sample_df,
                lambda texts: _find_branches(texts, frequent_bc.value.trunk),
                self.buckets,
                num_groups,
            )
        routes_bc = spark.sparkContext.broadcast(term_routes)
        variant = F.shiftleft(F.hash("text"), 1) + F.isnull("doc_id").cast("int")
        keyed_df = docs.withColumns(
            {"doc_id": F.zeroifnull("doc_id"), "variant": variant}
        )
        # Salt with the partition id to spread duplicate rows across routes.
        salt = F.xxhash64("doc_id", "variant", F.spark_partition_id())

        def score_wave(wave: int, num_waves: int, num_partitions: int) -> DataFrame:
            wave_df = keyed_df.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_waves)) == wave
            )
            requests_df = map_tokens(
                wave_df.withColumn("salt", salt),
                self.frequent.trunk.depth,
                lambda *args: _build_lookup_requests(
                    *args, frequent_bc.value, routes_bc.value
                ),
                layout | LOOKUP_LAYOUT | RESPONSE_LAYOUT,
            )
            responses_df = tasks.map_cogroups(
                (term_routes.serve(self.terms), requests_df),
                "route",
                num_partitions,
                lambda terms, requests: _build_lookup_responses(
                    terms, requests, layout, num_groups
                ),
                layout_to_schema(RESPONSE_LAYOUT),
            )
            return tasks.map_groups(
                responses_df,
                "route",
                num_partitions,
                lambda responses: _sum_by_document(
                    unpack_records(responses, RESPONSE_LAYOUT)
                ),
                TOTALS_SCHEMA,
            )

        totals_df = run_in_waves(docs, num_groups, SCORING_WAVES, "scores", score_wave)
        return _to_per_row_scores(
            totals_df, -math.log10(self.train_tokens + self.vocabulary + 1)
        )
