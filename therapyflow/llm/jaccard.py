"""Exact Jaccard self-join on word n-grams using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Two similar sets must share a shingle in their prefixes (the rarest few shingles of each), so sets
are joined on prefix shingles only. The join applies the length, positional and suffix filters, and
each remaining candidate pair is verified once. Identical sets are deduplicated before the join.

A posting pairs a prefix shingle with an `entry`: the set id, the set size, the number of shingles
from this one onward (`rest`), and the parity of their count in each of 256 hash buckets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.components import connected_components
from therapyflow.llm.shingles import build_frequency_ordered_sets
from therapyflow.llm.survivors import deduplicate_by_verdicts
from therapyflow.llm.text import Runs
from therapyflow.operators.skew import salted_join

PAIR_COLUMNS = ["left_id", "right_id"]
PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
ENTRY_COLUMNS = ["set_id", "size", "rest", *PARITY_COLUMNS]
# Postings per block on each side when comparing the postings of a frequent shingle.
BLOCK_POSTINGS = 2048
# Number of shingles between the pivots that partition two suffixes during verification.
PIVOT_STEP = 16


def _postings(sets: pa.RecordBatch, min_percent: int) -> tasks.ColumnBatch:
    (shingles,) = tasks.flatten_list_columns(sets, "shared")
    shared = Runs.of_sizes(pc.list_value_length(sets["shared"]).to_numpy())
    sizes = sets["n_shingles"].to_numpy()
    min_overlap = -(-min_percent * sizes // 100)
    prefixes = Runs.of_sizes(shared.sizes - min_overlap + 1)
    starts = shared.bounds[prefixes.owner] + prefixes.place
    ends = shared.bounds[prefixes.owner + 1]
    columns = {
        "shingle": shingles[starts],
        "set_id": sets["set_id"].take(prefixes.owner),
        "size": sizes[prefixes.owner],
        "rest": ends - starts,
    }
    buckets = shingles.astype(np.uint8)
    for word, name in enumerate(PARITY_COLUMNS):
        parities = np.zeros(len(buckets) + 1, np.int64)
        np.bitwise_xor.accumulate(
            np.int64(buckets // 64 == word) << buckets % 64, out=parities[1:]
        )
        columns[name] = parities[ends] ^ parities[starts]
    return columns


def _is_candidate_pair(left: Column, right: Column, min_percent: int) -> Column:
    """Apply the length, positional and suffix filters, valid at a pair's first common shingle."""
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in PARITY_COLUMNS
    )
    length_bound = F.least(left["size"], right["size"])
    position_bound = F.least(left["rest"], right["rest"])
    suffix_bound = (left["rest"] + right["rest"] - hamming_distance) / 2
    max_overlap = F.least(length_bound, position_bound, suffix_bound)
    return max_overlap * (100 + min_percent) >= min_percent * (
        left["size"] + right["size"]
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.searchsorted(left) != right.searchsorted(left, "right")
    )


def _suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted suffixes.

    Both are split at the same pivots. Each pair of segments overlaps by at most the smaller size.
    """
    pivots = left[PIVOT_STEP::PIVOT_STEP]
    boundaries = [
        np.concatenate([[0], side.searchsorted(pivots), [len(side)]])
        for side in (left, right)
    ]
    return np.diff(boundaries).min(axis=0).sum()


def _compute_overlap(left: np.ndarray, right: np.ndarray, needed: int) -> int:
    """Count the common shingles, returning 0 early if the upper bound is below `needed`."""
    prefix_end = min(left[-needed], right[-needed])
    left_split, right_split = (
        side.searchsorted(prefix_end, "right") for side in (left, right)
    )
    prefix_overlap = _intersection_size(left[:left_split], right[:right_split])
    suffixes = left[left_split:], right[right_split:]
    return (
        prefix_overlap + _intersection_size(*suffixes)
        if prefix_overlap + _suffix_overlap_bound(*suffixes) >= needed
        else 0
    )


def _verify_candidate_pairs(
    pairs: pa.RecordBatch, min_percent: int
) -> tasks.ColumnBatch:
    total_sizes = pairs["left_size"].to_numpy() + pairs["right_size"].to_numpy()
    min_overlaps = -(-min_percent * total_sizes // (100 + min_percent))
    left_sets, right_sets = (
        (row.values.to_numpy() for row in pairs[side]) for side in ("left", "right")
    )
    overlaps = np.fromiter(
        map(_compute_overlap, left_sets, right_sets, min_overlaps), np.int64
    )
    is_match = overlaps >= min_overlaps
    ids = {name: pairs[name].filter(is_match) for name in PAIR_COLUMNS}
    return ids | {"similarity": (overlaps / (total_sizes - overlaps))[is_match]}


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered = rows.select(
        F.least(left_col, right_col), F.greatest(left_col, right_col)
    ).toDF(*PAIR_COLUMNS)
    return ordered.filter(F.col("left_id") != F.col("right_id")).distinct()


class JaccardJoin:
    """Self-join that links documents with a Jaccard similarity of at least `min_percent` percent.

    Shingles have `shingle_words` words and are compared by hash, with ASCII letters lowercased. A
    shorter text forms a single shingle. A null text, or one without words, has an empty set and
    matches nothing. Every row is a separate document: duplicate rows match each other and each
    produces an output row. Null ids sort last.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
    ) -> None:
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity a percentage from 1 to 100"
            )
        self._min_percent = min_percent
        self._rows = tasks.store(
            build_frequency_ordered_sets(docs, shingle_words, min_percent), "shingles"
        )
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
        sets = (
            self._rows.filter(F.col("set_hash").isNotNull())
            .groupBy("set_hash", "n_shingles")
            .agg(
                F.first("shared", ignorenulls=True).alias("shared"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        self._sets = tasks.store(
            sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative_id` for each row.

        The representative is the smallest id among the documents with the same shingle set.
        """
        rows = self._rows_with(self._sets.select("set_hash", "first"))
        representative = F.coalesce("first.doc_id", "doc_id").alias("representative_id")
        return rows.select("doc_id", "n_shingles", representative)

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` for each matching pair of representatives.

        A near-duplicate cluster has quadratically many pairs; `components` skips most of them.
        """
        links = self._all_links()
        for id_col in PAIR_COLUMNS:
            ids = self._sets.select("set_id", "first.doc_id").toDF(
                id_col, f"{id_col}_doc"
            )
            links = salted_join(links, ids, [id_col])
        ids = F.array_sort(F.array("left_id_doc", "right_id_doc"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches."""
        links = tasks.store(self._all_links().select(PAIR_COLUMNS), "links")
        directed_links = links.union(links.select(PAIR_COLUMNS[::-1])).toDF(
            "set_id", "partner"
        )
        copy_counts = self._sets.select(F.col("set_id").alias("partner"), "copies")
        neighbors = salted_join(directed_links, copy_counts, ["partner"]).groupBy(
            "set_id"
        )
        set_counts = self._sets.join(
            neighbors.agg(F.sum("copies").alias("others")), "set_id", "left"
        )
        n_links = (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links")
        rows = self._rows_with(set_counts.select("set_hash", n_links))
        return rows.select("doc_id", F.zeroifnull("n_links").alias("n_links"))

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each row.

        The component id is the smallest document id in the row's connected component.
        """
        component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._rows_with(self._component_firsts()).select(
            "doc_id", "n_shingles", component
        )

    def verdicts(self) -> DataFrame:
        """Return each row's `doc_id`, `text_hash` and `kept`, true for a component's smallest id."""
        is_representative = F.col("first").dropFields("lacks_id") == F.struct(
            "doc_id", "text_hash"
        )
        is_kept = (F.isnull("first") | is_representative).alias("kept")
        return self._rows_with(self._component_firsts()).select(
            "doc_id", "text_hash", is_kept
        )

    def _rows_with(self, set_attributes: DataFrame) -> DataFrame:
        rows = self._rows.drop("shared")
        has_set_hash = F.col("set_hash").isNotNull()
        joined = salted_join(rows.filter(has_set_hash), set_attributes, ["set_hash"])
        return joined.unionByName(rows.filter(~has_set_hash), allowMissingColumns=True)

    def _component_firsts(self) -> DataFrame:
        labels = connected_components(self._spanning_links())
        sets = self._labelled(
            self._sets.select("set_id", "set_hash", "first"), labels, "set_id"
        )
        representatives = sets.groupBy("component").agg(F.min("first").alias("first"))
        return salted_join(sets.drop("first"), representatives, ["component"]).select(
            "set_hash", "first"
        )

    def _spanning_links(self) -> DataFrame:
        """Return a reduced set of links with the same connected components as the full graph.

        Each set is first compared with the hub of each of its prefix shingles, which connects a
        near-duplicate cluster in linear time. The full join then skips only the pairs that are
        already connected or verified.
        """
        postings = self._postings()
        hub_pairs = tasks.store(
            _distinct_pairs(postings.filter("near_hub"), "set_id", "hub_id"),
            "candidates",
        )
        labels = connected_components(self._verified(hub_pairs))
        with_hub_labels = self._labelled(postings, labels, "hub_id").withColumnRenamed(
            "component", "inside"
        )
        labelled = self._labelled(with_hub_labels, labels, "set_id")
        outside_hub_component = F.col("component") != F.col("inside")
        remaining_pairs = self._candidates(labelled, outside_hub_component).join(
            hub_pairs, PAIR_COLUMNS, "left_anti"
        )
        additional_links = self._verified(tasks.store(remaining_pairs, "candidates"))
        return labels.toDF(*PAIR_COLUMNS).unionByName(
            additional_links.select(PAIR_COLUMNS)
        )

    def _all_links(self) -> DataFrame:
        postings = self._postings().withColumn("component", F.col("set_id"))
        return self._verified(
            tasks.store(self._candidates(postings, F.lit(True)), "candidates")
        )

    def _postings(self) -> DataFrame:
        """Return the postings of shingles found in multiple prefixes, with each shingle's hub.

        The hub is the set with the smallest fraction of rarer shingles. Among near-duplicates,
        this is the least edited one.
        """
        schema = ", ".join(f"{name} long" for name in ["shingle", *ENTRY_COLUMNS])
        sets = self._sets.select("set_id", "n_shingles", "shared")
        flat_postings = tasks.map_batches(
            sets, partial(_postings, min_percent=self._min_percent), schema
        )
        postings = flat_postings.select(
            "shingle", "set_id", F.struct(*ENTRY_COLUMNS).alias("entry")
        )
        entry, hub = F.col("entry"), F.col("hub")
        hubs = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.max(F.struct(entry["rest"] / entry["size"], entry))["entry"].alias("hub"),
        )
        with_hub = salted_join(
            postings, hubs.filter(F.col("holders") > 1), ["shingle"]
        ).withColumns(
            {
                "hub_id": hub["set_id"],
                "near_hub": _is_candidate_pair(entry, hub, self._min_percent),
            }
        )
        return tasks.store(with_hub.drop("hub"), "postings")

    def _candidates(self, postings: DataFrame, is_probe: Column) -> DataFrame:
        """Return cross-component pairs that pass the filters and include an `is_probe` posting.

        Each shingle's comparisons are split into a grid of blocks, each with its own join key.
        """
        postings = postings.select(
            "shingle", "holders", "entry", "component", is_probe.alias("out")
        )
        probe_counts = (
            postings.filter("out")
            .groupBy("shingle")
            .agg(F.count("*").alias("outsiders"))
        )
        candidate_postings = tasks.store(
            salted_join(postings, probe_counts, ["shingle"]), "postings"
        )

        def with_block_keys(
            df: DataFrame, alias: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            num_blocks = {
                name: F.ceil(F.col(name) / BLOCK_POSTINGS)
                for name in (count_col, other_count_col)
            }
            return df.select(
                "shingle",
                F.pmod(F.xxhash64("entry.set_id"), num_blocks[count_col]).alias(
                    f"{count_col}_block"
                ),
                F.explode(F.sequence(F.lit(0), num_blocks[other_count_col] - 1)).alias(
                    f"{other_count_col}_block"
                ),
                F.struct("entry.*", "component", "out").alias(alias),
            )

        left, right = F.col("left"), F.col("right")
        joined = with_block_keys(
            candidate_postings.filter("out"), "left", "outsiders", "holders"
        ).join(
            with_block_keys(candidate_postings, "right", "holders", "outsiders"),
            ["shingle", "outsiders_block", "holders_block"],
        )
        candidates = joined.filter(
            (left["component"] != right["component"])
            & (~right["out"] | (left["set_id"] < right["set_id"]))
            & _is_candidate_pair(left, right, self._min_percent)
        )
        return _distinct_pairs(candidates, "left.set_id", "right.set_id")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.select("set_id", "n_shingles", "shared")
        for side in ("left", "right"):
            join_key = f"{side}_id"
            pairs = salted_join(
                pairs, sets.toDF(join_key, f"{side}_size", side), [join_key]
            )
        verify = partial(_verify_candidate_pairs, min_percent=self._min_percent)
        return tasks.map_batches(
            pairs, verify, "left_id long, right_id long, similarity double"
        )

    @staticmethod
    def _labelled(rows: DataFrame, labels: DataFrame, node: str) -> DataFrame:
        joined = salted_join(
            rows, labels.withColumnRenamed("node", node), [node], "left"
        )
        return joined.withColumn("component", F.coalesce("component", node))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates.

    Rows with the same id and text are treated as one row.
    """
    return deduplicate_by_verdicts(
        docs, JaccardJoin(docs, shingle_words, min_percent).verdicts()
    )
