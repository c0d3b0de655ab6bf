"""Exact top-k maximum inner product search over buckets of vectors with similar norms.

Follows Teflioudi, Gemulla and Mykytiuk (2015). A query's floor is its current k-th best score.
Dividing the floor by the query's norm and a bucket's largest norm gives the minimum cosine
similarity that a vector in that bucket needs. Above 1, this local threshold prunes the bucket and
all buckets with smaller norms. A high threshold restricts each coordinate of a normalized vector to
a narrow range, while a low one only imposes a minimum norm. Remaining candidates are scored exactly.

Vectors are sharded by descending norm and searched in waves of shards, so that floors from
high-norm vectors prune the low-norm ones. Each task searches one shard for one block of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from therapyflow.llm import tasks
from therapyflow.llm.text import Runs
from therapyflow.llm.vectors import to_padded_matrix, l2_norm, max_dimension
from therapyflow.sources.files import COMMIT_MARKER, Location
from therapyflow.sources.schemas import empty_dataframe
from therapyflow.sources.scratch import scratch_scope

SHARD_BYTES = 32 * 2**20
BLOCK_BYTES = 16 * 2**20
# Growth factor for the number of shards per wave, and the cap on tasks per core in a wave.
WAVE_GROWTH, WAVE_TASKS = 16, 64
# A bucket ends where norms drop below this fraction of its largest, subject to these size limits.
BUCKET_RATIO = 0.9
MIN_BUCKET = 32
MAX_BUCKET = 2048
QUERY_BATCH_SIZE = 512
# Try coordinate pruning above this local threshold, on this many of a query's largest coordinates.
MIN_COSINE, FOCUS_COORDINATES = 0.5, 4
# Cost of gathering one vector from a bucket, relative to scoring it in a matrix product.
GATHER_COST_FACTOR = 4
# All bounds are relaxed by this much, so that rounding errors never prune a valid candidate.
BOUND_TOLERANCE = 1e-7
INT64_MAX = 2**63 - 1

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[rows], self.lengths[rows], self.entries[rows])

    @cached_property
    def directions(self) -> np.ndarray:
        return (
            self.entries.astype(float)
            / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        )

    @cached_property
    def by_coordinate(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices sorted by each coordinate in turn, with keys `4 * coordinate + value`."""
        rows = np.argsort(self.directions.T)
        values = np.take_along_axis(self.directions.T, rows, axis=1)
        return rows.ravel(), (values + 4 * np.arange(len(rows))[:, None]).ravel()

    def buckets(self) -> Iterator["_Vectors"]:
        """Bucket vectors sorted by descending norm. Buckets start small to raise floors early."""
        start, neg_norms = 0, -self.lengths
        while start < len(neg_norms):
            num_similar = (
                neg_norms.searchsorted(BUCKET_RATIO * neg_norms[start], "right") - start
            )
            size = max(MIN_BUCKET, min(num_similar, start, MAX_BUCKET))
            yield self[start : start + size]
            start += size


class _TopKBuffer:
    """Running top-k matches per query. All k slots start at the floor from earlier waves."""

    def __init__(self, floors: np.ndarray, floor_ids: np.ndarray, k: int) -> None:
        self._start = floors[:, None], floor_ids[:, None]
        self.scores, self.ids = (np.repeat(column, k, axis=1) for column in self._start)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        floors = self.scores[rows, -1]
        k = self.scores.shape[1]
        is_better = (scores > floors) | (
            (scores == floors) & (ids < self.ids[rows, -1])
        )
        updated_rows = np.unique(rows[is_better])
        rows = np.append(rows[is_better], np.repeat(updated_rows, k))
        ids = np.append(ids[is_better], self.ids[updated_rows])
        scores = np.append(
            scores[is_better].astype(floors.dtype), self.scores[updated_rows]
        )
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            rows[order].searchsorted(updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def found(self) -> Matches:
        is_new = (self.scores != self._start[0]) | (self.ids != self._start[1])
        return np.nonzero(is_new)[0], self.ids[is_new], self.scores[is_new]


def _clip_to_int64(products: np.ndarray) -> np.ndarray:
    is_unbounded = products.dtype == object
    return (
        products.clip(-INT64_MAX, INT64_MAX).astype(np.int64)
        if is_unbounded
        else products
    )


def _coordinate_candidates(
    asking: _Vectors, bucket: _Vectors, cosines: np.ndarray, long_enough: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of queries better pruned by coordinate than by norm, and their candidate pairs.

    If a vector is within a given angle of a query, their angles to any axis differ by at most that
    angle. A vector within the resulting coordinate ranges remains a candidate only if its norm is
    large enough to reach the floor, assuming it aligns with the query in all other coordinates.
    """
    focus_dims = np.argsort(-np.abs(asking.directions))[:, :FOCUS_COORDINATES]
    query_coords = np.take_along_axis(asking.directions, focus_dims, axis=1)
    axis_angles = np.arccos(query_coords.clip(-1, 1))
    max_angles = np.arccos(cosines)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - BOUND_TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + BOUND_TOLERANCE
    sorted_rows, keys = bucket.by_coordinate
    starts, stops = (
        keys.searchsorted(4 * focus_dims[:, 0] + bound[:, 0])
        for bound in (lower, upper)
    )
    use_coord_pruning = GATHER_COST_FACTOR * (stops - starts) < long_enough
    runs = Runs.of_sizes((stops - starts) * use_coord_pruning)
    query_idx = runs.owner
    vec_idx = sorted_rows[starts[runs.owner] + runs.place]
    coords = bucket.directions[vec_idx[:, None], focus_dims[query_idx]]
    is_candidate = (vec_idx < long_enough[query_idx]) & (
        (lower[query_idx] <= coords) & (coords <= upper[query_idx])
    ).all(1)
    query_idx = query_idx[is_candidate]
    vec_idx = vec_idx[is_candidate]
    coords = coords[is_candidate]
    max_cosines = (
        (coords * query_coords[query_idx]).sum(1)
        + _residual_norms(query_coords)[query_idx] * _residual_norms(coords)
        + BOUND_TOLERANCE
    )
    is_candidate = (
        max_cosines * bucket.lengths[vec_idx] >= cosines[query_idx] * bucket.lengths[0]
    )
    return use_coord_pruning, query_idx[is_candidate], vec_idx[is_candidate]


def _residual_norms(coordinates: np.ndarray) -> np.ndarray:
    """Return the norms of unit vectors after excluding the given `coordinates`."""
    return np.sqrt((1 - np.square(coordinates).sum(1)).clip(0))


def _bucket_matches(
    asking: _Vectors, floors: np.ndarray, bucket: _Vectors
) -> Iterator[Matches]:
    """Yield query indices, vector indices and scores for at least all pairs that reach a floor."""
    min_norms = _min_required_norms(floors, asking.lengths)
    candidate_counts = (-bucket.lengths).searchsorted(-min_norms, "right")
    use_norm_pruning = np.ones(len(floors), bool)
    selective_idx = np.flatnonzero(min_norms > MIN_COSINE * bucket.lengths[0])
    if len(selective_idx):
        cosines = min_norms[selective_idx] / bucket.lengths[0]
        use_coord_pruning, *pairs = _coordinate_candidates(
            asking[selective_idx], bucket, cosines, candidate_counts[selective_idx]
        )
        use_norm_pruning[selective_idx[use_coord_pruning]] = False
        for start, stop in tasks.slice_by_bytes(
            np.full(len(pairs[0]), bucket.entries[0].nbytes)
        ):
            query_idx = selective_idx[pairs[0][start:stop]]
            vec_idx = pairs[1][start:stop]
            yield query_idx, vec_idx, _clip_to_int64(
                (asking.entries[query_idx] * bucket.entries[vec_idx]).sum(1)
            )
    remaining_idx = np.flatnonzero(use_norm_pruning)
    candidates = bucket.entries[: candidate_counts[remaining_idx].max(initial=0)]
    products = _clip_to_int64(asking.entries[remaining_idx] @ candidates.T)
    query_idx, vec_idx = np.nonzero(products >= floors[remaining_idx, None])
    yield remaining_idx[query_idx], vec_idx, products[query_idx, vec_idx]


def _min_required_norms(floors: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm a vector needs to reach each query's floor, given a cosine of 1."""
    return (
        (1 - BOUND_TOLERANCE)
        * floors.clip(0)
        / np.where(query_norms > 0, query_norms, np.inf)
    )


def _search_shard(
    asked: pa.Table, shard: pa.Table, k: int, is_integral: bool, skip_own: bool
) -> tasks.ColumnBatch:
    """Return each query's top-k matches in one shard, limited to those that beat its floor."""
    if not asked or not shard:
        return dict.fromkeys(["query", "query_id", "vec_id", "score"], [])
    tables = asked, shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    ids, norms = (
        [table[name].to_numpy() for table in tables] for name in ("vec_id", "length")
    )
    # Integer products are exact in float64 up to 2**53. Larger ones need Python ints.
    dtype = object if is_integral and norms[0].max() * norms[1].max() > 2**52 else float
    num_dims = max_dimension(*(table["vector"] for table in tables))
    matrices = (
        to_padded_matrix(table["vector"], num_dims).astype(dtype) for table in tables
    )
    queries, vectors = map(_Vectors, ids, norms, matrices)

    floors = asked["floor"].fill_null(-INT64_MAX if is_integral else -np.inf).to_numpy()
    top_k = _TopKBuffer(floors, asked["floor_id"].fill_null(INT64_MAX).to_numpy(), k)
    for bucket in vectors.buckets():
        min_norms = _min_required_norms(top_k.scores[:, -1], queries.lengths)
        # Batch queries with similar minimum norms, since they scan a similar prefix of the bucket.
        active_idx = np.argsort(min_norms)[
            : np.count_nonzero(min_norms <= bucket.lengths[0])
        ]
        for start in range(0, len(active_idx), QUERY_BATCH_SIZE):
            batch_rows = active_idx[start : start + QUERY_BATCH_SIZE]
            query_batch = queries[batch_rows]
            for query_idx, vec_idx, scores in _bucket_matches(
                query_batch, top_k.scores[batch_rows, -1], bucket
            ):
                is_eligible = (bucket.ids[vec_idx] != query_batch.ids[query_idx]) | (
                    not skip_own
                )
                top_k.offer(
                    batch_rows[query_idx[is_eligible]],
                    bucket.ids[vec_idx[is_eligible]],
                    scores[is_eligible],
                )
    query_idx, vec_ids, scores = top_k.found()
    query_columns = {
        "query": asked["query"].take(query_idx),
        "query_id": queries.ids[query_idx],
    }
    return query_columns | {"vec_id": vec_ids, "score": scores}


def _has_integral_elements(rows: DataFrame, column: str = "vector") -> bool:
    return isinstance(rows.schema[column].dataType.elementType, IntegralType)


def _materialize_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Materialize valid rows, so the `row` ids distinguishing duplicates are stable across reads."""
    element_type = "long" if _has_integral_elements(rows, vector_column) else "double"
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
        l2_norm(F.col(vector_column)).alias("length"),
        F.monotonically_increasing_id().alias("row"),
    )
    return tasks.store(vectors_df.dropna(), "vectors")


def _count_partitions(
    rows: DataFrame, partition_bytes: int, extra_bytes: int = 0
) -> int:
    row_bytes = (
        8 * F.size("vector").cast("long") + tasks.ROW_OVERHEAD_BYTES + extra_bytes
    )
    return -(-(rows.agg(F.sum(row_bytes)).first()[0] or 0) // partition_bytes)


def _explode_cell_ids(first: Column, last: Column, step: int) -> Column:
    return F.explode(F.sequence(first, last, F.lit(step).cast("long")))


@dataclass(frozen=True)
class NormIndex:
    """Vectors range-partitioned into `shards` of bounded size, with the largest norms in shard 0.

    Rows with a null id or vector, or with a null or non-finite element, are dropped from both the
    index and the queries. Vectors with fewer dimensions are zero-padded. All other rows are kept,
    including duplicates, which are distributed across shards like any other rows.
    """

    vectors: DataFrame
    shards: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "NormIndex":
        with scratch_scope() as keep:
            valid_df = _materialize_valid_vectors(rows, id_column, vector_column)
            num_cores = rows.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(num_cores, _count_partitions(valid_df, SHARD_BYTES))
            partitioned_df = valid_df.repartitionByRange(
                num_partitions, F.desc("length"), "vec_id", "row"
            ).drop("row")
            shard_id = F.spark_partition_id().cast("long")
            vectors_df = keep(partitioned_df.withColumn("shard", shard_id), "shards")
        return cls(vectors_df, vectors_df.agg(F.max("shard") + 1).first()[0] or 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormIndex":
        """Load an index written by `save`. Fails if the commit marker is missing."""
        folder = Location(spark, path)
        num_shards = (folder / COMMIT_MARKER).read_note()["shards"]
        return cls(spark.read.parquet(str(folder / "vectors")), num_shards)

    def save(self, path: str) -> None:
        """Write the index to a new folder, so that later searches need not sort it again."""
        folder = Location(self.vectors.sparkSession, path)
        self.vectors.write.parquet(str(folder / "vectors"))
        (folder / COMMIT_MARKER).write_note({"shards": self.shards})

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return the top `k` matches per query row: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the inner product, and ties go to the smaller id. With `skip_own`, vectors with
        the query's id are excluded. A query with fewer than `k` candidates returns all of them.
        Integer vectors produce exact integer scores, clipped to the int64 range; others produce
        doubles.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        max_tasks = WAVE_TASKS * spark.sparkContext.defaultParallelism
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        with scratch_scope() as keep:
            queries = _materialize_valid_vectors(
                queries, id_column, vector_column
            ).withColumnRenamed("row", "query")
            is_integral = _has_integral_elements(queries) and _has_integral_elements(
                self.vectors
            )
            schema = "query long, query_id long, vec_id long, score "
            schema += "long" if is_integral else "double"
            search_shard = partial(
                _search_shard, k=k, is_integral=is_integral, skip_own=skip_own
            )
            top_k_df, first_shard, wave_size = (
                empty_dataframe(spark, f"{schema}, rank int"),
                0,
                1,
            )
            while first_shard < self.shards:
                active_queries = self._still_open(
                    queries, top_k_df.filter(F.col("rank") == k), first_shard
                )
                if not (
                    num_blocks := _count_partitions(
                        active_queries, BLOCK_BYTES, extra_bytes=16 * k
                    )
                ):
                    break
                wave_size = min(
                    wave_size,
                    self.shards - first_shard,
                    max(1, max_tasks // num_blocks),
                )
                grid_dfs = self._grid(
                    active_queries, num_blocks, first_shard, first_shard + wave_size - 1
                )
                matches_df = tasks.map_cogroups(
                    grid_dfs, "cell", wave_size * num_blocks, search_shard, schema
                )
                ranked_df = (
                    top_k_df.drop("rank")
                    .unionByName(matches_df)
                    .withColumn("rank", rank)
                )
                top_k_df = tasks.store(ranked_df.filter(F.col("rank") <= k), "leaders")
                first_shard, wave_size = (
                    first_shard + wave_size,
                    wave_size * WAVE_GROWTH,
                )
            return keep(top_k_df.select("query_id", "rank", "vec_id", "score"), "top-k")

    def _still_open(
        self, queries: DataFrame, kth_matches: DataFrame, shard: int
    ) -> DataFrame:
        """Return the queries whose `floor` could still be reached in `shard` or a later shard."""
        max_norm = (
            self.vectors.filter(F.col("shard") >= shard).agg(F.max("length")).first()[0]
        )
        floors_df = kth_matches.selectExpr(
            "query", "score AS floor", "vec_id AS floor_id"
        )
        can_reach_floor = (1 - BOUND_TOLERANCE) * F.col("floor") <= F.col(
            "length"
        ) * max_norm
        return queries.join(floors_df, "query", "left").filter(
            F.isnull("floor") | can_reach_floor
        )

    def _grid(
        self, queries: DataFrame, num_blocks: int, first: int, last: int
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate queries and vectors by `cell`, a cogroup key per (query block, shard) pair."""
        block_id = F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        first_cell = F.col("shard") * num_blocks
        query_cells = _explode_cell_ids(
            block_id + first * num_blocks, block_id + last * num_blocks, num_blocks
        )
        vectors_df = self.vectors.filter(F.col("shard").between(first, last))
        return (
            queries.withColumn("cell", query_cells),
            vectors_df.withColumn(
                "cell", _explode_cell_ids(first_cell, first_cell + num_blocks - 1, 1)
            ),
        )
