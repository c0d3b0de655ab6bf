"""Batched shuffles for large numbers of small records, such as one per corpus token.

A layout maps record field names to numpy dtypes. All records that a batch sends to the same route
(shuffle key) are packed into one row with a binary value per field, so Spark shuffles few rows and
never deserializes the records. Each route maps to a bucket of a stored table, and hot buckets are
replicated across several routes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.operators.frames import union_all

RecordLayout = dict[str, str]
FieldArrays = dict[str, np.ndarray]

# Samples are sized so that a key hot enough to overload a task is expected this many times.
SAMPLE_HITS = 32
BYTES_PER_TOKEN = 8
MAX_HOT_BUCKETS = 2**18


def layout_to_schema(layout: RecordLayout, key: str = "route") -> str:
    return ", ".join([f"{key} long", *(f"{name} binary" for name in layout)])


def pack_at_bounds(
    bounds: np.ndarray, layout: RecordLayout, **fields: np.ndarray
) -> tasks.ColumnBatch:
    """Pack records already sorted by output row, splitting them at `bounds` without copying."""
    columns = {}
    for name, dtype in layout.items():
        values = fields[name].astype(dtype, copy=False)
        buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
    return columns


def pack_by_route(
    routes: np.ndarray, layout: RecordLayout, **fields: np.ndarray
) -> tasks.ColumnBatch:
    """Pack records into one row per route, preserving order. `routes` must be non-negative."""
    sort_order, unique_routes, bounds = group_by_route(routes)
    return {"route": unique_routes} | pack_at_bounds(
        bounds, layout, **{name: fields[name].take(sort_order) for name in layout}
    )


def group_by_route(routes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by route, the distinct routes, and their group boundaries."""
    routes = routes.astype(np.min_scalar_type(routes.max(initial=0)))
    sort_order = np.argsort(routes, kind="stable")
    routes = routes.take(sort_order)
    starts = np.flatnonzero(np.append(len(routes) > 0, routes[1:] != routes[:-1]))
    return sort_order, routes[starts].astype(np.int64), np.append(starts, len(routes))


def pack_single_row(
    selection: np.ndarray, layout: RecordLayout, **fields: np.ndarray
) -> tasks.ColumnBatch:
    """Pack the selected records into a single row."""
    return {
        name: [fields[name][selection].astype(dtype).tobytes()]
        for name, dtype in layout.items()
    }


def empty_columns(layout: RecordLayout, key: str = "route") -> tasks.ColumnBatch:
    return dict.fromkeys([key, *layout], [])


def union_parts(layout: RecordLayout, *parts: tasks.ColumnBatch) -> tasks.ColumnBatch:
    """Union batches of different record types, filling missing fields with empty binary values."""
    empty = pa.scalar(b"", pa.large_binary())
    padded_parts = [
        dict.fromkeys(layout, pa.repeat(empty, len(part["route"]))) | part
        for part in parts
    ]
    return {
        name: pa.chunked_array([part[name] for part in padded_parts])
        for name in ["route", *layout]
    }


def unpack_records(table: pa.Table, layout: RecordLayout) -> FieldArrays:
    """Unpack `table` into one concatenated array per field. The arrays must not be modified."""
    fields = {}
    for name, dtype in layout.items():
        buffers = [tasks.concat_binary_values(chunk) for chunk in table[name].chunks]
        fields[name] = np.frombuffer(
            buffers[0] if len(buffers) == 1 else b"".join(buffers), dtype
        )
    return fields


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets using their upper 32 bits, avoiding division."""
    bucket_ids = hashes >> 32
    bucket_ids *= buckets
    bucket_ids >>= 32
    return bucket_ids.view(np.int64)


def sample_for_hot_keys(
    docs: DataFrame, text_bytes: int, min_share: float
) -> DataFrame:
    """Sample enough of `docs` to detect keys that account for `min_share` of all tokens.

    As with range partitioning, the sample affects how work is distributed but not the result.
    """
    fraction = min(1.0, SAMPLE_HITS * BYTES_PER_TOKEN / min_share / max(text_bytes, 1))
    return tasks.store(
        docs.select("text").sample(fraction, seed=0).hint("rebalance"), "sample"
    )


@dataclass(frozen=True)
class Routes:
    """Routing table in which bucket b is served by routes b, b + `buckets` and so on.

    `copies` holds the replica count of each hot bucket in `busy`, followed by the default count
    for all other buckets.
    """

    buckets: int
    busy: np.ndarray
    copies: np.ndarray

    @classmethod
    def balanced(
        cls,
        sample_df: DataFrame,
        key_fn: Callable[[pa.Array], np.ndarray],
        buckets: int,
        routes: int,
    ) -> "Routes":
        """Build about `routes` routes that evenly distribute the keys found in `sample_df`."""

        def count_bucket_loads(batch: pa.RecordBatch) -> tasks.ColumnBatch:
            bucket_counts = np.unique(
                hash_to_bucket(key_fn(batch["text"]), buckets), return_counts=True
            )
            return dict(zip(["bucket", "load"], bucket_counts))

        batch_loads_df = tasks.map_texts(
            sample_df.select("text"), count_bucket_loads, "bucket long, load long"
        )
        bucket_loads_df = batch_loads_df.rollup("bucket").agg(
            F.sum("load").alias("load")
        )
        top_loads = (
            bucket_loads_df.orderBy(F.desc("load")).limit(MAX_HOT_BUCKETS + 1).toArrow()
        )
        total_load = top_loads["load"].to_numpy().max(initial=1)
        bucket_ids, loads = (
            column.to_numpy() for column in top_loads.drop_null().columns
        )
        replicas = np.rint(loads / total_load * routes).astype(int)
        default_replicas = max(round(routes / buckets), 1)
        is_hot = (replicas > default_replicas) & (loads >= SAMPLE_HITS)
        return cls(
            buckets, bucket_ids[is_hot], np.append(replicas[is_hot], default_replicas)
        )

    @cached_property
    def _copies_by_bucket(self) -> np.ndarray:
        replicas = np.full(self.buckets, self.copies[-1], np.uint32)
        replicas[self.busy] = self.copies[:-1]
        return replicas

    def route(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        routes = hash_to_bucket(keys, self.buckets)
        if self.copies.max() > 1:
            replica_ids = salts.astype(np.uint32) % self._copies_by_bucket.take(routes)
            routes += np.int64(self.buckets) * replica_ids
        return routes

    def serve(self, df: DataFrame) -> DataFrame:
        """Replicate each row of `df` once per `route` that serves its `bucket`."""
        hot_buckets = pa.table({"bucket": self.busy, "copies": self.copies[:-1]})
        joined_df = df.join(
            F.broadcast(df.sparkSession.createDataFrame(hot_buckets)), "bucket", "left"
        )
        max_route = F.coalesce("copies", F.lit(int(self.copies[-1]))) * self.buckets - 1
        routes = F.sequence("bucket", max_route, F.lit(self.buckets).cast("long"))
        return joined_df.withColumn("route", F.explode(routes)).drop("bucket", "copies")


def run_in_waves(
    docs: DataFrame,
    num_groups: int,
    num_waves: int,
    label: str,
    wave_fn: Callable[[int, int, int], DataFrame],
) -> DataFrame:
    """Run `wave_fn(wave, num_waves, num_partitions)` for each wave and union the results.

    Each wave is materialized before the next starts, so only one wave's shuffle files are on disk
    at a time. A single wave is used when `num_groups` does not exceed the number of cores.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_waves = num_waves if num_groups > num_cores else 1
    num_partitions = num_cores * -(
        -tasks.partition_count(docs) // (num_waves * num_cores)
    )
    return union_all(
        [
            tasks.store(wave_fn(wave, num_waves, num_partitions), label)
            for wave in range(num_waves)
        ]
    )
