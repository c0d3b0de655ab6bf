"""Task sizing, materialization of intermediate results, and Arrow batch processing.

A task function takes Arrow data and returns its result as a dict of columns, which may be Arrow
arrays, numpy arrays or lists.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from therapyflow.llm.documents import text_or_empty
from therapyflow.llm.text import Runs
from therapyflow.operators.skew import get_shuffle_partitions, num_tasks_by_bytes
from therapyflow.session import ship_package
from therapyflow.sources.scratch import materialize

ColumnBatch = dict[str, Any]

# Target bytes of text per task function call. Working arrays take about 20x this much memory.
BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that batches of tiny texts also stay bounded.
ROW_OVERHEAD_BYTES = 64
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_WRITES_LOCK = Lock()
# For each session, one copy of its original config value per in-progress write.
_WRITES: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def store(
    rows: DataFrame,
    label: str,
    keep: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Return a materialized copy of `rows` and immediately clean up its shuffle files.

    Spark only exposes this cleanup as a session config. It stays enabled until the last concurrent
    call returns; a query that finishes on another thread meanwhile cannot reuse its shuffles later.
    """
    conf = rows.sparkSession.conf
    with _WRITES_LOCK:
        active_writes = _WRITES.setdefault(rows.sparkSession, [])
        active_writes.append(
            active_writes[0] if active_writes else conf.get(SHUFFLE_CLEANUP_CONF)
        )
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (keep or materialize)(rows, label)
    finally:
        with _WRITES_LOCK:
            original_value = active_writes.pop()
            if not active_writes:
                conf.set(SHUFFLE_CLEANUP_CONF, original_value)


def partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if the input size requires it."""
    return max(num_tasks_by_bytes(rows), get_shuffle_partitions(rows))


def estimate_text_bytes(docs: DataFrame) -> int:
    return (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )


def compute_num_groups(spark: SparkSession, size: int, group_bytes: int) -> int:
    """Return the number of `group_bytes`-sized groups for `size` bytes, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, size // group_bytes + 1)


def slice_by_bytes(
    row_bytes: np.ndarray, limit: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges of consecutive rows totaling about `limit` bytes each."""
    cumulative_bytes = np.cumsum(row_bytes + ROW_OVERHEAD_BYTES, dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_bytes // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(cumulative_bytes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `limit` bytes of `text`."""
    for batch in batches:
        for start, stop in slice_by_bytes(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[start:stop]


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def process_partition(batches):
        for columns in function(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `function` to batches of about `limit` bytes of `text`, which must not be null."""
    return map_partitions(
        rows, lambda batches: map(function, split_batches(batches, limit)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    num_partitions: int,
    function: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Group by `key` and apply `function` to each group. The caller must bound group sizes."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)
    groups = rows.repartition(num_partitions, key).groupBy(key)
    return groups.applyInArrow(
        lambda group: pa.table(function(group), schema=arrow_schema), schema
    )


def map_cogroups(
    dfs: tuple[DataFrame, DataFrame],
    key: str,
    num_partitions: int,
    function: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    arrow_schema = _prepare_arrow_schema(dfs[0].sparkSession, schema)
    left_groups, right_groups = (
        df.repartition(num_partitions, key).groupBy(key) for df in dfs
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: pa.table(function(left, right), schema=arrow_schema), schema
    )


def text_metrics_column(
    spark: SparkSession,
    function: Callable[..., ColumnBatch],
    schema: str,
    *more: Column
) -> Column:
    """Apply `function` to `text` and `more`, returning a struct. Other columns stay in the JVM."""
    arrow_schema = _prepare_arrow_schema(spark, schema)

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        chunks = split_batches([batch])
        metrics = [
            pa.record_batch(function(*chunk.columns), schema=arrow_schema)
            for chunk in chunks
        ]
        return (
            pa.Table.from_batches(metrics, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Spark re-evaluates it for every filter on its result.
    return F.arrow_udf(compute_metrics, schema).asNondeterministic()(
        text_or_empty(), *more
    )


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, Runs]:
    """Return the stable sort order, distinct values and per-value runs of non-negative `keys`."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order].astype(np.int64, copy=False)
    starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return order, keys[starts], Runs(np.append(starts, len(keys)))


def pack_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> ColumnBatch:
    """Group by the non-negative `keys`, collecting each column into lists in input order.

    Spark then shuffles one row per batch and destination instead of one row per word.
    """
    order, distinct_keys, runs = group_by_key(keys)
    list_columns = {
        name: runs.lists(pc.take(values, order)) for name, values in columns.items()
    }
    return {key: distinct_keys} | list_columns


def flatten_list_columns(
    rows: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Flatten each named list column into a numpy array."""
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def concat_binary_values(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated binary values."""
    if not len(values):
        return memoryview(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if values.type == pa.large_binary() else np.int32
    )
    return memoryview(data or b"")[
        bounds[values.offset] : bounds[values.offset + len(values)]
    ]
