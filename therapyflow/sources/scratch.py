"""Intermediate results materialized on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from therapyflow.sources.files import Location, TemporaryFolder

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a folder that is deleted when the current `scratch_scope` or the application ends."""
    folder = TemporaryFolder(get_scratch_root(spark), f"therapyflow-{label}")
    _SCOPE.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read the result back, so it is computed only once.

    Compared with caching, Parquet survives executor loss, allows column pruning for each consumer
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = str(create_scratch_folder(spark, label))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames built inside cannot be used afterwards. Yields a `materialize` bound to the outer
    scope for results that must outlive the block.
    """
    outer_context = copy_context()
    scratch_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(scratch_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _SCOPE.reset(token)
        for folder in scratch_folders:
            folder.remove()
