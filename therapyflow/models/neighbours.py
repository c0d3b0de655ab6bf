"""Approximate nearest-neighbour search over sales shapes, with cost linear in the shape count.

Shapes are sorted along several Z-order curves, each with a different random rotation and shift,
and compared with nearby rows in each ordering. Similar shapes that are far apart on one curve are
likely to be close on another. Unlike hash buckets, range partitions stay balanced under skew, even
if a third of the shapes are identical. The search is exact when all shapes fit in one block.

The partition functions are nested so that they are serialised by value and executors do not need
to import this package.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shapes lie in the unit cube, so they fit in this span after rotation. It has 2**GRID_BITS cells.
GRID_SPAN = 16.0
GRID_BITS = 14


def _with_curve_positions(shapes: DataFrame, num_curves: int) -> DataFrame:
    """Return one row per shape and `curve`, with its Z-order `position` as a binary sort key."""

    def encode_positions(batches):
        for batch in batches:
            points = np.stack(batch["shape"])
            num_dims = points.shape[1]
            for curve in range(num_curves):
                rng = np.random.default_rng(curve)
                rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
                transformed = points @ rotation / GRID_SPAN + rng.uniform(
                    0.25, 0.75, num_dims
                )
                cells = (transformed.clip(0, 1) * (2**GRID_BITS - 1)).astype(np.uint16)
                bit_planes = [(cells >> bit) & 1 for bit in reversed(range(GRID_BITS))]
                positions = np.packbits(np.hstack(bit_planes), axis=1)
                yield batch.assign(
                    curve=curve, position=[row.tobytes() for row in positions]
                )

    schema = "analog string, shape array<double>, curve int, position binary"
    return shapes.select("analog", "shape").mapInPandas(encode_positions, schema)


def _find_block_candidates(sorted_shapes: DataFrame, k: int, block: int) -> DataFrame:
    """Find each row's `k` nearest shapes within its block and the two adjacent blocks."""

    def search_partition(batches):
        rows = pd.concat([pd.DataFrame(), *batches], ignore_index=True)
        if rows.empty:
            return
        points = np.stack(rows["shape"])
        names = rows["analog"].to_numpy()
        ids = pd.factorize(names)[0]
        for start in range(0, len(rows), block):
            queries = np.arange(start, min(start + block, len(rows)))
            offset = max(start - block, 0)
            candidates = (
                offset
                + np.unique(ids[offset : start + 2 * block], return_index=True)[1]
            )
            top_k = min(k, len(candidates) - 1)
            if top_k == 0:
                continue
            scores = (points[candidates] ** 2).sum(axis=1) - 2 * points[
                queries
            ] @ points[candidates].T
            scores[ids[queries, None] == ids[candidates]] = np.inf
            nearest_idx = candidates[
                np.argpartition(scores, top_k - 1, axis=1)[:, :top_k]
            ].ravel()
            query_idx = queries.repeat(top_k)
            distance = np.linalg.norm(points[query_idx] - points[nearest_idx], axis=1)
            yield pd.DataFrame(
                {
                    "analog": names[query_idx],
                    "neighbour": names[nearest_idx],
                    "distance": distance,
                }
            )

    schema = "analog string, neighbour string, distance double"
    return sorted_shapes.select("analog", "shape").mapInPandas(search_partition, schema)


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = 5,
    num_curves: int = 8,
    block: int = 256,
    task_rows: int = 50_000,
) -> DataFrame:
    """Find the `k` most similar other brands for each brand. `shapes` should be materialised."""
    num_partitions = max(math.ceil(shapes.count() * num_curves / task_rows), 1)
    sort_keys = ["curve", "position", "analog"]
    positions = _with_curve_positions(shapes, num_curves)
    sorted_shapes = positions.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    rank_window = Window.partitionBy("analog").orderBy("distance", "neighbour")
    return (
        _find_block_candidates(sorted_shapes, k, block)
        .repartition("analog")
        .groupBy("analog", "neighbour")
        .agg(F.min("distance").alias("distance"))
        .withColumn("neighbour_rank", F.row_number().over(rank_window))
        .where(f"neighbour_rank <= {k}")
        .select("analog", "neighbour_rank", "neighbour", "distance")
    )
