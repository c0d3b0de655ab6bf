"""Helpers for embedding vectors as Spark arrays and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from therapyflow.functions.numbers import finite
from therapyflow.llm.text import Runs


def l2_norm(vector: Column) -> Column:
    """Return the L2 norm; null if the vector, an element or the squared norm is null or non-finite."""
    elements = vector.cast("array<double>")
    return F.sqrt(finite(F.aggregate(elements, F.lit(0.0), lambda acc, x: acc + x * x)))


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Map each element x to the integer floor(scale * x) + offset; null if x is null or non-finite."""

    def quantize_element(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.try_add(F.floor(scale * x), F.lit(offset)))

    return F.transform(vector.cast("array<double>"), quantize_element)


def max_dimension(*columns: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across `columns`, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in columns
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`. Null vectors become zero rows."""
    rows = Runs.of_sizes(pc.list_value_length(vectors).fill_null(0).to_numpy())
    elements = pc.list_flatten(vectors).to_numpy()
    if (rows.sizes == width).all():
        return elements.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), elements.dtype)
    in_bounds = rows.place < width
    matrix[rows.owner[in_bounds], rows.place[in_bounds]] = elements[in_bounds]
    return matrix
