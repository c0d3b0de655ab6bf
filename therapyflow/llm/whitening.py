"""Whitening of embeddings by Chebyshev-filtered subspace iteration (Zhou and Saad, 2007).

The covariance matrix V is never materialised. Each pass over the stored vectors X centres them and
computes V Q = X'(X Q) / n for a tall-skinny block Q, so task and driver memory is
O(dimensions * block width) regardless of the row count. The Chebyshev recurrence takes one pass per
degree and damps the spectrum below the block. QR and a Rayleigh-Ritz step then update the
estimates, until the residual of every requested eigenpair is within tolerance.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm import routing, tasks
from therapyflow.llm.documents import unnest_columns, nest_columns
from therapyflow.llm.text import Runs
from therapyflow.llm.vectors import to_padded_matrix, l2_norm
from therapyflow.session import ship_package
from therapyflow.sources.files import COMMIT_MARKER, Location
from therapyflow.sources.scratch import scratch_scope

# Minimum input size per task, and maximum tasks whose partial sums go directly to the driver.
TASK_BYTES, FAN_IN = 8 * 2**20, 32
# Limits on a filter's degree, and on how much it amplifies one direction relative to the others.
MAX_DEGREE, MAX_GAIN = 12, 1e10
# Double the block width if it has not converged after this many filters, or if the relative gap
# to the damped interval is below this value. Both suggest the block splits an eigenvalue cluster.
FILTERS_PER_WIDTH, MIN_GAP = 8, 0.005
# Residual round-off tolerance and zero-variance threshold, relative to the largest eigenvalue.
ROUNDING, NO_VARIANCE = 1e-13, 1e-11

LinearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Covariance:
    """The population covariance of `size` stored vectors, as a matrix-free linear operator."""

    packed: DataFrame
    entry_type: str
    size: int
    sums: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Covariance":
        """Materialise the valid vectors as bytes so repeated passes can read them without parsing.

        Elements are stored as float32 if that is lossless for all of them. Arithmetic uses float64.
        """
        vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
        vectors = vectors.filter(l2_norm(F.col("vector")).isNotNull())
        max_width = F.greatest(F.max(F.size("vector")), F.lit(1))
        needs_doubles = F.bool_or(
            F.col("vector").cast("array<float>") != F.col("vector")
        )
        size, width, use_doubles = vectors.agg(
            F.count("*"), max_width, needs_doubles
        ).first()
        dtype = "f8" if use_doubles else "f4"

        def pack_batch(batch: pa.RecordBatch) -> tasks.ColumnBatch:
            elements = to_padded_matrix(batch["vector"], width).ravel()
            bounds = width * np.arange(len(batch) + 1)
            return routing.pack_at_bounds(bounds, {"entries": dtype}, entries=elements)

        packed = tasks.store(
            tasks.map_batches(vectors, pack_batch, "entries binary"), "vectors"
        )
        uncentred = cls(packed, dtype, size, np.zeros(width))
        return replace(
            uncentred, sums=uncentred._total(lambda matrix: matrix.sum(axis=0))
        )

    def times(self, block: np.ndarray) -> np.ndarray:
        return self._total(lambda centred: centred.T @ (centred @ block)) / max(
            self.size, 1
        )

    def trace(self) -> float:
        return float(self._total(lambda centred: np.square(centred).sum())) / max(
            self.size, 1
        )

    def _total(self, measure: LinearOperator) -> np.ndarray:
        """Sum `measure` over batches of centred vectors in a single pass."""
        mean = self.sums / max(self.size, 1)
        dtype = self.entry_type
        zero = np.array(measure(np.empty((0, len(mean)))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.ColumnBatch]:
            total = zero
            for batch in batches:
                elements = np.frombuffer(
                    tasks.concat_binary_values(batch["entries"]), dtype
                )
                total = total + measure(elements.reshape(-1, len(mean)) - mean)
            yield {"place": np.arange(total.size), "value": total.ravel()}

        num_partitions = self.size * mean.nbytes // TASK_BYTES + 1
        packed = self.packed.coalesce(num_partitions)
        sums = tasks.map_partitions(packed, sum_partition, "place long, value double")
        if num_partitions > FAN_IN:
            sums = sums.groupBy("place").agg(F.sum("value"))
        indices, values = (column.to_numpy() for column in sums.toArrow().columns)
        return np.bincount(indices, values, zero.size).astype(float).reshape(zero.shape)


def _apply_chebyshev_filter(
    times: LinearOperator,
    block: np.ndarray,
    product: np.ndarray,
    low: float,
    cutoff: float,
    high: float,
) -> np.ndarray:
    """Filter `block` with a Chebyshev polynomial of magnitude at most 1 on [`low`, `cutoff`].

    `product` is `times(block)`, and `high` is the largest eigenvalue expected in the block.
    """
    half_width = max((cutoff - low) / 2, ROUNDING * high)
    centre = low + half_width
    gain_per_degree = math.acosh(max((high - centre) / half_width, 1 + ROUNDING))
    degree = min(MAX_DEGREE, int(math.log(MAX_GAIN) / gain_per_degree))
    previous = block
    block = (product - centre * block) / half_width
    for _ in range(degree - 1):
        previous, block = (
            block,
            2 * (times(block) - centre * block) / half_width - previous,
        )
    return block


def _deflate(times: LinearOperator, locked: np.ndarray, value: float) -> LinearOperator:
    """Return `times` with the eigenvalues of the `locked` eigenvectors shifted to `value`."""

    def apply_deflated(block: np.ndarray) -> np.ndarray:
        projection = locked @ (locked.T @ block)
        product = times(block - projection)
        return product - locked @ (locked.T @ product) + value * projection

    return apply_deflated


def leading_eigenpairs(
    times: LinearOperator,
    dimensions: int,
    k: int,
    oversampling: int = 16,
    tolerance: float = 1e-12,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` eigenvalues, eigenvectors and residuals of positive semi-definite `times`.

    A pair converges once its residual is within `tolerance` relative to its eigenvalue, allowing
    for round-off. Leading converged pairs are deflated into the damped interval so they cannot
    dominate the rest. The `oversampling` extra columns separate the top `k` from that interval.
    """
    rng, low = np.random.default_rng(0), math.inf
    block = rng.standard_normal((dimensions, k + oversampling))
    for iteration in count(1):
        basis = np.linalg.qr(block).Q
        product = times(basis)
        eigvals, rotation = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ product)
        )
        basis, product = basis @ rotation, product @ rotation
        residuals = np.linalg.norm(product - basis * eigvals, axis=0)
        unconverged = residuals > tolerance * eigvals + ROUNDING * eigvals[0]
        if len(eigvals) == dimensions or not unconverged[:k].any():
            return eigvals[:k], basis[:, :k], residuals[:k]

        # The filter amplifies any eigenvalues below `low`, which then lowers this estimate.
        low = min(low, max(eigvals[-1] - 2 * residuals[-1], 0))
        num_locked = unconverged.argmax()
        cutoff = eigvals[-1]
        deflated = _deflate(times, basis[:, :num_locked], (low + cutoff) / 2)
        high = (eigvals + residuals)[num_locked:].max()
        filtered = _apply_chebyshev_filter(
            deflated, basis[:, num_locked:], product[:, num_locked:], low, cutoff, high
        )
        blocks = [basis[:, :num_locked], filtered]
        if iteration % FILTERS_PER_WIDTH == 0 or eigvals[k - 1] - cutoff < MIN_GAP * (
            cutoff - low
        ):
            blocks.append(rng.standard_normal(basis.shape))
        block = np.hstack(blocks)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model: the leading `axes`, as columns, of `size` vectors summing to `sums`.

    Vectors that are null or contain a null or non-finite element are invalid and excluded. Shorter
    vectors are zero-padded, and rows are not deduplicated. Zero-variance axes cannot be whitened
    and are dropped, so empty or constant input yields no axes. Tied variances get arbitrary
    orthogonal axes. The largest-magnitude element of each axis is positive.
    """

    size: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        components: int,
        column: str = "embedding",
        tolerance: float = 1e-12,
    ) -> "Whitening":
        """Fit up to `components` axes on all rows, each to a relative residual of `tolerance`."""
        if components < 1:
            raise ValueError("components must be at least 1")
        with scratch_scope():
            covariance = Covariance.of(rows, column)
            size = covariance.size
            sums = covariance.sums
            trace = covariance.trace()
            eigenpairs = leading_eigenpairs(
                covariance.times, len(sums), components, tolerance=tolerance
            )
        centring_error = np.square(ROUNDING * sums / max(size, 1)).sum()
        has_variance = eigenpairs[0] > max(
            NO_VARIANCE * eigenpairs[0][0], centring_error
        )
        variances, axes, residuals = (array[..., has_variance] for array in eigenpairs)
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(len(variances))])
        return cls(size, sums, trace, variances, axes * signs, residuals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        state = (Location(spark, path) / COMMIT_MARKER).read_note()
        return cls(
            **{
                name: np.array(x) if isinstance(x, list) else x
                for name, x in state.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so later embeddings can use the same transform."""
        state = {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }
        (Location(spark, path) / COMMIT_MARKER).write_note(state)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add `whitened`: the centred vector projected onto each axis and scaled to unit variance.

        The result is null for invalid vectors. Elements beyond the fitted dimension are ignored.
        """
        mean = self.sums / max(self.size, 1)
        weights = self.axes / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (to_padded_matrix(vectors, len(mean)) - mean) @ weights
            return Runs.of_sizes(np.full(len(vectors), weights.shape[1])).lists(
                whitened.ravel()
            )

        ship_package(rows.sparkSession)
        vector = F.col(column).cast("array<double>")
        nested = nest_columns(rows, vector=F.when(l2_norm(vector).isNotNull(), vector))
        whitened = F.arrow_udf(whiten, "array<double>")("vector")
        return unnest_columns(
            nested, whitened=F.when(F.col("vector").isNotNull(), whitened)
        )

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the maximum absolute deviation of the `whitened` covariance from the identity.

        This validates the model on the training data and measures drift on new data.
        """
        if not len(self.variances):
            return 0.0
        with scratch_scope():
            covariance = Covariance.of(whitened, "whitened")
            identity = np.eye(len(covariance.sums))
            return float(np.abs(covariance.times(identity) - identity).max())
