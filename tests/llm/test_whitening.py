"""Tests for filtered subspace iteration, validated against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_top_k import INFINITY, NAN, make_embeddings_df
from tests.support.frames import values
from therapyflow.llm import whitening
from therapyflow.llm.whitening import Covariance, Whitening, leading_eigenpairs

NUM_DIMENSIONS = 200
SPECTRA = {
    "falling": (1 / np.arange(1, NUM_DIMENSIONS + 1), 40),
    "nearly flat": (np.linspace(1.1, 1, NUM_DIMENSIONS), 70),
    "one giant": (np.append(1e8, np.linspace(2, 1, NUM_DIMENSIONS - 1)), 70),
    "ties": (np.repeat([5, 3, 2, 1], NUM_DIMENSIONS // 4), 100),
    "wide cluster": (
        np.append(
            np.linspace(1.00001, 1, 40), np.linspace(0.5, 0, NUM_DIMENSIONS - 40)
        ),
        170,
    ),
    "one far below": (np.append(np.linspace(2, 1.8, NUM_DIMENSIONS - 1), 0), 200),
    "low rank": (np.append([3, 2, 1], np.zeros(NUM_DIMENSIONS - 3)), 20),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_within_pass_and_block_size_limits(name):
    spectrum, max_passes = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(NUM_DIMENSIONS, NUM_DIMENSIONS))
    ).Q
    matrix = rotation * spectrum @ rotation.T
    block_sizes = []

    def matmul(block: np.ndarray) -> np.ndarray:
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, residuals = leading_eigenpairs(matmul, NUM_DIMENSIONS, 8)
    assert eigenvalues == pytest.approx(spectrum[:8], abs=1e-12 * spectrum[0])
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(8), abs=1e-12)
    errors = np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0)
    assert max(*errors, *residuals) < 2e-12 * spectrum[0]
    assert len(block_sizes) <= max_passes and max(block_sizes) < NUM_DIMENSIONS / 2


def test_whitening_matches_full_covariance_reference(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(whitening, "TASK_BYTES", 4000)
    rng = np.random.default_rng(0)
    matrix = 1e7 + rng.normal(size=(500, 40)) / np.arange(1, 41) @ rng.normal(
        size=(40, 40)
    )
    matrix[:170] = matrix[0]
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [NAN] * 40),
        (-4, [INFINITY] * 99),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(matrix.tolist()), *invalid_rows], "double"
    ).repartition(4)
    Whitening.fit(df, 5).save(spark, str(tmp_path))
    model = Whitening.load(spark, str(tmp_path))

    centred = matrix - matrix.mean(axis=0)
    variances, axes = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / 500)
    )
    assert model.size == 500 and model.explained == pytest.approx(
        variances[:5] / variances.sum()
    )
    signs = np.sign(np.diag(axes[:, :5].T @ model.axes))
    whitened_df = model.apply(df.withColumn("whitened", F.lit("replaced")))
    actual = values(whitened_df, "vec_id", "whitened", "vector")
    assert actual[:4] == [(vec_id, None, "extra") for vec_id in range(-4, 0)]
    expected = centred @ axes[:, :5] * signs / np.sqrt(variances[:5])
    assert np.array([row[1] for row in actual[4:]]) == pytest.approx(expected, abs=1e-6)
    assert (
        model.identity_error(whitened_df)
        < 1e-9
        < model.identity_error(whitened_df.limit(100))
    )


def test_short_vectors_are_zero_padded_and_duplicates_are_counted(spark):
    train_df = make_embeddings_df(spark, [(1, [0, 4]), (None, []), (2, [0]), (2, [0])])
    model = Whitening.fit(train_df, 8)
    assert model.variances == pytest.approx([3]) and model.explained == pytest.approx(
        [1]
    )
    test_df = make_embeddings_df(spark, [(1, [5, 4, 99]), (2, [])])
    actual = [
        whitened
        for _, (whitened,) in values(model.apply(test_df), "vec_id", "whitened")
    ]
    assert actual == pytest.approx([3**0.5, -(3**-0.5)])


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1] * 50] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, list(enumerate(vectors)), "double")
    model = Whitening.fit(df, 2)
    whitened_df = model.apply(df)
    assert values(whitened_df, "whitened") == [(vector and [],) for vector in vectors]
    assert model.identity_error(whitened_df) == 0


@pytest.mark.parametrize(
    ("entry", "stored_bytes"), [(2**24, 8), (2**24 + 1, 16), (1e100, 16)]
)
def test_entries_are_stored_as_float32_only_when_lossless(spark, entry, stored_bytes):
    matrix = np.array([[entry, 0.5], [2**24 - 3, -1], [2**24 - 1, 7]], float)
    df = make_embeddings_df(spark, list(enumerate(matrix.tolist())), "double")
    covariance = Covariance.of(df, "embedding")
    assert (
        values(covariance.packed.select(F.length("entries"))) == [(stored_bytes,)] * 3
    )
    assert covariance.times(np.eye(2)) == pytest.approx(
        np.cov(matrix.T, bias=True), rel=1e-12
    )
