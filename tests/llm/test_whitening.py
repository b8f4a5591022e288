"""Test whitening against an eigendecomposition of the covariance matrix."""

from math import inf, nan

import numpy as np
import pytest
from numpy.testing import assert_allclose

from trackbed.llm import whitening


def make_embeddings_df(spark, vectors):
    rows = [
        (vec_id, vector if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


class FakeRowMatrix:
    """In-memory replacement for the distributed matrix in purely numerical tests."""

    def __init__(self, vectors, column):
        self.n, self.width = vectors.shape
        self.mean = vectors.mean(0)
        self.total_variance = vectors.var(0).sum()
        self.centred = vectors - self.mean
        FakeRowMatrix.passes = 0

    def average(self, term):
        FakeRowMatrix.passes += 1
        return term(self.centred) / self.n


def make_matrix_with_spectrum(deviations, n_rows=400):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((n_rows, len(deviations)))
    left_vectors, right_vectors = (
        np.linalg.qr(matrix)[0]
        for matrix in (noise - noise.mean(0), rng.random(2 * [len(deviations)]))
    )
    return np.sqrt(n_rows) * left_vectors * deviations @ right_vectors


def test_matches_dense_solution_for_vectors_with_large_mean(session):
    vectors = np.floor(make_matrix_with_spectrum([90, 60, 59, 20, 3], 60)) + 1e6
    vectors = np.vstack([vectors, vectors[:3]])
    invalid_vectors = [
        None,
        [1.0, None, 1.0, 1.0, 1.0],
        [nan] * 5,
        [inf, 0.0, 0.0, 0.0, 0.0],
    ]
    embeddings_df = make_embeddings_df(
        session, [*vectors.tolist(), *invalid_vectors]
    ).selectExpr("*", "'mine' AS vector", "0 AS whitened")
    model = whitening.fit(embeddings_df, 3)
    whitened_df = whitening.whiten(embeddings_df, model)
    actual = whitened_df.orderBy("vec_id").collect()

    variances, eigenvectors = (
        array[..., :-4:-1] for array in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(0), range(3)])
    assert [(row.vec_id, row.vector) for row in actual] == [
        (vec_id, "mine") for vec_id in range(63)
    ]
    assert_allclose(
        [row.whitened for row in actual],
        (vectors - vectors.mean(0)) @ eigenvectors / variances**0.5,
        atol=1e-9,
    )
    assert_allclose(model.explained, variances / vectors.var(0).sum(), rtol=1e-12)
    assert (
        whitening.max_covariance_error(whitened_df) < 1e-12
        and whitening.max_covariance_error(embeddings_df, "embedding") > 100
    )


@pytest.mark.parametrize(
    "deviations",
    [
        np.linspace(8.1, 8, 64),
        [5] * 10 + [2] * 10 + [1] * 44,
        [*np.linspace(9, 4, 40), *[0] * 24],
        [3, 2, *[0] * 62],
        np.geomspace(1, 1e-6, 64),
    ],
    ids=["clustered", "tied", "lacking rank", "flat", "graded"],
)
def test_eigenvectors_reach_double_precision_on_difficult_spectra(
    monkeypatch, deviations
):
    monkeypatch.setattr(whitening, "CentredRows", FakeRowMatrix)
    vectors = make_matrix_with_spectrum(deviations)
    model = whitening.fit(vectors)
    covariance = np.cov(vectors.T, bias=True)
    assert_allclose(model.deviations, np.trim_zeros(deviations[:32]), rtol=1e-9)
    assert_allclose(
        model.components @ model.components.T, np.eye(len(model.components)), atol=1e-13
    )
    residuals = (
        model.components @ covariance
        - model.components * model.deviations[:, None] ** 2
    )
    assert np.abs(residuals).max() < 1e-13 * deviations[0] ** 2


def test_dominant_components_of_high_dimensional_vectors_converge_in_few_passes(
    monkeypatch,
):
    monkeypatch.setattr(whitening, "CentredRows", FakeRowMatrix)
    model = whitening.fit(
        make_matrix_with_spectrum([90, 70, 50, *np.linspace(1, 0.5, 297)]), 3
    )
    assert_allclose(model.deviations, [90, 70, 50], rtol=1e-12)
    assert FakeRowMatrix.passes < 15


def test_shorter_vectors_are_zero_padded(spark):
    model = whitening.fit(make_embeddings_df(spark, [[], [1.0], [2.0, 5.0]]))
    variances = np.linalg.eigvalsh(np.cov([[0, 1, 2], [0, 0, 5]], bias=True))[::-1]
    assert_allclose(model.deviations**2, variances)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    whitened_df = whitening.whiten(embeddings_df, whitening.fit(embeddings_df))
    assert [row.whitened for row in whitened_df.collect()] == [
        [] for vector in vectors if vector is not None
    ]
    assert whitening.max_covariance_error(whitened_df) == 0
