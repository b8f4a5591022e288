"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation, without materialising the covariance matrix.

Each iteration is one pass over the centred matrix X, in which every task computes its part of u = X v and of X^T u.
The left vectors u have one entry per row, so they are not stored: each is represented by its low-dimensional preimage
under X and by its product with X^T. This is sufficient for full reorthogonalisation of both bases. The singular value
decomposition of the small bidiagonal matrix then gives the components and their standard deviations.

As in damped least squares, a multiple of the identity is stacked below X. This leaves the components unchanged, adds
a known amount to every variance, and keeps the preimages well defined when X is rank-deficient.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from trackbed.functions.sql import is_finite
from trackbed.llm.kernels import matrices as kernels
from trackbed.runtime import TASK_ROWS, Limit, stage

# Number of matrix entries processed per task.
TASK_ENTRIES = Limit("spark.trackbed.llm.taskEntries", 1 << 20)

# Relative tolerances for treating a residual as converged and a variance as zero.
CONVERGENCE_TOLERANCE = 1e-14
ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``n`` vectors and their unit ``components`` as rows, by descending standard ``deviations``."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return np.square(self.deviations) / (self.total_variance or 1)


class CentredRows:
    """A distributed matrix of a column's valid vectors, mean-centred before every multiplication."""

    def __init__(self, rows: DataFrame, column: str):
        vectors = filter_valid_vectors(rows, column).selectExpr(
            f"{_double_array_expr(column)} AS vector"
        )
        self.n, self.width = vectors.selectExpr(
            "count(1)", "coalesce(max(size(vector)), 0)"
        ).first()
        self.mean = np.zeros(self.width)
        self.total_variance = 0.0
        if self.width:
            self._tasks = ceil(self.n * self.width / TASK_ENTRIES.of(rows))
            packed = vectors.mapInArrow(
                partial(kernels.pack_rows, width=self.width), "block binary"
            )
            self._blocks = stage(packed).coalesce(self._tasks)
            # The second pass corrects the rounding error of the first, which matters for rows far from the origin.
            for _ in range(2):
                moments = self.average(kernels.moments)
                self.mean = self.mean + moments[:-1]
                self.total_variance = moments[-1] - moments[:-1] @ moments[:-1]
            if self.total_variance <= ZERO_TOLERANCE * moments[-1]:
                self.total_variance = 0.0

    def average(self, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``term`` to each block of centred rows, sum the results and divide by the row count."""
        partial_sums = self._blocks.mapInArrow(
            partial(kernels.add_up, term=term, centre=self.mean),
            "at bigint, value double",
        )
        if self._tasks * self.width**2 > TASK_ROWS.of(partial_sums):
            partial_sums = partial_sums.groupBy("at").agg(expr("sum(value) AS value"))
        entries = partial_sums.toArrow()
        return (
            np.bincount(entries["at"].to_numpy(), entries["value"].to_numpy()) / self.n
        )


def filter_valid_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the rows whose vector is non-null and contains only finite values."""
    return rows.filter(
        f"forall({_double_array_expr(column)}, entry -> {is_finite('entry')})"
    )


def fit(
    rows: DataFrame, n_components: int = 32, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of all valid vectors, using population variance (divisor n).

    Duplicate rows are all counted, and vectors are zero-padded to the maximum length. Zero-variance directions
    cannot be whitened and are dropped, so an input with fewer than two distinct vectors has no components.
    When variances tie, the components are an arbitrary orthonormal basis of their subspace. Each component's
    largest-magnitude entry is positive.
    """
    matrix = CentredRows(rows, column)
    if not matrix.total_variance or n_components < 1:
        return WhiteningModel(
            matrix.n,
            matrix.mean,
            np.empty((0, matrix.width)),
            np.empty(0),
            matrix.total_variance,
        )
    components, variances = _compute_principal_directions(matrix, n_components)
    has_variance = variances > ZERO_TOLERANCE * matrix.total_variance
    signs = np.sign(
        np.take_along_axis(components, np.abs(components).argmax(1, keepdims=True), 1)
    )
    deviations = np.sqrt(variances[has_variance])
    return WhiteningModel(
        matrix.n,
        matrix.mean,
        (signs * components)[has_variance],
        deviations,
        matrix.total_variance,
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return valid rows with ``whitened``: the centred vector projected onto each component, in standard deviations.

    All other columns, null ids and duplicate rows are preserved; an existing ``whitened`` column is replaced.
    Vectors are zero-padded or truncated to the model's dimension. An empty input returns no rows.
    """
    project_udf = arrow_udf(
        kernels.make_projector(
            model.mean, model.components / model.deviations[:, None]
        ),
        "array<double>",
    )
    return filter_valid_vectors(rows, column).withColumn(
        "whitened", project_udf.asNondeterministic()(expr(_double_array_expr(column)))
    )


def max_covariance_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance matrix and the identity, or 0 if it is empty."""
    matrix = CentredRows(rows, column)
    if not matrix.width:
        return 0.0
    return float(
        np.abs(
            matrix.average(kernels.outer_products) - np.eye(matrix.width).ravel()
        ).max()
    )


def _double_array_expr(column: str) -> str:
    return f"cast(`{column}` AS array<double>)"


def _compute_principal_directions(
    matrix: CentredRows, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bidiagonalise until ``n_components`` directions converge and the residual variance rules out a larger one.

    Row j of ``preimages`` is the vector that the damped matrix maps to the left vector u_j, and row j of
    ``back_projections`` is X^T u_j. So ``back_projections @ v`` gives the inner product of X v with every earlier u.
    """
    rng = np.random.default_rng(0)
    damping = matrix.total_variance / matrix.width
    right_basis, preimages, back_projections = (
        np.empty((0, matrix.width)) for _ in range(3)
    )
    diagonal = []
    superdiagonal = []
    v = rng.standard_normal(matrix.width)
    while True:
        right_basis = np.vstack([right_basis, v / np.linalg.norm(v)])
        preimage = _orthogonalize(right_basis[-1], preimages, back_projections)
        products = matrix.average(partial(kernels.there_and_back, v=preimage))
        diagonal.append(np.sqrt(products[-1] + damping * preimage @ preimage))
        preimages = np.vstack([preimages, preimage / diagonal[-1]])
        back_projections = np.vstack(
            [back_projections, (products[:-1] + damping * preimage) / diagonal[-1]]
        )
        v = _orthogonalize(back_projections[-1], right_basis, right_basis)

        svd_u, singular_values, svd_vt = np.linalg.svd(
            np.diag(diagonal) + np.diag(superdiagonal, 1)
        )
        variances = np.square(singular_values) - damping
        residual_norm = np.linalg.norm(v)
        converged = (
            residual_norm * np.abs(svd_u[-1, :n_components]).max()
            <= CONVERGENCE_TOLERANCE * singular_values[0]
        )
        cutoff_variance = (
            variances[n_components - 1] if len(variances) >= n_components else 0
        )
        variance_captured = matrix.total_variance - variances.sum() <= max(
            cutoff_variance, ZERO_TOLERANCE * matrix.total_variance
        )
        if len(right_basis) == matrix.width or converged and variance_captured:
            return svd_vt[:n_components] @ right_basis, variances[:n_components]
        if residual_norm <= CONVERGENCE_TOLERANCE * singular_values[0]:
            v = _orthogonalize(
                rng.standard_normal(matrix.width), right_basis, right_basis
            )
            residual_norm = 0
        superdiagonal.append(residual_norm)


def _orthogonalize(
    vector: np.ndarray, basis: np.ndarray, dual_basis: np.ndarray
) -> np.ndarray:
    """Apply Gram-Schmidt against the full basis twice, so that the result is orthogonal up to rounding error."""
    for _ in range(2):
        vector = vector - (dual_basis @ vector) @ basis
    return vector
