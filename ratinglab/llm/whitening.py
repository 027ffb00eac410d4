"""Whitens embeddings using shifted CholeskyQR (Fukaya et al., 2020).

Forming a covariance matrix squares the condition number, losing the low-variance directions that
whitening amplifies most. Instead, each pass solves the centred rows against all previous triangular
factors, aggregates their Gram matrix, and appends its shifted Cholesky factor to the list.
Once the result is nearly orthonormal, the product of the factors is the R of a QR decomposition,
whose singular vectors are the components. The orthogonalised rows are never materialised, and only
matrices of about d x d, for embedding dimension d, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.vectors import is_finite
from ratinglab.llm.columns import with_arrow_fields
from ratinglab.llm.kernels import cholesky_qr
from ratinglab.llm.kernels.cholesky_qr import CentringStats
from ratinglab.runtime import literal_table
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import scratch_table

# Each shifted pass reduces the condition number by a factor of about 1e5; a double has 16 digits.
MAX_SHIFTED_PASSES = 4
NEAR_IDENTITY_TOLERANCE = 0.5

# Singular values this small relative to the largest are treated as rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-13

_MODEL_SCHEMA = (
    "n BIGINT, scale DOUBLE, identity_error DOUBLE, origin ARRAY<DOUBLE>, sums ARRAY<DOUBLE>,"
    " components ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, explained ARRAY<DOUBLE>"
)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening model with unit-norm `components`, one per row, by descending variance.

    `variances` are population variances (divisor `centre.n`), and `explained` holds their fractions
    of the total variance. `identity_error` is the maximum absolute elementwise difference between
    the identity and the covariance of all whitened training vectors.
    """

    centre: CentringStats
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def variances(self) -> np.ndarray:
        """The eigenvalues of the covariance matrix."""
        return self.deviations**2

    def save(self, outputs: Outputs, name: str = "whitening") -> None:
        """Save the model as a single-row table so the same transform can be applied to new data."""
        n, origin, sums, scale = self.centre
        arrays = origin, sums, self.components.ravel(), self.deviations, self.explained
        row = n, scale, self.identity_error, *(array.tolist() for array in arrays)
        outputs.write(name, literal_table(outputs.spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, outputs: Outputs, name: str = "whitening") -> Whitening:
        """Load a model written by `save`."""
        n, scale, error, *lists = outputs.read(name, _MODEL_SCHEMA).first()
        origin, sums, components, deviations, explained = map(np.array, lists)
        components = components.reshape(len(deviations), len(origin))
        return cls(
            CentringStats(n, origin, sums, scale),
            components,
            deviations,
            explained,
            error,
        )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top `n_components` principal components (default: all) of the vectors in `column`.

    Vectors are deduplicated so that frequent duplicates do not bias the result. Vectors that are
    null, empty or contain a null or non-finite entry are excluded, as are those whose dimension
    differs from the most common one (the smallest on a tie). Other columns are ignored.

    Zero-variance directions are dropped, so there may be fewer components than requested, and none
    for fewer than two vectors. Each component's largest-magnitude entry is positive. Components
    with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    vectors = df.select(_valid_vector_or_null(column).alias("vector")).where(
        "vector IS NOT NULL"
    )
    vectors = scratch_table(vectors.distinct())
    centre = _compute_centre(vectors)
    width = len(centre.origin)
    if centre.n < 2:
        return Whitening(centre, np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    vectors = vectors.where(F.size("vector") == width)

    _, singular_values, singular_vectors = np.linalg.svd(
        _compute_r_factor(vectors, centre)
    )
    rank = min(
        np.count_nonzero(
            singular_values > ZERO_VARIANCE_TOLERANCE * singular_values[0]
        ),
        centre.n - 1,
    )
    n_retained = rank if n_components is None else min(rank, n_components)
    components = singular_vectors[:n_retained]
    components *= np.sign(
        components[np.arange(n_retained), np.abs(components).argmax(axis=1)]
    )[:, None]
    deviations = singular_values[:n_retained] * centre.scale / math.sqrt(centre.n)

    project = partial(
        cholesky_qr.project, centre=centre, axes=components, spreads=deviations
    )
    moments = _compute_moment_matrix(vectors, project, width, n_retained) / centre.n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = np.abs(covariance - np.eye(n_retained)).max(initial=0.0)
    explained = singular_values[:n_retained] ** 2 / np.sum(singular_values**2)
    return Whitening(centre, components, deviations, explained, float(error))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add `whitened`: the centred vector projected onto each component, in standard deviations.

    The result is null if the vector is invalid or has the wrong dimension. Each row is processed
    independently. An existing `whitened` column is replaced and other columns are preserved.
    Empty input produces empty output.
    """
    kernel = partial(
        cholesky_qr.whitened,
        centre=model.centre,
        axes=model.components,
        spreads=model.deviations,
    )
    valid_vector = F.when(
        F.size(column) == len(model.centre.origin), _valid_vector_or_null(column)
    )
    return with_arrow_fields(df, kernel, {"whitened": "ARRAY<DOUBLE>"}, valid_vector)


def _valid_vector_or_null(column: str) -> Column:
    vector = F.col(column).cast("ARRAY<DOUBLE>")
    return F.when((F.size(vector) > 0) & F.forall(vector, is_finite), vector)


def _compute_centre(vectors: DataFrame) -> CentringStats:
    """Compute centring stats relative to one input vector, so a large offset loses no precision."""
    by_width = vectors.groupBy(F.size("vector").alias("width"))
    width_stats = by_width.agg(F.count("*").alias("n"), F.min("vector").alias("origin"))
    most_common = width_stats.orderBy(F.desc("n"), "width").first()
    if most_common is None:
        return CentringStats(0, np.zeros(0), np.zeros(0), 1.0)
    offset = F.col("x") - F.lit(np.array(most_common.origin))[F.col("axis")]
    _, sums, max_abs_offsets = np.transpose(
        vectors.where(F.size("vector") == most_common.width)
        .select(F.posexplode("vector").alias("axis", "x"))
        .groupBy("axis")
        .agg(F.sum(offset), F.max(F.abs(offset)))
        .orderBy("axis")
        .take(most_common.width)
    )
    return CentringStats(
        most_common.n,
        np.array(most_common.origin),
        sums,
        2.0 ** (math.frexp(max_abs_offsets.max())[1] - 1),
    )


def _compute_r_factor(vectors: DataFrame, centre: CentringStats) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the centred and scaled rows."""
    width, factors = len(centre.origin), []
    while True:
        orthogonalise = partial(
            cholesky_qr.orthogonalise, centre=centre, factors=tuple(factors)
        )
        gram = _compute_moment_matrix(vectors, orthogonalise, width, width)[1:, 1:]
        if (
            factors
            and np.linalg.norm(gram - np.eye(width), 2) <= NEAR_IDENTITY_TOLERANCE
        ):
            final_factor = np.linalg.cholesky(gram, upper=True)
            break
        if len(factors) == MAX_SHIFTED_PASSES:
            # The data is rank-deficient, so the Gram matrix stays singular.
            eigenvalues, eigenvectors = np.linalg.eigh(gram)
            final_factor = np.linalg.qr(
                np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T, mode="r"
            )
            break
        factors.append(cholesky_qr.shifted_cholesky(gram, centre.n))
    return reduce(np.matmul, reversed(factors), final_factor)


def _compute_moment_matrix(
    vectors: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    width: int,
    output_width: int,
) -> np.ndarray:
    """Sum the outer product z z' over all rows, where z is the transformed vector prefixed with 1."""
    partial_sums = vectors.mapInArrow(
        partial(cholesky_qr.partial_moments, transform=transform, width=width),
        "entry BIGINT, total DOUBLE",
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((output_width + 1, output_width + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return moments + np.triu(moments, 1).T
