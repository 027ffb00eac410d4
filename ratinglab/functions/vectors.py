"""Column expressions for factor vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RANK = 20


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def vector_validation_error(
    vector_col: str = "factors", rank: int = DEFAULT_RANK
) -> Column:
    """Return a validation error code, or null if the vector has exactly `rank` finite values."""
    return (
        F.when(F.col(vector_col).isNull(), "missing")
        .when(F.array_size(vector_col) != rank, "wrong_length")
        .when(~F.forall(vector_col, is_finite), "not_finite")
    )


def unit_vector(vector_col: str) -> Column:
    """L2-normalize a non-zero vector in double precision."""
    return F.aggregate(
        vector_col,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda sum_squares: F.transform(vector_col, lambda x: x / F.sqrt(sum_squares)),
    )


def dot(left: str, right: str, rank: int = DEFAULT_RANK) -> Column:
    """Compute the dot product in double precision; null if either vector is null.

    The sum is unrolled because `zip_with` and `aggregate` are interpreted and would disable
    whole-stage codegen.
    """
    terms = (
        f"double(get(`{left}`, {i})) * double(get(`{right}`, {i}))" for i in range(rank)
    )
    return F.expr(" + ".join(terms))
