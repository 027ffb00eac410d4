"""Column expressions for rating records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_KEYS = ("user_id", "movie_id")
RATING_COLUMNS = (*PAIR_KEYS, "rating", "ts")

# Inclusive bounds of the star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check that a rating is in range for modeling. NaN sorts above all numbers, so it fails."""
    return F.col(rating_col).between(MIN_RATING, MAX_RATING)


def recency_key(*tie_breakers: Column) -> Column:
    """Build a sort key for versions of a user-movie pair: timestamp (nulls first), then rating."""
    return F.struct("ts", "rating", *tie_breakers)


def pair_digest(seed: int) -> Column:
    """Return the MD5 hex of `seed:user_id:movie_id`, a random order reproducible in any tool."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *PAIR_KEYS))


def digest_to_long(digest: Column, n_digits: int) -> Column:
    """Parse the first `n_digits` of a hex digest as an unsigned integer."""
    return F.conv(F.substring(digest, 1, n_digits), 16, 10).cast("bigint")


def pair_fold(n_folds: int, seed: int) -> Column:
    """Assign a fold in 1..`n_folds` by user-movie pair, so duplicates cannot leak across folds."""
    return (digest_to_long(pair_digest(seed), 8) % n_folds + 1).cast("int")


def format_rating(rating_col: str = "rating") -> Column:
    """Format a rating as its shortest decimal string: `4`, `4.5`, `3.75`."""
    return F.regexp_replace(F.col(rating_col).cast("string"), r"\.0\z", "")
