"""Expressions that extract features from a movie's title and genre list.

Text is not trimmed, case-folded or reordered, because genres are listed in order of relevance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF_YEAR = 2019
GENRE_KEY_DEPTH = 2
MAX_GENRE_DEPTH = 5


def release_year(title: Column | str = "title") -> Column:
    """Extract the first four-digit number in parentheses, or null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")


def movie_age(title: Column | str = "title", as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the years from release to `as_of_year`; negative for a future release."""
    return as_of_year - release_year(title)


def split_genres(genres: Column | str = "genres") -> Column:
    """Split pipe-delimited genres into an array, preserving empty entries."""
    return F.split(genres, r"\|")


def genre_prefix(
    depth: Column | int, genres: Column | str = "genres", sep: str = "|"
) -> Column:
    """Join up to `depth` leading genres with `sep`; null if `genres` is null."""
    return F.array_join(F.slice(split_genres(genres), 1, depth), sep)


def genre_key(genres: Column | str = "genres", depth: int = GENRE_KEY_DEPTH) -> Column:
    """Return the grouping key for the genre effect. Movies without genres map to `''`."""
    return F.coalesce(genre_prefix(depth, genres, "-"), F.lit(""))
