"""Parsers for raw text files: `::`-delimited ratings and movies, and space-separated triplets.

The formats have no header and no quoting. Parsing is strict and attempts no repairs: each line is
either converted to a typed row or returned unchanged for quarantine, and never fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.ratings import MAX_RATING, MIN_RATING
from ratinglab.operators.ordering import number_rows

# Regex patterns for the fields. An id of up to 18 digits always fits in a 64-bit integer.
ID_PATTERN = "[0-9]{1,18}"
CATALOGUE_ID_PATTERN = rf"{ID_PATTERN}(?:\.0+)?"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"
DELIMITER = "::"


@dataclass(frozen=True)
class ParsedLines:
    """A DataFrame of `raw_line` values with its validation and field extraction expressions."""

    lines: DataFrame
    fault: Column
    fields: dict[str, Column]

    @property
    def accepted(self) -> DataFrame:
        """Valid lines, with `raw_line` replaced by typed columns."""
        return (
            self.lines.where(self.fault.isNull())
            .withColumns(self.fields)
            .drop("raw_line")
        )

    @property
    def rejected(self) -> DataFrame:
        """Invalid lines, unchanged, with the first validation error in `fault`."""
        return self.lines.where(self.fault.isNotNull()).withColumn("fault", self.fault)


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read UTF-8 text files into a `raw_line` column, splitting on LF, CR or CRLF by default."""
    return spark.read.schema("raw_line STRING").text(path, lineSep=line_end)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a sequential, 1-based `line_id` to `read_lines` output, ordered by file and position."""
    sort_columns = {
        "file": F.col("_metadata.file_path"),
        "block": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    numbered_df = number_rows(
        lines.withColumns(sort_columns), list(sort_columns), "line_id"
    )
    return numbered_df.select("line_id", "raw_line")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches. Unlike `$`, `\\z` rejects a trailing line terminator."""
    return text.rlike(rf"\A{pattern}\z")


def parse_rating_lines(lines: DataFrame) -> ParsedLines:
    """Parse `user::movie::rating::ts`."""
    raw_line = F.col("raw_line")
    parts = F.split(raw_line, DELIMITER)
    user, movie, raw_rating, ts = (
        _extract_field(DELIMITER, position) for position in (1, 2, 3, 4)
    )
    rating = raw_rating.try_cast("double")
    # A single regex match covers nearly every line; only malformed ones are checked field by field.
    is_well_formed = is_full_match(
        raw_line,
        DELIMITER.join(
            [ID_PATTERN, ID_PATTERN, DECIMAL_PATTERN, EPOCH_SECONDS_PATTERN]
        ),
    )
    error_code = (
        F.when(is_well_formed, _rating_scale_error(rating))
        .when(F.array_size(parts) != 4, "field_count")
        .when(
            ~(
                is_full_match(parts[0], ID_PATTERN)
                & is_full_match(parts[1], ID_PATTERN)
            ),
            "bad_id",
        )
        .when(~is_full_match(parts[2], DECIMAL_PATTERN), "bad_rating")
        .otherwise("bad_ts")
    )
    fields = {
        "user_id": user.try_cast("bigint"),
        "movie_id": movie.try_cast("bigint"),
        "rating": rating,
        "ts": ts.try_cast("bigint"),
    }
    return ParsedLines(lines, error_code, fields)


def parse_movie_lines(lines: DataFrame) -> ParsedLines:
    """Parse `movie::title::genres`.

    Lines are split on the first two delimiters only, and missing fields default to an empty string.
    An id may have a zero fractional part, such as `12.0`.
    """
    parts = F.split("raw_line", DELIMITER, 3)
    movie, title, genres = (
        F.coalesce(F.get(parts, index), F.lit("")) for index in range(3)
    )
    fields = {
        "movie_id": F.substring_index(movie, ".", 1).try_cast("bigint"),
        "title": title,
        "genres": genres,
    }
    return ParsedLines(
        lines, F.when(~is_full_match(movie, CATALOGUE_ID_PATTERN), "bad_id"), fields
    )


def parse_triplet_lines(lines: DataFrame) -> ParsedLines:
    """Parse `user movie rating` (kind `train`) and `user movie` (kind `score`), ids from 1."""
    user, movie = (
        _extract_field(" ", position).try_cast("bigint") for position in (1, 2)
    )
    rating = F.get(F.split("raw_line", " "), 2).try_cast("double")
    is_well_formed = is_full_match(
        F.col("raw_line"), f"{ID_PATTERN} {ID_PATTERN}(?: {DECIMAL_PATTERN})?"
    )
    range_error = F.when(F.least(user, movie) < 1, "bad_id").otherwise(
        _rating_scale_error(rating)
    )
    fields = {
        "kind": F.when(rating.isNull(), "score").otherwise("train"),
        "user_id": user,
        "movie_id": movie,
        "rating": rating,
    }
    return ParsedLines(
        lines, F.when(is_well_formed, range_error).otherwise("malformed"), fields
    )


def _extract_field(delimiter: str, position: int) -> Column:
    """Extract a field from a well-formed line without the per-row regex compilation of `split`."""
    return F.substring_index(
        F.substring_index("raw_line", delimiter, position), delimiter, -1
    )


def _rating_scale_error(rating: Column) -> Column:
    return F.when(~rating.between(MIN_RATING, MAX_RATING), "off_scale")
