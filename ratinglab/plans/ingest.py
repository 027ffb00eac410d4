"""Ingestion jobs that parse raw text lines into typed rows and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.ratings import RATING_COLUMNS
from ratinglab.operators.audits import judge_rating_lines
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.operators.versions import get_latest_movies
from ratinglab.sources.archives import with_delivery_line_ids, read_member_lines
from ratinglab.sources.lines import (
    ParsedLines,
    parse_movie_lines,
    parse_rating_lines,
    parse_triplet_lines,
)
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.tables import read_table

RATINGS_MEMBER = "data/ratings.dat"
MOVIES_MEMBER = "data/movies.dat"


def read_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read `user::movie::rating::ts` files into typed rows.

    Stores the text `files`, and in `rejected` every line that is malformed or off the scale.
    """
    outputs = Outputs.of_job(spark, "read_ratings", out_dir)
    return _parse_via_files(
        read_table(spark, data_dir, "rating_lines"), parse_rating_lines, outputs
    )


def read_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse `movie::title::genres` files into typed rows, preserving the text verbatim.

    Writes the text `files`. Lines without an integer id are written to `rejected`.
    """
    outputs = Outputs.of_job(spark, "read_movies", out_dir)
    return _parse_via_files(
        read_table(spark, data_dir, "movie_lines"), parse_movie_lines, outputs
    )


def read_triplets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse another team's space-delimited model input: training triplets and pairs to score.

    Writes the text `files` and the `rejected` lines.
    """
    outputs = Outputs.of_job(spark, "read_triplets", out_dir)
    lines = read_table(spark, data_dir, "triplet_lines")
    return _parse_via_files(lines, parse_triplet_lines, outputs)


def import_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw rating and movie lines into the input tables for downstream jobs.

    Writes `tables`, a directory usable as their `data_dir`, and the rejected lines of both inputs.
    Movies are deduplicated by keeping the last line per id. Returns each output's row count.
    """
    outputs = Outputs.of_job(spark, "import_tables", out_dir)
    ratings = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    movies = parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    tables = {
        "tables/ratings.parquet": ratings.accepted.select(*RATING_COLUMNS),
        "tables/movies.parquet": get_latest_movies(movies.accepted),
        "rejected_rating_lines": ratings.rejected,
        "rejected_movie_lines": movies.rejected,
    }
    counts = (
        df.agg(F.lit(name).alias("output"), F.count("*").alias("n_rows"))
        for name, df in zip(tables, outputs.write_all(**tables), strict=True)
    )
    return reduce(DataFrame.union, counts)


def import_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Load the zip archives in `data_dir` into a table of ratings joined to their movies.

    Both members are streamed from every archive that contains them, without extracting to disk.
    Movies are deduplicated by keeping the last line per id. Writes `rated_movies` with each
    rating's source `archive`, the `movies` catalogue, and the `rejected` lines with their archive
    and member.
    """
    outputs = Outputs.of_job(spark, "import_archives", out_dir)
    ratings = parse_rating_lines(read_member_lines(spark, data_dir, ratings_member))
    parsed_movies = parse_movie_lines(read_member_lines(spark, data_dir, movies_member))
    movies = dimension(
        get_latest_movies(with_delivery_line_ids(parsed_movies.accepted)), "movie_id"
    )
    joined, *_ = outputs.write_all(
        rated_movies=lookup(
            ratings.accepted.select("archive", *RATING_COLUMNS), movies
        ),
        movies=movies.frame,
        rejected=ratings.rejected.union(parsed_movies.rejected),
    )
    return joined


def validate_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each delivery's rating lines by validation result, so errors can be reported upstream.

    Writes the `report`. Lines that are not `ok` are written to `problems`.
    """
    outputs = Outputs.of_job(spark, "validate_deliveries", out_dir)
    lines = judge_rating_lines(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines", spread=True)),
        parse_movie_lines(read_table(spark, data_dir, "movie_lines")).accepted,
    )
    counts = lines.groupBy("delivery", "verdict").agg(
        F.count("*").alias("n"), F.min("line_id").alias("first_line_id")
    )
    report, _ = outputs.write_all(
        report=counts, problems=lines.where("verdict != 'ok'")
    )
    return report


def _parse_via_files(
    lines: DataFrame, parse: Callable[[DataFrame], ParsedLines], outputs: Outputs
) -> DataFrame:
    parsed = parse(outputs.write_text("files", lines))
    outputs.write("rejected", parsed.rejected)
    return parsed.accepted
