"""Test column expressions against hand-computed expected values."""

import hashlib

import pytest

from ratinglab.functions import catalogue
from ratinglab.functions.ratings import is_valid_rating, pair_digest, format_rating
from ratinglab.functions.vectors import dot, vector_validation_error
from ratinglab.runtime import literal_table
from tests.samples import NAN


def evaluate_columns(spark, schema, row, *columns):
    return tuple(literal_table(spark, [row], schema).select(*columns).first())


@pytest.mark.parametrize(
    ("title", "year", "age"),
    [
        ("2001: Redux (1968)", 1968, 51),
        ("R (1984) (2004)", 1984, 35),
        ("Soon (2022)", 2022, -3),
        ("Span (1990-1994) (19901)", None, None),
        ("Wide (１９９０)", None, None),
        (None, None, None),
    ],
)
def test_release_year_and_movie_age(spark, title, year, age):
    columns = catalogue.release_year(), catalogue.movie_age()
    assert evaluate_columns(spark, "title STRING", [title], *columns) == (year, age)


@pytest.mark.parametrize(
    ("genres", "key", "prefix"),
    [
        ("A", "A", "A"),
        ("A|B-C|D|E", "A-B-C", "A|B-C|D"),
        ("A|", "A-", "A|"),
        (None, "", None),
    ],
)
def test_genre_key_and_prefix(spark, genres, key, prefix):
    columns = catalogue.genre_key(), catalogue.genre_prefix(3)
    assert evaluate_columns(spark, "genres STRING", [genres], *columns) == (key, prefix)


def test_only_in_range_ratings_are_valid(spark):
    values = [None, NAN, float("inf"), 0.0, 0.5, 3.75, 4.0, 5.0, 5.01]
    ratings_df = literal_table(spark, [[value] for value in values], "rating DOUBLE")
    formatted = [
        text
        for (text,) in ratings_df.where(is_valid_rating())
        .select(format_rating())
        .collect()
    ]
    assert formatted == ["0.5", "3.75", "4", "5"]


def test_pair_digest_matches_md5(spark):
    (digest,) = evaluate_columns(
        spark, "user_id BIGINT, movie_id BIGINT", [7, 12], pair_digest(1)
    )
    assert digest == hashlib.md5(b"1:7:12").hexdigest()


@pytest.mark.parametrize(
    ("vector", "fault"),
    [
        ([1.0, 2.0], None),
        (None, "missing"),
        ([], "wrong_length"),
        ([1.0, None], "not_finite"),
        ([NAN, 1.0], "not_finite"),
        ([float("-inf"), 1.0], "not_finite"),
    ],
)
def test_vector_validation_errors(spark, vector, fault):
    assert evaluate_columns(
        spark, "factors ARRAY<FLOAT>", [vector], vector_validation_error(rank=2)
    ) == (fault,)


def test_dot_product_uses_double_precision(spark):
    row = [[4097.0, 1.0], [4097.0, 0.5]]
    product = evaluate_columns(
        spark, "a ARRAY<FLOAT>, b ARRAY<FLOAT>", row, dot("a", "b", 2)
    )
    assert product == (4097**2 + 0.5,)
