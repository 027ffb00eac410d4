"""Small synthetic tables for the tests. All titles, ids and malformed lines are made up."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratinglab.runtime import literal_table
from ratinglab.sources.tables import SCHEMAS

NAN = float("nan")
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

# Ids that collide when truncated to 32 bits or cast to double, plus boundary values.
EDGE_CASE_IDS = [7, 7 + 2**32, 2**53, 2**53 + 1, 2**63 - 1, -(2**63), 0, -3]

EDGE_CASE_MOVIES = [
    (None, None),
    ("", ""),
    ("2001: R (1984) (2004)", "A|B-C|D"),
    ("Twin (1999)", "A-B|C"),
    ("Twin (1999)", "A|"),
    ("twin (1999)", "|A"),
    (" Twin (1999) ", "a| A"),
    ("Café (2022)", "A|A|A"),
    ("Cafe\u0301 (2022)", "A|B|C|D|E|F|G|H"),
    ("Wide (１９９０)", "A|B|C|D|E|X"),
    ("Span (1990-1994) (19901)", "|"),
]

# Deliberately malformed or unusual lines, made up for the tests.
EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::ts",
    "1::2::4",
    "1::2::4::5::web",
    "1::2::::5",
    "1:::2::4::5",
    " 1::2::4::5",
    "1::2::4::5 ",
    "1::2::4::5\u2028",
    "1::2::4::5\r",
    "-1::2::4::5",
    "１::2::4::5",
    "1::2::4.::5",
    "1::2::4e0::5",
    "1::2::NaN::5",
    "1::2::0.4::5",
    "1::2::5.5::5",
    f"1::2::{'9' * 400}::5",
    "1::2::4::15464473140000",
    f"{'9' * 19}::2::4::5",
    f"{'9' * 18}::2::4::9999999999",
    "001::0102::4.50::0",
    "1::102::4.5::0",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "::No id (1999)::A",
    "m12::Bad id::A",
    "12.5::Fraction::A",
    "12.::Point::A",
    "101.00::Whole (1970)::A|B",
    '102::"Quoted" Film, The (1999)::A',
    "103::A::B (2000)::C",
    "104::Short",
    "105",
    "106:::Colon::A",
    "107::Line\u2028break (1980)::A",
    "900::First (1990)::A",
    "900::Second (1991)::B",
]
EDGE_CASE_TRIPLET_LINES = [
    *(
        "1 2 4.5",
        "1 2 4.5",
        "1 2",
        "007 8 5.0",
        "",
        "1",
        "0 2",
        "1 00 3",
        "1 2 9",
        "1 2 NA",
    ),
    *("1  2", "1\t2", "1 2 ", " 1 2", "4e+03 2 3", "1 2 3 4", "user movie rating"),
]


def create_ratings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a ratings DataFrame from (user, movie, rating) or (user, movie, rating, ts) rows."""
    return literal_table(spark, [(*row, None)[:4] for row in rows], SCHEMAS["ratings"])


def generate_skewed_ratings_df(
    spark: SparkSession, n_users: int, n_movies: int, ratings_per_user: int
) -> DataFrame:
    """Generate skewed ratings in Spark: every user rates movie 0 plus random movies."""
    return spark.range(n_users * ratings_per_user, numPartitions=2).selectExpr(
        f"id % {n_users} AS user_id",
        f"if(id < {n_users}, 0, pmod(xxhash64(id), {n_movies})) AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
        "pmod(xxhash64(id, 1), 120000000) AS ts",
    )


def generate_latent_factor_ratings(
    users: Sequence[int], movies: Sequence[int], density: float, seed: int = 0
) -> list[tuple]:
    """Generate half-star ratings from movie and user biases, one latent factor and noise."""
    rng = random.Random(seed)
    movie_params = {movie: (rng.gauss(0, 0.4), rng.gauss(0, 1)) for movie in movies}
    rows = []
    for user in users:
        user_bias = rng.gauss(0, 0.3)
        user_factor = rng.gauss(0, 0.8)
        rating_probability = density * rng.choice([0.3, 1, 1.7])
        for movie, (movie_bias, movie_factor) in movie_params.items():
            if rng.random() < rating_probability:
                rating = (
                    3.2
                    + movie_bias
                    + user_bias
                    + user_factor * movie_factor
                    + rng.gauss(0, 0.2)
                )
                ts = rng.randrange(1_300_000_000, 1_420_000_000)
                rows.append(
                    (user, movie, min(max(round(2 * rating) / 2, 0.5), 5.0), ts)
                )
    return rows


def generate_random_vector(rng: random.Random, rank: int = 20) -> list[float]:
    """Generate a vector of multiples of 1/64, so dot products are exact in any summation order."""
    return [1.75, *(rng.randrange(-40, 41) / 64 for _ in range(rank - 1))]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all eight input tables with nulls, duplicates, ties, edge-case ids and a hot key."""
    rng = random.Random(1)
    users = [*EDGE_CASE_IDS, *range(10, 80)]
    movies = [*EDGE_CASE_IDS, *range(100, 124)]
    ratings = generate_latent_factor_ratings(users, movies, 0.55)
    ratings += [
        (user, movie, 3.25, ts) for user, movie, _, ts in rng.sample(ratings, 30)
    ]
    ratings += [
        (*row[:3], rng.choice([None, 0, 1_325_203_200])) for row in ratings[::23]
    ]
    ratings += rng.sample(ratings, 60)
    ratings += [(500 + i, 100, 4.0, i) for i in range(25)]
    ratings += [(10, 500 + i, 2.0, None) for i in range(25)]
    ratings += [
        (11, 777, rating, 5)
        for rating in (None, NAN, NAN, -1.0, 0.0, 5.5, float("inf"))
    ]
    ratings += [(12, 101, 4.5, 1_400_000_000)] * (len(ratings) // 2)
    rng.shuffle(ratings)

    regular_movies = [
        (f"Film {n} ({1960 + 4 * n})", "|".join(rng.sample("ABCD", 2)))
        for n in range(20)
    ]
    catalogue_ids = [*movies[:-2], 888]
    catalogue = [
        (movie, *entry)
        for movie, entry in zip(
            catalogue_ids, EDGE_CASE_MOVIES + regular_movies, strict=True
        )
    ]

    new_ratings = generate_latent_factor_ratings(
        range(60, 100), range(100, 130), 0.3, seed=2
    )
    updates = [
        (user, movie, rng.choice([rating, 1.0, 5.0]), ts + rng.choice([-1, 0, 0, 1]))
        for user, movie, rating, ts in ratings[:150]
        if ts
    ]
    rating_lines = [
        "::".join(map(str, row)) for row in new_ratings + updates + new_ratings[:9]
    ] + EDGE_CASE_RATING_LINES
    rng.shuffle(rating_lines)
    movie_lines = [
        f"{movie}::{title}::{genres}" for movie, title, genres in catalogue[-14:]
    ]
    movie_lines += [*EDGE_CASE_MOVIE_LINES, "7", f"{7 + 2**32}"]

    def generate_factor_rows(ids: Sequence[int]) -> list[tuple]:
        base_vector = generate_random_vector(rng)
        edge_cases = [
            None,
            [],
            [1.0] * 25,
            [None, *base_vector[1:]],
            [NAN, *base_vector[1:]],
            [0.0] * 20,
            base_vector,
            base_vector,
        ]
        valid_vectors = [generate_random_vector(rng) for _ in ids[len(edge_cases) :]]
        return list(zip(ids, valid_vectors + edge_cases, strict=True))

    query_users = [*users, None, 999]
    query_movies = [*movies, None, 777, 888, 999]
    score_pairs = [
        (rng.choice(query_users), rng.choice(query_movies)) for _ in range(300)
    ]
    return {
        "ratings": ratings,
        "movies": catalogue,
        "rating_lines": [
            (n, 1 + 3 * n // len(rating_lines), line)
            for n, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "triplet_lines": list(enumerate(EDGE_CASE_TRIPLET_LINES)),
        "score_pairs": [
            (n, *pair)
            for n, pair in enumerate([*score_pairs, (None, None), (999, 999)])
        ],
        "user_factors": generate_factor_rows([*users[:40], 998]),
        "movie_factors": generate_factor_rows([*movies, 888]),
    }


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table with the declared schema of the input table `table_name`."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write input tables to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
