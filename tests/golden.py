"""A small hand-checked dataset, made up for the tests: six movies, five
users, thirteen ratings.

Movie 99 is not in the catalogue, movie 60 has no ratings, user 5 rates
nothing and nobody gives three stars.  User 1's two ratings fall either side
of the UTC new year 2001.
"""

from __future__ import annotations

MOVIE_LINES = [
    "10::Alpha (1990)::Action|Drama",
    "20::Café Beta (1991)::Drama",
    "30::Gamma: Part II (1992)::Action|Sci-Fi",
    "40::Delta (1993)::Comedy",
    "50::Epsilon (1994)::Action",
    "60::Unrated (1995)::Western",
]

USER_LINES = [
    "1::F::1::10::00123",
    "2::M::25::12::12345-6789",
    "3::M::25::0::20000",
    "4::F::56::13::30000",
    "5::M::35::7::40000",
]

T0 = 965000000
RATING_ROWS = [
    (1, 10, 5, 978307199),
    (1, 20, 2, 978307200),
    (2, 10, 4, T0),
    (2, 20, 5, T0),
    (2, 30, 5, T0),
    (2, 40, 4, T0),
    (3, 10, 5, T0),
    (3, 30, 4, T0),
    (3, 50, 2, T0),
    (4, 10, 1, T0),
    (4, 40, 5, T0),
    (4, 50, 5, T0),
    (4, 99, 4, T0),
]

RATING_LINES = [f"{u}::{m}::{r}::{t}" for u, m, r, t in RATING_ROWS]

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, timestamp_val bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
USERS_SCHEMA = "user_id bigint, gender string, age int, occupation int, zipcode string"


def frames(spark):
    """The golden ratings, movies and users as DataFrames."""
    ratings = spark.createDataFrame(RATING_ROWS, RATINGS_SCHEMA)
    movies = spark.createDataFrame(
        [(int(a), b, c) for a, b, c in (line.split("::") for line in MOVIE_LINES)], MOVIES_SCHEMA
    )
    users = spark.createDataFrame(
        [(int(a), b, int(c), int(d), e) for a, b, c, d, e in (line.split("::") for line in USER_LINES)],
        USERS_SCHEMA,
    )
    return ratings, movies, users


def lines_frame(spark, lines):
    """Text lines as a ``line_no, line`` table."""
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
