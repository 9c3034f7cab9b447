"""Leaderboards, shares and activity on a few made-up rows with answers worked
out by hand: ties, a NULL rating, an unknown user and movies without a title."""

from __future__ import annotations

import pytest

from marquee.operators import aggregates, reports, sampling

USERS = [(1, "F", 1), (2, "M", 25), (3, "M", 25), (4, "F", 25)]
MOVIES = [(10, "Ten", "Action|Drama"), (20, "Twenty", "Drama"), (30, None, "Comedy")]
RATINGS = [
    (1, 10, 5), (1, 20, 4), (1, 99, 5),
    (2, 10, 4), (2, 20, 4),
    (3, 10, 3), (3, 30, None),
    (4, 20, 5),
    (9, 10, 1), (9, 20, 4),
]
MOVIE_STATS = [(10, 4.5, 300), (20, 4.5, 250), (30, 4.5, 250), (40, 5.0, 199), (50, 3.2, 300)]


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, "user_id int, gender string, age int").coalesce(1)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(MOVIES, "movie_id int, title string, genres string").coalesce(1)


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id int, movie_id int, rating int").coalesce(1)


@pytest.fixture(scope="module")
def stats(spark):
    return spark.createDataFrame(MOVIE_STATS, "movie_id int, avg_rating double, num_ratings bigint").coalesce(1)


def _rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_ranked_movies_and_boards(spark, stats):
    ranked = _rows(aggregates.ranked_top_movies(stats, k=4), "rank", "movie_id")
    assert ranked == [(1, 40), (2, 10), (3, 20), (4, 30)]
    people = spark.createDataFrame([(2, 3.0, 5), (1, 4.0, 5), (3, 2.0, 9)], "user_id int, avg_rating double, num_ratings bigint")
    boards = aggregates.leaderboard(stats, people, movies_k=3, users_k=2)
    assert sorted(_rows(boards, "board", "rank", "id")) == [
        ("movies_by_mean", 1, 40), ("movies_by_mean", 2, 10), ("movies_by_mean", 3, 20), ("users_by_count", 1, 3), ("users_by_count", 2, 1),
    ]


def test_report_boards_name_movies_without_a_title_by_id(stats, movies):
    assert _rows(reports.report_top_popular(stats, movies, k=4)) == [
        (10, "Ten", 300, 4.5), (50, "50", 300, 3.2), (20, "Twenty", 250, 4.5), (30, "30", 250, 4.5),
    ]
    assert _rows(reports.report_top_rated(stats, movies, k=3)) == [
        (10, "Ten", 4.5, 300), (20, "Twenty", 4.5, 250), (30, "30", 4.5, 250),
    ]


def test_bands_and_shares(spark, stats):
    bands = {r.band: (r.num_movies, r.pct) for r in aggregates.mean_rating_bands(stats).collect()}
    assert bands == {"= 5": (1, 20.0), ">= 4.5": (4, 80.0), ">= 4": (4, 80.0), ">= 3.5": (4, 80.0), "< 3.5": (1, 20.0)}
    counts = spark.createDataFrame([("Comedy", 1), ("Drama", 2), ("Action", 1)], "genre string, num_movies bigint")
    assert _rows(aggregates.genre_share(counts)) == [("Drama", 2, 50.0), ("Action", 1, 25.0), ("Comedy", 1, 25.0)]


def test_activity(ratings, users, movies):
    assert _rows(reports.top_genres_by_votes(ratings, movies)) == [("Drama", 8), ("Action", 4), ("Comedy", 1)]
    assert _rows(reports.activity_by_age(ratings, users)) == [(25, 5), (1, 3)]
    assert sorted(_rows(reports.user_demographics(users))) == [("age", "1", 1), ("age", "25", 3), ("gender", "F", 2), ("gender", "M", 2)]


def test_counts_and_years(spark, ratings):
    assert _rows(sampling.count_with_rating(ratings)) == [(3,)]
    years = spark.createDataFrame([(2000, 5), (2000, 4), (None, 3), (2001, None)], "year_rated int, rating int")
    assert _rows(sampling.rating_year_trend(years)) == [(2000, 2, 4.5), (2001, 1, None), (None, 1, 3.0)]
