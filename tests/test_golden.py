"""Hand-checked results on the small golden dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import aggregates, layout, reports, sampling
from marquee.sources import delimited
from tests.golden import RATING_LINES, frames, lines_frame


@pytest.fixture(scope="module")
def golden(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def rows(spark):
    return delimited.read_delimited(lines_frame(spark, RATING_LINES))


def test_movie_rating_stats(rows):
    got = {(r.movie_id, r.avg_rating, r.num_ratings) for r in aggregates.movie_rating_stats(rows).collect()}
    assert got == {(10, 3.75, 4), (20, 3.5, 2), (30, 4.5, 2), (40, 4.5, 2), (50, 3.5, 2), (99, 4.0, 1)}


def test_user_activity(rows):
    got = {(r.user_id, r.num_ratings, r.avg_rating) for r in aggregates.user_activity(rows).collect()}
    assert got == {(1, 2, 3.5), (2, 4, 4.5), (3, 3, 3.67), (4, 4, 3.75)}


def test_genre_movie_counts(spark):
    from tests.golden import MOVIE_LINES

    got = {(r.genre, r.num_movies) for r in aggregates.genre_movie_counts(lines_frame(spark, MOVIE_LINES)).collect()}
    assert got == {("Action", 3), ("Drama", 2), ("Comedy", 1), ("Sci-Fi", 1), ("Western", 1)}


def test_rating_distribution(rows):
    got = [(x.rating, x.num_ratings) for x in reports.rating_distribution(rows).orderBy("rating").collect()]
    assert got == [(1, 1), (2, 2), (3, 0), (4, 4), (5, 6)]


def test_rating_distribution_empty(spark, rows):
    empty = reports.rating_distribution(rows.limit(0)).collect()
    assert [(x.rating, x.num_ratings, x.pct) for x in sorted(empty)] == [(s, 0, 0.0) for s in range(1, 6)]


def test_gender_summary(rows, golden):
    _, _, u = golden
    got = {tuple(x) for x in reports.gender_summary(rows, u).collect()}
    assert got == {("M", 3, 7, 4.14), ("F", 2, 6, 3.67)}


def test_gender_summary_without_ratings(rows, golden):
    _, _, u = golden
    got = {tuple(x) for x in reports.gender_summary(rows.limit(0), u).collect()}
    assert got == {("M", 3, 0, 0.0), ("F", 2, 0, 0.0)}


def test_dataset_summary(rows, golden):
    _, m, u = golden
    assert tuple(reports.dataset_summary(rows, m, u).collect()[0]) == (6, 13, 5, 2, 2)


def test_year_partitions(golden):
    r, _, _ = golden
    got = {x.year_rated: x["count"] for x in layout.with_year_rated(r).groupBy("year_rated").count().collect()}
    assert got == {2000: 12, 2001: 1}


def test_bucket_samples_with_two_buckets(golden):
    r, _, _ = golden
    one = sampling.bucket_sample(r, x=1, y=2)
    two = sampling.bucket_sample(r, x=2, y=2)
    assert {x.user_id for x in one.collect()} == {2, 4}
    assert {x.user_id for x in two.collect()} == {1, 3}
    means = {x.bucket: x.avg_rating_sample for x in sampling.bucket_means(r, buckets=(1, 2, 2), y=2).collect()}
    assert means == {1: 4.125, 2: 3.6}


def test_bucket_means_empty_bucket(golden):
    r, _, _ = golden
    got = {x.bucket: x.avg_rating_sample for x in sampling.bucket_means(r.where(F.col("user_id") == 1), (1, 2), 2).collect()}
    assert got == {1: None, 2: 3.5}


def test_counts_sum_to_the_rows(rows):
    total = rows.count()
    movie_sum = aggregates.movie_rating_stats(rows).agg(F.sum("num_ratings")).collect()[0][0]
    user_sum = aggregates.user_activity(rows).agg(F.sum("num_ratings")).collect()[0][0]
    assert movie_sum == user_sum == total
    # Without out-of-range ratings the distribution also accounts for every row.
    assert reports.rating_distribution(rows).agg(F.sum("num_ratings")).collect()[0][0] == total
