"""Curated ratings, related movies and rising movies on rows made up for the test."""

from __future__ import annotations

import os

import pytest

from marquee.operators.related import related_movies
from marquee.plans import curation
from marquee.plans.curation import curate_ratings
from marquee.session import small_tasks
from marquee.streaming import rising
from tests.golden import MOVIES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA

MOVIES = [(1, "A", None), (2, "A", None), (3, "A", "Drama"), (4, None, "War"), (5, None, "War")]


def test_curation_keeps_the_latest_row_and_accounts_for_all(spark, scratch_dir):
    rows = [(1, 2, 3, 50), (1, 1, 5, 50), (1, 1, 2, None), (1, 1, 2, None), (1, 3, 4, 9), (1, 4, 4, 9), (1, 5, 1, 9)]
    invalid = [(None, None, None, None), (1, 1, None, 5), (1, 1, 0, 5), (1, 1, 0, 5), (1, 1, 6, 5), (9, 1, 3, 5), (1, 99, 3, 5)]
    ratings = spark.createDataFrame(rows + invalid, RATINGS_SCHEMA)
    users = spark.createDataFrame([(1, "F", 1, 1, "1")], USERS_SCHEMA)
    clean = curate_ratings(spark, ratings, spark.createDataFrame(MOVIES, MOVIES_SCHEMA), users, scratch_dir + "/run")
    assert sorted(map(tuple, clean.collect())) == [(1, 1, 5, 50, 4), (1, 3, 4, 9, 1), (1, 4, 4, 9, 1), (1, 5, 1, 9, 1)]
    apart = spark.read.parquet(scratch_dir + "/run/quarantine")
    assert sorted(map(str, apart.drop("reason").collect())) == sorted(map(str, spark.createDataFrame(invalid, RATINGS_SCHEMA).collect()))
    assert {r.reason for r in apart.collect()} == {"missing value", "rating out of range", "unknown user", "unknown movie"}


def test_curation_fails_if_rows_are_lost(spark, scratch_dir):
    # A repeated user id, which the register rules out, would double rows.
    users = spark.createDataFrame([(1, "F", 1, 1, "1")] * 2, USERS_SCHEMA)
    ratings = spark.createDataFrame([(1, 1, 5, 1)], RATINGS_SCHEMA)
    with pytest.raises(ValueError, match="1 ratings landed"):
        curate_ratings(spark, ratings, spark.createDataFrame(MOVIES, MOVIES_SCHEMA), users, scratch_dir + "/run")


def test_curation_runs_in_tasks_of_bounded_size(spark, scratch_dir, monkeypatch):
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before, seen, judge = [spark.conf.get(name) for name in names], [], curation.judge_ratings

    def noted(*tables):
        seen.append([spark.conf.get(name) for name in names])
        return judge(*tables)

    monkeypatch.setattr(curation, "judge_ratings", noted)
    ratings = spark.createDataFrame([(1, 1, 5, 1)], RATINGS_SCHEMA)
    users = spark.createDataFrame([(1, "F", 1, 1, "1")], USERS_SCHEMA)
    curate_ratings(spark, ratings, spark.createDataFrame(MOVIES, MOVIES_SCHEMA), users, scratch_dir + "/run")
    assert seen == [[before[0], "16m", "16m"]]
    with pytest.raises(KeyError), small_tasks(spark, 300_000_001):
        assert spark.conf.get(names[0]) == "301"
        raise KeyError
    assert [spark.conf.get(name) for name in names] == before


def test_related_movies_by_shared_audience(spark):
    # Users 1-3 like movies 1 and 2, user 1 also 3; user 4 likes 2 alone; a repeat and a re-rate count once.
    likes = [(u, m, 5, 0) for u in (1, 2, 3) for m in (1, 2)] + [(1, 3, 4, 0), (4, 2, 4, 0), (1, 1, 5, 0), (1, 1, 4, 7), (2, 3, 3, 0), (1, 99, 5, 0)]
    found = related_movies(spark.createDataFrame(likes, RATINGS_SCHEMA), spark.createDataFrame(MOVIES, MOVIES_SCHEMA), min_common=1, k=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, "A", 0.75, 3), (2, 1, 1, "A", 0.75, 3), (3, 1, 1, "A", 1 / 3, 1)]


def test_rising_movies_after_late_rows_and_a_stop_inside_a_batch(spark, scratch_dir, monkeypatch):
    january, february = 978307200, 980985600
    waves = [
        [(1, 1, 5, february), (1, 1, None, february), (1, None, 5, january), (None, 3, 5, february - 1)],
        [(2, 1, 5, january), (2, 3, 5, february), (2, 99, 5, february), (2, 3, 5, None)],
        [(3, 1, 5, february), (3, 3, 5, january), (3, 3, 5, february + 86400 * 28)],
    ]
    landing, counts, progress = (os.path.join(scratch_dir, name) for name in ("landing", "counts", "progress"))
    for wave in waves:
        spark.createDataFrame(wave, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    append, calls = rising.append_counts, []

    def stop_after_writing(counts_dir, changed):
        append(counts_dir, changed)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(rising, "append_counts", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        rising.follow_ratings(spark, landing, counts, progress, files_per_batch=1)
    result = rising.follow_ratings(spark, landing, counts, progress, files_per_batch=1)
    assert len(calls) == 4
    found = rising.rising_movies(result, spark.createDataFrame(MOVIES, MOVIES_SCHEMA))
    assert sorted((str(r.month), r.rank, r.movie_id, r.num_ratings, r.previous_ratings, r.rise) for r in found.collect()) == [
        ("2001-01-01", 1, 3, 2, 0, 2), ("2001-01-01", 2, 1, 1, 0, 1), ("2001-02-01", 1, 1, 3, 1, 2)
    ]


def test_counts_are_divided_by_their_number_and_a_month_may_be_missing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(rising, "COUNTS_PER_TASK", 2)
    january, march, april = 978307200, 983404800, 986083200
    rows = [(1, 1, 5, january), (2, 1, 5, january), (1, 1, 5, march), *[(u, 1, 5, april) for u in (1, 2, 3)]]
    landing, counts, progress = (os.path.join(scratch_dir, name) for name in ("landing", "counts", "progress"))
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(landing)
    result = rising.follow_ratings(spark, landing, counts, progress)
    assert result.rdd.getNumPartitions() == 2
    found = rising.rising_movies(result, spark.createDataFrame(MOVIES, MOVIES_SCHEMA))
    assert sorted((str(r.month), r.previous_ratings, r.rise) for r in found.collect()) == [
        ("2001-01-01", 0, 2), ("2001-03-01", 0, 1), ("2001-04-01", 1, 2)
    ]
