"""Stored tables, cohorts, the user register and demographic figures on the small
made-up dataset, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import cohorts, layout, sampling
from marquee.plans import register
from marquee.sources import catalog
from tests.golden import RATINGS_SCHEMA, USERS_SCHEMA, frames, lines_frame


@pytest.fixture(scope="module")
def golden(spark):
    return frames(spark)


def test_cohorts_by_first_month(spark):
    january, march = 978307200, 983404800
    rows = [(1, None, None, january + 5), (1, 2, 3, march), (1, 2, 3, march), (2, 1, 1, march - 1), (3, 1, 1, january), (None, 1, 1, 0), (4, 1, 1, None)]
    found = cohorts.retention_cohorts(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == [
        ("2001-01-01", 0, 2, 2, 1.0), ("2001-01-01", 2, 2, 1, 0.5), ("2001-02-01", 0, 1, 1, 1.0)
    ]


def test_delivery_replaces_whole_records_once(spark, scratch_dir):
    users = spark.createDataFrame([(1, "F", 1, 10, "00123"), (2, "M", 25, 1, "1"), (3, "M", 25, 0, "2")], USERS_SCHEMA)
    lines = lines_frame(spark, ["2::F::25::1::1", "2::m::x::1::1", "1::F::1::10::00123", "4::F::18::2::9", "", "no user"])
    first = register.apply_user_delivery(users, lines, scratch_dir + "/first")
    assert sorted(map(tuple, first.collect())) == [
        (1, "F", 1, 10, "00123", "kept"), (2, "m", None, 1, "1", "updated"), (3, "M", 25, 0, "2", "kept"), (4, "F", 18, 2, "9", "new")
    ]
    assert sorted(r.line for r in spark.read.parquet(scratch_dir + "/first/rejected").collect()) == ["", "no user"]
    again = register.apply_user_delivery(first.drop("change"), lines, scratch_dir + "/again")
    assert {r.change for r in again.collect()} == {"kept"} and again.drop("change").exceptAll(first.drop("change")).isEmpty()


def test_tables_previews_and_counts(golden, spark):
    ratings, movies, users = golden
    assert [r.movie_id for r in catalog.preview(movies, 2, order_by=["movie_id"]).collect()] == [10, 20]
    assert catalog.preview(movies, 99).count() == 6
    counts = catalog.table_counts({"r": ratings, "none": users.limit(0)})
    assert sorted(map(tuple, counts.collect())) == [("none", 0), ("r", 13)]


def test_sorted_orc_by_year(golden, spark):
    stored = layout.write_sorted_orc(golden[0], "worked_orc", n=2)
    assert sorted((r.user_id, r.movie_id, r.year_rated) for r in stored.where("user_id = 1").collect()) == [(1, 10, 2000), (1, 20, 2001)]
    assert sorted(r.partition for r in layout.list_partitions(spark, "worked_orc").collect()) == ["year_rated=2000", "year_rated=2001"]
    files = stored.select("user_id", F.col("_metadata.file_path").alias("file")).collect()
    by_file = {}
    for row in files:
        by_file.setdefault(row.file, []).append(row.user_id)
    assert all(name.endswith(".orc") and ids == sorted(ids) for name, ids in by_file.items())


def test_users_by_age_and_demographic_means(golden, spark):
    ratings, _, users = golden
    assert list(map(tuple, sampling.age_histogram(users, "F").collect())) == [(1, "Under 18", 1), (56, "56+", 1)]
    found = sampling.demographic_ratings(ratings, users).collect()
    assert list(map(tuple, found)) == [("F", 1, 3.5, 2), ("F", 56, 3.75, 4), ("M", 25, 29 / 7, 7)]
