"""Stored layouts: contents, files, plans and refreshes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.functions.expressions import user_bucket, utc_year
from marquee.operators import layout, sampling
from marquee.plans.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ratings(spark, sf01):
    return load_table(spark, sf01, "ratings")


@pytest.fixture(scope="module")
def users(spark, sf01):
    return load_table(spark, sf01, "users")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_partitioned_copy_keeps_the_multiset(spark, ratings):
    stored = layout.partition_by_rating(ratings)
    assert _bag(stored) == _bag(ratings)


def test_partition_filter_reaches_the_scan(spark, ratings):
    layout.partition_by_rating(ratings)
    plan = _plan(sampling.count_with_rating(spark.table("ratings_partitioned")))
    assert "PartitionFilters: [isnotnull(rating" in plan and "= 5)" in plan


def test_year_partition_filter(spark, ratings):
    stored = layout.partition_by_year(ratings)
    plan = _plan(sampling.count_in_year(stored))
    assert "PartitionFilters" in plan and "year_rated" in plan


def test_one_file_per_partition_and_bucket(spark, ratings):
    layout.partition_and_bucket(ratings, n=8)
    files = spark.table("ratings_optimized").select(F.col("_metadata.file_path").alias("p")).distinct().collect()
    dirs = Counter(os.path.dirname(r.p) for r in files)
    names = [os.path.basename(r.p) for r in files]
    assert all(1 <= c <= 8 for c in dirs.values())
    # Bucket ids in file names are unique within each partition folder.
    per_dir = Counter((os.path.dirname(r.p), os.path.basename(r.p).split("_")[-1].split(".")[0]) for r in files)
    assert max(per_dir.values()) == 1 and len(names) == len(files)
    stats = layout.layout_stats(spark, "ratings_optimized").collect()[0]
    assert stats.num_buckets == 8 and stats.bucket_columns == "user_id"
    assert stats.num_files == len(files) and stats.num_partitions == len(dirs)
    assert stats.num_rows == ratings.count() and stats.total_bytes > 0


def test_buckets_match_the_sample_predicate(spark, ratings):
    stored = layout.bucket_ratings(ratings, n=10)
    with_file = stored.select("user_id", F.col("_metadata.file_name").alias("f"))
    pairs = with_file.where(F.col("user_id").isNotNull()).select(
        "user_id", user_bucket("user_id", 10).alias("b"), F.regexp_extract("f", r"_(\d{5})", 1).cast("int").alias("file_bucket")
    )
    assert pairs.where(F.col("b") != F.col("file_bucket") + 1).count() == 0
    # The ten samples are disjoint, complete and never split a user.
    sizes = [sampling.bucket_sample(ratings, x, 10).count() for x in range(1, 11)]
    assert sum(sizes) == ratings.where(F.col("user_id").isNotNull()).count()
    assert pairs.groupBy("user_id").agg(F.count_distinct("b").alias("k")).where("k > 1").count() == 0


def test_bucketed_join_has_no_exchange_below_it(spark, ratings, users):
    rb = layout.bucket_ratings(ratings, n=10)
    ub = layout.bucket_users(users, n=10)
    plan = _plan(sampling.demographic_ratings(rb, ub))
    join_part = plan.split("SortMergeJoin", 1)[1] if "SortMergeJoin" in plan else plan.split("HashJoin", 1)[1]
    assert "Exchange hashpartitioning(user_id" not in join_part


def test_no_python_in_plans(spark, ratings, users):
    for df in [sampling.demographic_ratings(ratings, users), layout.with_year_rated(ratings)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_refresh_replaces_only_batch_years(spark, ratings):
    table = "refresh_case"
    layout.partition_by_year(ratings.where(F.col("rating") >= 3), table)
    batch = ratings.where(utc_year("timestamp_val") == 2002)
    after = layout.refresh_year_partitions(batch, table)
    again = layout.refresh_year_partitions(batch, table)
    expected = layout.with_year_rated(ratings)
    expected = expected.where(
        ((F.col("rating") >= 3) & (F.col("year_rated").isNull() | (F.col("year_rated") != 2002)))
        | (F.col("year_rated") == 2002)
    )
    assert _bag(after) == _bag(expected) == _bag(again)


def test_reconcile_detects_a_lost_row(spark, ratings):
    layout.bucket_ratings(ratings.limit(10), table="short_copy")
    with pytest.raises(ValueError):
        layout.reconcile_layouts(spark, ratings, "ratings", ["short_copy"])


def test_a_sample_reads_only_the_files_of_its_bucket(spark, ratings):
    stored = layout.partition_and_bucket(ratings, table="sampled_case", n=8)
    for x in (1, 8):
        every = sampling.sampled_top_items(stored, x=x, y=8)
        one = sampling.sampled_top_items(stored, x=x, y=8, stored_buckets=8)
        assert one.collect() == every.collect() != []
        scan = one._jdf.queryExecution().executedPlan()
        scan = scan.executedPlan() if "AdaptiveSparkPlan" in scan.nodeName() else scan
        while scan.children().nonEmpty():
            scan = scan.children().head()
        while "Stage" in scan.nodeName():
            scan = scan.plan()
            while scan.children().nonEmpty():
                scan = scan.children().head()
        assert scan.metrics().apply("numFiles").value() == 1


def test_many_rows_without_a_user_spread_over_files(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 4 == 0, F.col("id") % 50).cast("int").alias("user_id"),
        F.col("id").cast("int").alias("movie_id"),
        F.lit(3).alias("rating"),
        F.lit(1_000_000_000).cast("long").alias("timestamp_val"),
    )
    for name, stored in (
        ("spread_case", layout.write_layout(rows, "spread_case", None, "user_id", 2, one_file_per_bucket=False)),
        ("spread_orc_case", layout.write_layout(rows, "spread_orc_case", "rating", "user_id", 2, "user_id", "orc", one_file_per_bucket=False)),
    ):
        assert stored.count() == 4000, name
        files = stored.select("user_id", F.col("_metadata.file_name").alias("f"))
        assert files.where("user_id IS NULL").select("f").distinct().count() > 1, name
        bucket = F.regexp_extract("f", r"_(\d{5})", 1)
        assert files.groupBy("user_id").agg(F.count_distinct(bucket).alias("n")).where("n > 1").count() == 0, name


def test_two_shuffles_of_the_ratings_make_all_five_copies(spark, ratings, users, monkeypatch):
    shuffled, frame = [], type(ratings)
    for name in ("repartition", "hint"):
        def noted(df, *args, plain=getattr(frame, name)):
            shuffled.append(df.columns)
            return plain(df, *args)

        monkeypatch.setattr(frame, name, noted)
    layout.build_layouts(spark, ratings, users)
    assert sum("movie_id" in columns for columns in shuffled) == 2
    expected = _bag(ratings)
    for name, source in layout.LAYOUT_SOURCES.items():
        if source == "ratings":
            assert _bag(spark.table(name).select(*layout.RATING_COLUMNS)) == expected, name


def test_an_empty_gender_is_refused(spark):
    users = spark.createDataFrame([(1, "", 25, 3, "10001")], "user_id int, gender string, age int, occupation int, zipcode string")
    with pytest.raises(Exception, match="empty gender"):
        layout.partition_by_gender(users, table="empty_gender_case")
