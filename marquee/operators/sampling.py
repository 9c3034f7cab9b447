"""Queries on the stored layouts: partition-pruned counts, histograms and
deterministic user-bucket samples.

A bucket sample keeps *all* ratings of the users whose hash falls in the
bucket, so per-user statistics inside a sample are exact.  Buckets use the
same hash as Spark's ``bucketBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import age_group, round_mean_half_away, user_bucket
from marquee.operators._sql import age_group as sql_age_group, round_mean as sql_round_mean, spark_bucket_ctes


def count_with_rating(ratings_partitioned: DataFrame, rating: int = 5) -> DataFrame:
    """Rows with one rating value; on the rating-partitioned table only that
    partition is read."""
    return ratings_partitioned.where(F.col("rating") == rating).agg(F.count(F.lit(1)).alias("excellent_ratings"))


COUNT_WITH_RATING_SQL = "SELECT count(*) AS excellent_ratings FROM ratings WHERE rating = 5"


def age_histogram(users_partitioned: DataFrame, gender: str = "F") -> DataFrame:
    """Users per age code for one exact gender value, ordered by code, NULL first."""
    counts = users_partitioned.where(F.col("gender") == gender).groupBy("age").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("age", age_group("age").alias("age_group"), "count").orderBy(F.col("age").asc_nulls_first())


AGE_HISTOGRAM_SQL = f"""
SELECT age, {sql_age_group('age')} AS age_group, count(*) AS count FROM users WHERE gender = 'F'
GROUP BY age ORDER BY age NULLS FIRST
"""


def count_in_year(ratings_by_year: DataFrame, year: int = 2000) -> DataFrame:
    """Rows given in one UTC year, named ``ratings_<year>``; on the
    year-partitioned table only that partition is read."""
    return ratings_by_year.where(F.col("year_rated") == year).agg(F.count(F.lit(1)).alias(f"ratings_{year}"))


COUNT_IN_YEAR_SQL = "SELECT count(*) AS ratings_2000 FROM ratings WHERE year(epoch_ms(timestamp_val * 1000)) = 2000"


def bucket_sample(ratings: DataFrame, x: int = 1, y: int = 10, on: str = "user_id") -> DataFrame:
    """Every row whose ``on`` key is in bucket ``x`` (1-based) of ``y``.  The
    ``y`` samples partition the rows with a non-NULL key."""
    return ratings.where(user_bucket(on, y) == x)


BUCKET_SAMPLE_SQL = f"""
WITH {spark_bucket_ctes('ratings', 'user_id', 10)}
SELECT user_id, movie_id, rating, timestamp_val FROM b_out WHERE bucket = 1
"""


def sample_size(sample: DataFrame) -> DataFrame:
    """The size of a sample as one ``sample_size`` row."""
    return sample.agg(F.count(F.lit(1)).alias("sample_size"))


def bucket_means(ratings: DataFrame, buckets: Sequence[int] = (1, 2, 3), y: int = 10) -> DataFrame:
    """Unrounded mean rating of each requested bucket, one row per distinct
    requested bucket (NULL for an empty bucket).  One grouped pass over the
    rows of the requested buckets, never a pooled mean."""
    wanted = sorted(set(int(b) for b in buckets))
    spark = ratings.sparkSession
    requested = spark.createDataFrame([(b,) for b in wanted], "bucket int")
    means = (
        ratings.select(user_bucket("user_id", y).cast("int").alias("bucket"), "rating")
        .where(F.col("bucket").isin(wanted))
        .groupBy("bucket")
        .agg(F.avg("rating").alias("avg_rating_sample"))
    )
    return requested.join(means, "bucket", "left")


BUCKET_MEANS_SQL = f"""
WITH {spark_bucket_ctes('ratings', 'user_id', 10)},
req AS (SELECT CAST(b AS INTEGER) AS bucket FROM (VALUES (1), (2), (3)) v(b))
SELECT req.bucket, avg(b_out.rating) AS avg_rating_sample
FROM req LEFT JOIN b_out ON b_out.bucket = req.bucket GROUP BY req.bucket
"""


def demographic_ratings(ratings_bucketed: DataFrame, users_bucketed: DataFrame) -> DataFrame:
    """Unrounded mean and row count per (gender, age) over ratings joined to
    users on user_id.  With both tables bucketed alike on user_id, the per-user
    pre-aggregation and the join need no shuffle; only the small per-user rows
    are regrouped by demographic."""
    per_user = ratings_bucketed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c")
    )
    joined = per_user.join(users_bucketed.select("user_id", "gender", "age"), "user_id")
    per_group = joined.groupBy("gender", "age").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("num_ratings")
    )
    return per_group.select(
        "gender",
        "age",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_rating"),
        "num_ratings",
    ).orderBy(F.col("gender").asc_nulls_last(), F.col("age").asc_nulls_last())


DEMOGRAPHIC_RATINGS_SQL = """
SELECT u.gender, u.age, avg(r.rating) AS avg_rating, count(*) AS num_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY u.gender, u.age ORDER BY u.gender, u.age
"""


def sampled_top_items(
    ratings_optimized: DataFrame, rating: int = 5, x: int = 1, y: int = 8, k: int = 10, stored_buckets: int | None = None
) -> DataFrame:
    """Most ``rating``-starred movies among the users of bucket ``x`` of ``y``;
    ties by movie id.  Only the ``rating`` partition is read, and of it only the
    files of the bucket if the table is stored in ``stored_buckets`` = ``y``
    buckets of users."""
    sample = ratings_optimized.where((F.col("rating") == rating) & F.col("movie_id").isNotNull())
    if stored_buckets == y:
        # Spark ends the names of bucket files with the number of the bucket, from 0.
        sample = sample.where(F.col("_metadata.file_name").rlike(f"_{x - 1:05d}(\\.|$)"))
    sample = sample.where(user_bucket("user_id", y) == x)
    counts = sample.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_5star_ratings"))
    return counts.orderBy(F.col("num_5star_ratings").desc(), F.col("movie_id").asc()).limit(k)


SAMPLED_TOP_ITEMS_SQL = f"""
WITH {spark_bucket_ctes('ratings', 'user_id', 8)}
SELECT movie_id, count(*) AS num_5star_ratings FROM b_out
WHERE rating = 5 AND bucket = 1 AND movie_id IS NOT NULL
GROUP BY movie_id ORDER BY num_5star_ratings DESC, movie_id LIMIT 10
"""


def rating_year_trend(ratings_by_year: DataFrame) -> DataFrame:
    """Ratings and mean rating per UTC year, from the year-partitioned table
    (NULL year for NULL timestamps), ordered by year.  Each partition is
    aggregated where it lies; only one row per year and task is shuffled."""
    per_year = ratings_by_year.groupBy("year_rated").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.sum("rating").alias("s"), F.count("rating").alias("c")
    )
    return per_year.select(
        "year_rated", "num_ratings", round_mean_half_away("s", "c").alias("avg_rating")
    ).orderBy(F.col("year_rated").asc_nulls_last())


RATING_YEAR_TREND_SQL = f"""
SELECT CAST(year(epoch_ms(timestamp_val * 1000)) AS INTEGER) AS year_rated, count(*) AS num_ratings,
       {sql_round_mean('sum(rating)', 'count(rating)')} AS avg_rating
FROM ratings GROUP BY 1 ORDER BY 1 NULLS LAST
"""
