"""Clean the landed ratings, and keep what is invalid apart.

Every landed row ends up in one of two tables, and the job fails if they don't
add up.  Nothing is replaced: a rerun writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import small_tasks


def same_movies(movies: DataFrame) -> DataFrame:
    """The smallest id of each movie that is entered several times, with equal
    titles and equal genres: ``movie_id, known_as`` for every entry.  Entries
    without a title are movies of their own."""
    first = movies.where("title IS NOT NULL").groupBy("title", "genres").agg(F.min("movie_id").alias("known_as"))
    first = first.select(F.col("title").alias("f_title"), F.col("genres").alias("f_genres"), "known_as")
    same = (F.col("title") == F.col("f_title")) & F.col("genres").eqNullSafe(F.col("f_genres"))
    return movies.join(first, same, "left").select("movie_id", F.coalesce("known_as", "movie_id").alias("known_as"))


def judge_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every row with the id its movie is ``known_as``, and the ``reason`` why it
    is invalid, or null."""
    known_users = users.select(F.col("user_id").alias("known_user"))
    known_movies = same_movies(movies).withColumnRenamed("movie_id", "entry")
    found = ratings.join(known_users, F.col("user_id") == F.col("known_user"), "left").join(
        known_movies, F.col("movie_id") == F.col("entry"), "left"
    )
    reasons = [
        (F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull(), "missing value"),
        (~F.col("rating").between(1, 5), "rating out of range"),
        (F.col("known_user").isNull(), "unknown user"),
        (F.col("known_as").isNull(), "unknown movie"),
    ]
    reason = F.coalesce(*[F.when(wrong, F.lit(name)) for wrong, name in reasons])
    return found.select("user_id", "movie_id", "rating", "timestamp_val", "known_as", reason.alias("reason"))


def curate_ratings(spark: SparkSession, ratings: DataFrame, movies: DataFrame, users: DataFrame, output_dir: str) -> DataFrame:
    """Write ``output_dir/clean`` and ``output_dir/quarantine``, and return the
    clean table: ``user_id, movie_id, rating, timestamp_val, num_rows``.

    It has one row per user and movie: the latest valid rating (a missing time is
    the oldest, and of equal times the highest rating counts), under the smallest
    id of the movie's entries, and the number of valid rows it stands for.  The
    quarantine holds every other row as it was, with a ``reason``.  Raises a
    ``ValueError`` if both together don't have as many rows as ``ratings``.
    """
    base, landed = output_dir.rstrip("/"), ratings.count()
    # The joins and the search for the latest rows sort what a task gets.
    with small_tasks(spark, landed):
        # The joins run once; both tables are made from what they found.
        judge_ratings(ratings, movies, users).write.parquet(f"{base}/judged")
        judged = spark.read.parquet(f"{base}/judged")
        judged.where("reason IS NOT NULL").drop("known_as").write.parquet(f"{base}/quarantine")
        latest = F.max(F.struct("timestamp_val", "rating")).alias("latest")
        clean = judged.where("reason IS NULL").groupBy("user_id", "known_as").agg(latest, F.count(F.lit(1)).alias("num_rows"))
        clean.select(
            "user_id", F.col("known_as").alias("movie_id"), "latest.rating", "latest.timestamp_val", "num_rows"
        ).write.parquet(f"{base}/clean")

    written = spark.read.parquet(f"{base}/clean")
    kept = written.agg(F.sum("num_rows")).first()[0] or 0
    apart = spark.read.parquet(f"{base}/quarantine").count()
    if kept + apart != landed:
        raise ValueError(f"{landed} ratings landed, but {kept} are in the clean table and {apart} in quarantine")
    return written


CURATE_RATINGS_SQL = """
WITH known AS (SELECT m.movie_id, CASE WHEN title IS NULL THEN movie_id
                      ELSE min(movie_id) OVER (PARTITION BY title, genres) END AS known_as FROM movies m),
v AS (SELECT r.user_id, k.known_as AS movie_id, r.rating, r.timestamp_val
      FROM ratings r JOIN known k ON r.movie_id = k.movie_id
      WHERE r.rating BETWEEN 1 AND 5 AND r.user_id IN (SELECT user_id FROM users)),
n AS (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS num_rows,
             row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp_val DESC NULLS LAST, rating DESC) AS latest FROM v)
SELECT user_id, movie_id, rating, timestamp_val, num_rows FROM n WHERE latest = 1
"""
