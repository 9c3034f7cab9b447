"""Follow arriving ratings, and name the movies that rise from month to month.

A streaming query counts the ratings of each movie and month.  There is no
watermark: a rating counts in its month however late it comes, so the state has
one number for each movie and month with ratings.  After each batch the new
counts of what has changed are added to a table.  As counts only grow, the
largest one is the latest, and a batch that is repeated after a stop adds nothing
new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import utc_month
from marquee.session import small_tasks

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, timestamp_val bigint"
COUNTS_PER_TASK = 250_000


def append_counts(counts_dir: str, changed: DataFrame) -> None:
    """Add the changed counts of a batch to the table."""
    changed.write.mode("append").parquet(counts_dir)


def follow_ratings(
    spark: SparkSession, ratings_dir: str, counts_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count all ratings that have arrived in ``ratings_dir`` as Parquet files
    since the last call: ``month, movie_id, num_ratings`` of everything so far.

    Rows without a movie or a time are skipped, others count even if they are
    repeated or lack the rating.  A stopped run goes on where it was, from the
    progress in ``checkpoint_dir``.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = (
        reader.parquet(ratings_dir)
        .where("movie_id IS NOT NULL AND timestamp_val IS NOT NULL")
        .groupBy(utc_month("timestamp_val").alias("month"), "movie_id")
        .agg(F.count(F.lit(1)).alias("num_ratings"))
    )
    # The first run settles in how many parts the state is kept.
    with small_tasks(spark, spark.read.schema(RATINGS_SCHEMA).parquet(ratings_dir).count()):
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(lambda changed, _: append_counts(counts_dir, changed))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    every = spark.read.schema("month date, movie_id bigint, num_ratings bigint").parquet(counts_dir)
    # All months of a movie stay together, in parts that don't grow with the table.
    every = every.repartition(1 + every.count() // COUNTS_PER_TASK, "movie_id")
    return every.groupBy("month", "movie_id").agg(F.max("num_ratings").alias("num_ratings"))


def rising_movies(counts: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies of each month that gained most ratings over the
    month before: ``month, rank, movie_id, title, num_ratings, previous_ratings,
    rise``.  Ties go to more ratings, then to the smaller id."""
    by_month = Window.partitionBy("movie_id").orderBy("month")
    month_before = F.lag("month").over(by_month) == F.add_months("month", -1)
    previous = F.when(month_before, F.lag("num_ratings").over(by_month)).otherwise(0)
    rising = counts.withColumn("previous_ratings", previous).withColumn("rise", F.col("num_ratings") - F.col("previous_ratings")).where("rise > 0")
    order = Window.partitionBy("month").orderBy(F.desc("rise"), F.desc("num_ratings"), "movie_id")
    known = rising.join(movies.select("movie_id", "title"), "movie_id")
    return known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "num_ratings", "previous_ratings", "rise"
    )


RISING_MOVIES_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', make_timestamp(timestamp_val * 1000000)) AS DATE) AS month, movie_id, count(*) AS n
           FROM ratings WHERE timestamp_val IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies) GROUP BY 1, 2),
p AS (SELECT c.month, c.movie_id, c.n AS num_ratings, coalesce(b.n, 0) AS previous_ratings
      FROM c LEFT JOIN c b ON b.movie_id = c.movie_id AND b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)),
r AS (SELECT *, num_ratings - previous_ratings AS rise,
             row_number() OVER (PARTITION BY month ORDER BY num_ratings - previous_ratings DESC, num_ratings DESC, movie_id) AS rank
      FROM p WHERE num_ratings > previous_ratings)
SELECT month, CAST(rank AS INTEGER) AS rank, r.movie_id, title, num_ratings, previous_ratings, rise
FROM r JOIN movies m ON m.movie_id = r.movie_id WHERE rank <= 10
"""
