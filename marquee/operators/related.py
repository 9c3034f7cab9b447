"""Movies with like-minded audiences: people who liked this also liked those."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.recommend import movie_cooccurrence


def related_movies(ratings: DataFrame, movies: DataFrame, like: int = 4, min_common: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` most similar movies of every catalogue movie: ``movie_id, rank,
    related_movie_id, related_title, similarity, num_common``.

    A user likes a movie once, however often they gave it ``like`` stars or more.
    Similarity is the number of users who like both movies, at least
    ``min_common``, divided by that of users who like at least one of them.  Ties
    go to more common users, then to the smaller id.

    Pairs are counted movie by movie (see ``movie_cooccurrence``), so no user or
    movie is too active to count in full, and only pairs with enough common users
    meet the number of likes of either movie.
    """
    rated = ratings.join(movies.select("movie_id"), "movie_id", "left_semi")
    common = movie_cooccurrence(rated, min_rating=like, min_count=min_common)
    liked = rated.where((F.col("rating") >= like) & F.col("user_id").isNotNull())
    likes = liked.groupBy("movie_id").agg(F.count_distinct("user_id").alias("likes"))
    one, two = (likes.select(F.col("movie_id").alias(m), F.col("likes").alias(n)) for m, n in (("movie_a", "a"), ("movie_b", "b")))
    similar = common.join(one, "movie_a").join(two, "movie_b").withColumn(
        "similarity", F.col("num_users") / (F.col("a") + F.col("b") - F.col("num_users"))
    )
    both_ways = F.array(F.struct(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("related_movie_id")),
                        F.struct(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("related_movie_id")))
    pairs = similar.select(F.inline(both_ways), "similarity", F.col("num_users").alias("num_common"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("num_common"), "related_movie_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = movies.select(F.col("movie_id").alias("related_movie_id"), F.col("title").alias("related_title"))
    return ranked.join(titles, "related_movie_id").select(
        "movie_id", F.col("rank").cast("int").alias("rank"), "related_movie_id", "related_title", "similarity", "num_common"
    )


RELATED_MOVIES_SQL = """
WITH lk AS (SELECT DISTINCT user_id, movie_id FROM ratings
            WHERE rating >= 4 AND user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
n AS (SELECT movie_id, count(*) AS likes FROM lk GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS related_movie_id, count(*) AS num_common
      FROM lk a JOIN lk b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5),
s AS (SELECT p.*, CAST(num_common AS DOUBLE) / (x.likes + y.likes - num_common) AS similarity
      FROM p JOIN n x ON p.movie_id = x.movie_id JOIN n y ON p.related_movie_id = y.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, num_common DESC, related_movie_id) AS rank FROM s)
SELECT r.movie_id, CAST(r.rank AS INTEGER) AS rank, r.related_movie_id, m.title AS related_title, r.similarity, r.num_common
FROM r JOIN movies m ON m.movie_id = r.related_movie_id WHERE r.rank <= 10
"""
