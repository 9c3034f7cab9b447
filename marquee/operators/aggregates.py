"""Per-movie and per-user statistics over tolerantly read rating rows, the
catalogue genre counts, and the tables derived from them.

These jobs join nothing, so ids missing from the catalogue keep their rows.
Means are held as binary doubles and shown as ``%.2f`` prints them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import printf_round2
from marquee.operators._sql import delimited_rows, printf2, strip
from marquee.sources.delimited import strip_whitespace


def movie_rating_stats(rows: DataFrame) -> DataFrame:
    """Mean (``%.2f``) and number of rows per movie id."""
    return rows.groupBy("movie_id").agg(
        printf_round2(F.avg("rating")).alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings")
    )


MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, {printf2('avg(rating)')} AS avg_rating, count(*) AS num_ratings
FROM {delimited_rows()} GROUP BY movie_id
"""


def user_activity(rows: DataFrame) -> DataFrame:
    """Number of rows and mean (``%.2f``) per user id."""
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"), printf_round2(F.avg("rating")).alias("avg_rating")
    )


USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS num_ratings, {printf2('avg(rating)')} AS avg_rating
FROM {delimited_rows()} GROUP BY user_id
"""


def genre_movie_counts(movie_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Catalogue entries per genre name from raw movie lines.

    Lines are stripped; blank lines and lines with fewer than three '::'
    fields are skipped; the third field is split at '|', each piece stripped
    and empty pieces dropped.  The id is never checked, and every piece counts
    each time it appears.
    """
    stripped = strip_whitespace(F.col(line_col))
    fields = F.split(stripped, "::", -1)
    third = movie_lines.select(stripped.alias("s"), fields.alias("f")).where(
        (F.col("s") != "") & (F.size("f") >= 3)
    )
    pieces = third.select(F.explode(F.split(F.get(F.col("f"), 2), r"\|", -1)).alias("piece"))
    genres = pieces.select(strip_whitespace(F.col("piece")).alias("genre")).where(F.col("genre") != "")
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))


GENRE_MOVIE_COUNTS_SQL = f"""
WITH l AS (SELECT string_split(s, '::') AS f FROM (SELECT {strip('line')} AS s FROM movie_lines) WHERE s <> ''),
p0 AS (SELECT unnest(string_split(f[3], '|')) AS piece FROM l WHERE len(f) >= 3),
p AS (SELECT {strip('piece')} AS genre FROM p0)
SELECT genre, count(*) AS num_movies FROM p WHERE genre <> '' GROUP BY genre
"""


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows of ``df`` by ``order``, numbered 1..k.  The numbering
    runs over the ``k`` rows only, after the distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaderboard(movie_stats: DataFrame, user_stats: DataFrame, movies_k: int = 20, users_k: int = 10) -> DataFrame:
    """Two boards with no vote threshold: ``movies_by_mean`` (top movies by
    two-decimal mean, then id) and ``users_by_count`` (most active users by
    rows, then id)."""
    movies_board = _ranked(movie_stats, [F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()], movies_k)
    users_board = _ranked(user_stats, [F.col("num_ratings").desc(), F.col("user_id").asc()], users_k)
    return movies_board.select(
        F.lit("movies_by_mean").alias("board"), "rank", F.col("movie_id").alias("id"), "avg_rating", "num_ratings"
    ).unionByName(
        users_board.select(
            F.lit("users_by_count").alias("board"), "rank", F.col("user_id").alias("id"), "avg_rating", "num_ratings"
        )
    )


LEADERBOARD_SQL = f"""
WITH ms AS ({MOVIE_RATING_STATS_SQL}), us AS ({USER_ACTIVITY_SQL}),
mb AS (SELECT 'movies_by_mean' AS board, CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
              movie_id AS id, avg_rating, num_ratings FROM ms),
ub AS (SELECT 'users_by_count' AS board, CAST(row_number() OVER (ORDER BY num_ratings DESC, user_id) AS INTEGER) AS rank,
              user_id AS id, avg_rating, num_ratings FROM us)
SELECT * FROM mb WHERE rank <= 20 UNION ALL SELECT * FROM ub WHERE rank <= 10
"""


def ranked_top_movies(movie_stats: DataFrame, k: int = 10, min_votes: int = 1) -> DataFrame:
    """Numbered top movies by two-decimal mean, then rows descending, then id,
    among movies with at least ``min_votes`` rows.  The order is defined here;
    only the inputs and output columns of this job were given."""
    kept = movie_stats.where(F.col("num_ratings") >= min_votes)
    ranked = _ranked(
        kept, [F.col("avg_rating").desc_nulls_last(), F.col("num_ratings").desc(), F.col("movie_id").asc()], k
    )
    return ranked.select("rank", "movie_id", "avg_rating", "num_ratings")


RANKED_TOP_MOVIES_SQL = f"""
WITH ms AS ({MOVIE_RATING_STATS_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, num_ratings DESC, movie_id) AS INTEGER) AS rank,
                      movie_id, avg_rating, num_ratings FROM ms WHERE num_ratings >= 1) WHERE rank <= 10
"""


def _share(count, total):
    """Percentage ``count / total * 100`` held as a double and shown as
    ``%.2f``; 0 when ``total`` is 0."""
    return F.when(total > 0, printf_round2(count / total * 100)).otherwise(F.lit(0.0))


MEAN_BANDS = ["= 5", ">= 4.5", ">= 4", ">= 3.5", "< 3.5"]


def mean_rating_bands(movie_stats: DataFrame) -> DataFrame:
    """Movies per band of two-decimal mean: '= 5', the cumulative '>= 4.5',
    '>= 4', '>= 3.5', and '< 3.5', with their share of all movies.

    The bands are defined here from a published summary with no code behind
    it; '>=' bands count every movie at or above their bound.
    """
    avg = F.col("avg_rating")
    totals = movie_stats.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(avg == 5.0).alias("b0"),
        F.count_if(avg >= 4.5).alias("b1"),
        F.count_if(avg >= 4.0).alias("b2"),
        F.count_if(avg >= 3.5).alias("b3"),
        F.count_if(avg < 3.5).alias("b4"),
    )
    stacked = totals.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("band"), F.col(f"b{i}").alias("num_movies")) for i, label in enumerate(MEAN_BANDS)])
        ).alias("b"),
    )
    return stacked.select(
        F.col("b.band").alias("band"),
        F.col("b.num_movies").alias("num_movies"),
        _share(F.col("b.num_movies"), F.col("total")).alias("pct"),
    )


MEAN_RATING_BANDS_SQL = f"""
WITH ms AS ({MOVIE_RATING_STATS_SQL}),
t AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE avg_rating = 5) AS b0, count(*) FILTER (WHERE avg_rating >= 4.5) AS b1,
             count(*) FILTER (WHERE avg_rating >= 4) AS b2, count(*) FILTER (WHERE avg_rating >= 3.5) AS b3,
             count(*) FILTER (WHERE avg_rating < 3.5) AS b4 FROM ms),
u AS (SELECT '= 5' AS band, b0 AS num_movies, total FROM t UNION ALL SELECT '>= 4.5', b1, total FROM t
      UNION ALL SELECT '>= 4', b2, total FROM t UNION ALL SELECT '>= 3.5', b3, total FROM t
      UNION ALL SELECT '< 3.5', b4, total FROM t)
SELECT band, num_movies, CASE WHEN total > 0 THEN {printf2('num_movies / total * 100')} ELSE 0.0 END AS pct FROM u
"""


def genre_share(genre_counts: DataFrame) -> DataFrame:
    """Each genre's share of all movie-genre pairs in :func:`genre_movie_counts`,
    ordered by count descending, then genre.  The total is a one-row scalar
    subquery, so no row is gathered in one place."""
    total = genre_counts.agg(F.sum("num_movies")).scalar()
    return genre_counts.select(
        "genre", "num_movies", _share(F.col("num_movies"), total).alias("pct")
    ).orderBy(F.col("num_movies").desc(), F.col("genre").asc())


GENRE_SHARE_SQL = f"""
WITH g AS ({GENRE_MOVIE_COUNTS_SQL})
SELECT genre, num_movies, {printf2('num_movies / (SELECT sum(num_movies) FROM g) * 100')} AS pct
FROM g ORDER BY num_movies DESC, genre
"""
