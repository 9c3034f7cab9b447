"""Report tables: leaderboards with titles, the star distribution, genre and
age activity, gender and demographic summaries, and a one-row overview.

Ratings here are tolerantly read rating rows (rating as a double).  Every
table is computed by Spark from the full inputs; only the drawing of the
report is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import genre_pieces, printf_round2
from marquee.operators._sql import delimited_rows, printf2
from marquee.operators.aggregates import MOVIE_RATING_STATS_SQL, _share


def _with_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie statistics with titles; a movie missing from the catalogue,
    or with a NULL title, shows its id as text."""
    joined = stats.join(movies.select("movie_id", "title"), "movie_id", "left")
    return joined.withColumn("title", F.coalesce(F.col("title"), F.col("movie_id").cast("string")))


def report_top_popular(movie_stats: DataFrame, movies: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` movies with the most rows, ties by id, with title, count and
    mean.  Only these are looked up in the catalogue."""
    order = [F.col("num_ratings").desc(), F.col("movie_id").asc()]
    top = _with_titles(movie_stats.orderBy(*order).limit(k), movies)
    return top.orderBy(*order).select("movie_id", "title", "num_ratings", "avg_rating")


REPORT_TOP_POPULAR_SQL = f"""
WITH ms AS ({MOVIE_RATING_STATS_SQL}),
top AS (SELECT * FROM ms ORDER BY num_ratings DESC, movie_id LIMIT 15)
SELECT top.movie_id, coalesce(m.title, CAST(top.movie_id AS VARCHAR)) AS title, top.num_ratings, top.avg_rating
FROM top LEFT JOIN movies m ON top.movie_id = m.movie_id
"""


def report_top_rated(movie_stats: DataFrame, movies: DataFrame, k: int = 15, min_votes: int = 200) -> DataFrame:
    """The ``k`` best two-decimal means among movies with at least
    ``min_votes`` rows, then rows descending, then id, with titles.  Only these
    are looked up in the catalogue."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("num_ratings").desc(), F.col("movie_id").asc()]
    best = movie_stats.where(F.col("num_ratings") >= min_votes).orderBy(*order).limit(k)
    return _with_titles(best, movies).orderBy(*order).select("movie_id", "title", "avg_rating", "num_ratings")


REPORT_TOP_RATED_SQL = f"""
WITH ms AS ({MOVIE_RATING_STATS_SQL}),
top AS (SELECT * FROM ms WHERE num_ratings >= 200 ORDER BY avg_rating DESC NULLS LAST, num_ratings DESC, movie_id LIMIT 15)
SELECT top.movie_id, coalesce(m.title, CAST(top.movie_id AS VARCHAR)) AS title, top.avg_rating, top.num_ratings
FROM top LEFT JOIN movies m ON top.movie_id = m.movie_id
"""


def rating_distribution(rows: DataFrame) -> DataFrame:
    """Always five rows, stars 1..5: rows whose rating truncates (toward zero)
    to that star, and their share of all rows.  Out-of-range ratings count
    only in the denominator; empty input gives zeros.  One aggregation pass,
    then the single result row is unpivoted."""
    star = F.col("rating").try_cast("int")
    totals = rows.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(star == s).alias(f"s{s}") for s in range(1, 6)]
    )
    stacked = totals.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("rating"), F.col(f"s{s}").alias("num_ratings")) for s in range(1, 6)])
        ).alias("d"),
    )
    return stacked.select(
        F.col("d.rating").cast("int").alias("rating"),
        F.col("d.num_ratings").alias("num_ratings"),
        _share(F.col("d.num_ratings"), F.col("total")).alias("pct"),
    )


RATING_DISTRIBUTION_SQL = f"""
WITH d AS {delimited_rows()},
t AS (SELECT count(*) AS total FROM d),
s AS (SELECT TRY_CAST(trunc(rating) AS BIGINT) AS star, count(*) AS c FROM d GROUP BY 1),
stars AS (SELECT CAST(x AS INTEGER) AS rating FROM range(1, 6) r(x))
SELECT stars.rating, coalesce(s.c, 0) AS num_ratings,
       CASE WHEN t.total > 0 THEN {printf2('coalesce(s.c, 0) / t.total * 100')} ELSE 0.0 END AS pct
FROM stars CROSS JOIN t LEFT JOIN s ON s.star = stars.rating
"""


def top_genres_by_votes(rows: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Genre pieces with the most rating rows (rows of unknown movies
    skipped); an empty or NULL genres string adds nothing, empty pieces inside
    one do.  Rows are counted per movie before the catalogue join."""
    per_movie = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    catalogue = movies.where(F.col("genres").isNotNull() & (F.col("genres") != "")).select(
        "movie_id", F.explode(genre_pieces("genres")).alias("genre")
    )
    per_genre = per_movie.join(catalogue, "movie_id").groupBy("genre").agg(F.sum("n").alias("num_ratings"))
    return per_genre.orderBy(F.col("num_ratings").desc(), F.col("genre").asc()).limit(k)


TOP_GENRES_BY_VOTES_SQL = f"""
WITH d AS {delimited_rows()},
g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres <> '')
SELECT g.genre, count(*) AS num_ratings FROM d JOIN g ON d.movie_id = g.movie_id
GROUP BY g.genre ORDER BY num_ratings DESC, g.genre LIMIT 10
"""


def activity_by_age(rows: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Rating rows per raw age code of known users (NULL is a group), the
    ``k`` largest, ties by age ascending with NULL last."""
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    per_age = per_user.join(users.select("user_id", "age"), "user_id").groupBy("age").agg(
        F.sum("n").alias("num_ratings")
    )
    return per_age.orderBy(F.col("num_ratings").desc(), F.col("age").asc_nulls_last()).limit(k)


ACTIVITY_BY_AGE_SQL = f"""
WITH d AS {delimited_rows()}
SELECT u.age, count(*) AS num_ratings FROM d JOIN users u ON d.user_id = u.user_id
GROUP BY u.age ORDER BY num_ratings DESC, u.age NULLS LAST LIMIT 10
"""


def gender_summary(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Exactly two rows, 'M' and 'F' (case matters): users with that gender
    (raters or not), their rating rows and mean (``%.2f``; 0.0 without
    ratings).  One join and one global aggregation, then unpivoted."""
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    known = users.where(F.col("gender").isin("M", "F")).select("user_id", "gender")
    joined = known.join(per_user, "user_id", "left")
    parts = []
    for g in ("M", "F"):
        is_g = F.col("gender") == g
        parts += [
            F.count_if(is_g).alias(f"u{g}"),
            F.coalesce(F.sum(F.when(is_g, F.col("n"))), F.lit(0)).alias(f"n{g}"),
            F.sum(F.when(is_g, F.col("s"))).alias(f"s{g}"),
        ]
    totals = joined.agg(*parts)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(g).alias("gender"),
                        F.col(f"u{g}").alias("num_users"),
                        F.col(f"n{g}").cast("bigint").alias("num_ratings"),
                        F.col(f"s{g}").alias("s"),
                    )
                    for g in ("M", "F")
                ]
            )
        ).alias("g")
    )
    return stacked.select(
        F.col("g.gender").alias("gender"),
        F.col("g.num_users").alias("num_users"),
        F.col("g.num_ratings").alias("num_ratings"),
        F.when(F.col("g.num_ratings") > 0, printf_round2(F.col("g.s") / F.col("g.num_ratings")))
        .otherwise(F.lit(0.0))
        .alias("avg_rating"),
    )


GENDER_SUMMARY_SQL = f"""
WITH d AS {delimited_rows()},
g AS (SELECT * FROM (VALUES ('M'), ('F')) v(gender)),
nu AS (SELECT gender, count(*) AS c FROM users WHERE gender IN ('M', 'F') GROUP BY gender),
nr AS (SELECT u.gender, count(*) AS c, sum(d.rating) AS s FROM d JOIN users u ON d.user_id = u.user_id
       WHERE u.gender IN ('M', 'F') GROUP BY u.gender)
SELECT g.gender, coalesce(nu.c, 0) AS num_users, coalesce(nr.c, 0) AS num_ratings,
       CASE WHEN coalesce(nr.c, 0) > 0 THEN {printf2('nr.s / nr.c')} ELSE 0.0 END AS avg_rating
FROM g LEFT JOIN nu ON g.gender = nu.gender LEFT JOIN nr ON g.gender = nr.gender
"""


def user_demographics(users: DataFrame) -> DataFrame:
    """Users per gender value and per age code in one long table
    (``dimension``, ``value`` as text, ``num_users``), from one grouping-sets
    aggregation over the users."""
    grouped = users.groupingSets([["gender"], ["age"]], "gender", "age").agg(
        F.count(F.lit(1)).alias("num_users"), F.grouping_id().alias("gid")
    )
    return grouped.select(
        F.when(F.col("gid") == 1, F.lit("gender")).otherwise(F.lit("age")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("gender")).otherwise(F.col("age").cast("string")).alias("value"),
        "num_users",
    )


USER_DEMOGRAPHICS_SQL = """
SELECT 'gender' AS dimension, gender AS value, count(*) AS num_users FROM users GROUP BY gender
UNION ALL
SELECT 'age', CAST(age AS VARCHAR), count(*) FROM users GROUP BY age
"""


def dataset_summary(rows: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """One row: distinct catalogue movies, rating rows, users whose gender is
    exactly 'M' or 'F', and the two truncated ratios (0 for a zero divisor).
    Each total is a one-row scalar subquery."""
    total_movies = movies.agg(F.count_distinct("movie_id")).scalar()
    total_ratings = rows.agg(F.count(F.lit(1))).scalar()
    total_users = users.agg(F.count_if(F.col("gender").isin("M", "F"))).scalar()
    base = movies.sparkSession.range(1).select(
        total_movies.alias("total_movies"), total_ratings.alias("total_ratings"), total_users.alias("total_users")
    )

    def ratio(num, den):
        return F.when(F.col(den) > 0, F.call_function("div", F.col(num), F.col(den))).otherwise(F.lit(0)).cast("bigint")

    return base.select(
        "total_movies",
        "total_ratings",
        "total_users",
        ratio("total_ratings", "total_movies").alias("votes_per_movie"),
        ratio("total_ratings", "total_users").alias("votes_per_user"),
    )


DATASET_SUMMARY_SQL = f"""
WITH t AS (SELECT (SELECT count(DISTINCT movie_id) FROM movies) AS total_movies,
                  (SELECT count(*) FROM {delimited_rows()}) AS total_ratings,
                  (SELECT count(*) FROM users WHERE gender IN ('M', 'F')) AS total_users)
SELECT total_movies, total_ratings, total_users,
       CASE WHEN total_movies > 0 THEN total_ratings // total_movies ELSE 0 END AS votes_per_movie,
       CASE WHEN total_users > 0 THEN total_ratings // total_users ELSE 0 END AS votes_per_user
FROM t
"""
