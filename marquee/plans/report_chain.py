"""The end-to-end report run.

Parse and register the drops, count them, compute and write the per-movie,
top-ten and co-occurrence results, read the per-movie file back and build
the report tables, writing each one.  Every output goes to a new folder under
``run_dir``, so a rerun into a new (or cleared) run folder gives identical
files.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.aggregates import movie_rating_stats, ranked_top_movies
from marquee.operators.recommend import movie_cooccurrence
from marquee.operators.reports import (
    activity_by_age,
    dataset_summary,
    gender_summary,
    rating_distribution,
    report_top_popular,
    report_top_rated,
    top_genres_by_votes,
    user_demographics,
)
from marquee.plans.sources import load_and_register_sources
from marquee.sources.delimited import read_delimited
from marquee.sources.result_tsv import read_result_tsv, write_result_tsv

log = logging.getLogger(__name__)


def _run_together(*writes) -> None:
    """Submit independent write jobs together, so Spark runs them side by
    side; any failure is raised."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()


def report_chain(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    run_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Run the whole report and return the one-row dataset summary.

    Ratings are the tolerantly read lines, fractional stars and padded or
    three-field lines included; movies and users are the registered tables.
    """
    base = run_dir.rstrip("/")
    counts = load_and_register_sources(
        spark, rating_lines, movie_lines, user_lines, f"{base}/tables", database=database, replace=True
    )
    log.info("source row counts: %s", counts.collect())

    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}" if database else name)

    movies, users = table("movies"), table("users")
    # Parsed once: all results below start from the tolerantly read rows.
    read_delimited(rating_lines).write.mode("error").parquet(f"{base}/rating_rows")
    rows = spark.read.parquet(f"{base}/rating_rows")

    stats = movie_rating_stats(rows)
    _run_together(
        lambda: write_result_tsv(stats, f"{base}/results/avg_ratings"),
        lambda: write_result_tsv(ranked_top_movies(stats), f"{base}/results/top_movies"),
        lambda: write_result_tsv(movie_cooccurrence(rows), f"{base}/results/cooccurrence"),
    )

    per_movie = read_result_tsv(spark, f"{base}/results/avg_ratings")
    reports = {
        "top_popular": report_top_popular(per_movie, movies),
        "top_rated": report_top_rated(per_movie, movies),
        "rating_distribution": rating_distribution(rows),
        "top_genres_by_votes": top_genres_by_votes(rows, movies),
        "activity_by_age": activity_by_age(rows, users),
        "gender_summary": gender_summary(rows, users),
        "user_demographics": user_demographics(users),
    }
    reports["dataset_summary"] = dataset_summary(rows, movies, users)
    _run_together(
        *[
            (lambda name=name, df=df: df.write.mode("error").parquet(f"{base}/reports/{name}"))
            for name, df in reports.items()
        ]
    )
    return spark.read.parquet(f"{base}/reports/dataset_summary")


def _report_summary_sql() -> str:
    from marquee.operators._sql import delimited_rows
    from marquee.sources.regex_scan import READ_MOVIES_SQL, READ_USERS_SQL

    return f"""
WITH m AS ({READ_MOVIES_SQL}), u AS ({READ_USERS_SQL}),
t AS (SELECT (SELECT count(DISTINCT movie_id) FROM m) AS total_movies,
             (SELECT count(*) FROM {delimited_rows()}) AS total_ratings,
             (SELECT count(*) FROM u WHERE gender IN ('M', 'F')) AS total_users)
SELECT total_movies, total_ratings, total_users,
       CASE WHEN total_movies > 0 THEN total_ratings // total_movies ELSE 0 END AS votes_per_movie,
       CASE WHEN total_users > 0 THEN total_ratings // total_users ELSE 0 END AS votes_per_user
FROM t
"""


REPORT_CHAIN_SUMMARY_SQL = _report_summary_sql()
