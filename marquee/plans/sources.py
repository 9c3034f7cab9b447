"""Parse the three raw file drops, store and register them, and count them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalog import preview, register_tables, store_table_files, table_counts
from marquee.sources.regex_scan import parse_movies, parse_ratings, parse_users

log = logging.getLogger(__name__)


def parse_sources(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    rating_profile: str = "anchored",
    movie_profile: str = "anchored",
    user_profile: str = "no_colon",
) -> dict[str, DataFrame]:
    """The three drops parsed with their declared schemas, one row per line."""
    return {
        "ratings": parse_ratings(rating_lines, rating_profile),
        "movies": parse_movies(movie_lines, movie_profile),
        "users": parse_users(user_lines, user_profile),
    }


def load_and_register_sources(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    storage_dir: str,
    database: str | None = None,
    replace: bool = True,
    preview_rows: int = 5,
) -> DataFrame:
    """Parse the drops, store each as Parquet under ``storage_dir/<name>``
    (a new folder), register ``ratings``, ``movies`` and ``users``, log a
    short preview of each, and return their row counts from the catalogue."""
    parsed = parse_sources(rating_lines, movie_lines, user_lines)
    locations = {
        name: store_table_files(df, f"{storage_dir.rstrip('/')}/{name}") for name, df in parsed.items()
    }
    listing = register_tables(spark, locations, database=database, replace=replace)
    log.info("registered tables: %s", [row["table_name"] for row in listing.collect()])
    qualified = {name: f"{database}.{name}" if database else name for name in parsed}
    for name, table in qualified.items():
        log.info("preview of %s: %s", name, preview(spark.table(table), preview_rows).collect())
    return table_counts({name: spark.table(table) for name, table in qualified.items()})


LOAD_AND_REGISTER_SOURCES_SQL = """
SELECT 'ratings' AS table_name, count(*) AS row_count FROM rating_lines
UNION ALL SELECT 'movies', count(*) FROM movie_lines
UNION ALL SELECT 'users', count(*) FROM user_lines
"""
