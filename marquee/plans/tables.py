"""Loading the stored source tables of a dataset folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("ratings", "movies", "users", "rating_lines", "movie_lines", "user_lines")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, base_dir: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Several tables of one dataset folder by name."""
    return {name: load_table(spark, base_dir, name) for name in names}
