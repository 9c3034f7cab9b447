"""Table registration, previews and labelled row counts.

Registered tables are external catalogue tables over stored files: dropping
one (to replace it) removes only the catalogue entry, never the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def store_table_files(df: DataFrame, path: str, mode: str = "error") -> str:
    """Store a parsed table as Parquet files under ``path`` and return it."""
    df.write.mode(mode).parquet(path)
    return path


def register_tables(
    spark: SparkSession,
    locations: Mapping[str, str],
    database: str | None = None,
    replace: bool = False,
    source: str = "parquet",
) -> DataFrame:
    """Register stored tables by name and list them.

    ``locations`` maps table names to stored folders.  The database is created
    when absent.  An existing entry is kept as it is, unless ``replace`` is set,
    in which case it is dropped (files stay) and created again over the folder.
    Returns ``table_name, is_temporary`` for the registered names.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in locations.items():
        qualified = _qualified(name, database)
        exists = spark.catalog.tableExists(f"{database}.{name}" if database else name)
        if exists and replace:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            exists = False
        if not exists:
            spark.catalog.createTable(f"{database}.{name}" if database else name, path=path, source=source)
    return list_tables(spark, list(locations), database)


def list_tables(spark: SparkSession, names: list[str], database: str | None = None) -> DataFrame:
    """Catalogue listing (``table_name, is_temporary``) restricted to ``names``."""
    listing = spark.sql(f"SHOW TABLES IN `{database}`") if database else spark.sql("SHOW TABLES")
    wanted = [n.lower() for n in names]
    return listing.where(F.lower("tableName").isin(wanted) & ~F.col("isTemporary")).select(
        F.lower("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary")
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df``; which rows is undefined unless
    ``order_by`` gives an order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (every row counted,
    repeated and all-NULL rows included)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


PREVIEW_SQL = "SELECT movie_id, title, genres FROM movies ORDER BY movie_id LIMIT 5"

TABLE_COUNTS_SQL = """
SELECT 'ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'users', count(*) FROM users
"""

REGISTER_TABLES_SQL = """
SELECT * FROM (VALUES ('ratings', false), ('movies', false), ('users', false)) t(table_name, is_temporary)
"""
