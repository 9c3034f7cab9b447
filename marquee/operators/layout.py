"""Stored layouts of ratings and users: partitioned, bucketed, sorted and
columnar copies, their listings and profiles, and partition refreshes.

All layouts are catalogue tables written with Spark's own partitioning and
bucketing, so later queries get partition pruning and shuffle-free bucketed
joins.  Each write replaces the earlier content of its table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import utc_year
from marquee.session import small_tasks, warehouse_path
from marquee.sources.catalog import table_counts

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp_val"]
USER_COLUMNS = ["user_id", "gender", "age", "occupation", "zipcode"]


def _as_list(value: str | Sequence[str] | None) -> list[str]:
    if value is None:
        return []
    return [value] if isinstance(value, str) else list(value)


def write_layout(
    df: DataFrame,
    table: str,
    partition_by: str | Sequence[str] | None = None,
    bucket_by: str | Sequence[str] | None = None,
    num_buckets: int | None = None,
    sort_by: str | Sequence[str] | None = None,
    format: str = "parquet",
    compression: str | None = None,
    one_file_per_bucket: bool = True,
    files_per_bucket: int | None = None,
    options: dict[str, str] | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Write ``df`` as catalogue table ``table`` (replacing it) and return the
    table read back.

    Bucketed writes are first shuffled so that every task holds whole buckets:
    with ``one_file_per_bucket`` each (partition, bucket) pair lands in exactly
    one task, giving one file per non-empty pair while the write still runs
    in parallel over all pairs.  Otherwise each bucket is dealt into
    ``files_per_bucket`` slices by a hash of the whole row, so neither a large
    table nor the many rows of one key are written by a few tasks.  Tables with
    partitions alone are rebalanced by them: small partitions get one file,
    large ones several.  Rows that come from a stored table with the same
    partitions or buckets are ``arranged``: each task reads few of them, and
    writes its rows without a shuffle.  ``options`` go to the writer, e.g.
    ``format="csv", options={"sep": "\x01"}`` for a delimited text layout.
    """
    partitions, buckets, sorts = _as_list(partition_by), _as_list(bucket_by), _as_list(sort_by)
    spark = df.sparkSession
    out = df
    if buckets and not num_buckets:
        raise ValueError("num_buckets is required with bucket_by")
    if buckets and not arranged:
        bucket_id = F.pmod(F.hash(*[F.col(c) for c in buckets]), F.lit(num_buckets))
        if one_file_per_bucket and partitions:
            tasks = max(num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
            out = out.repartition(tasks, *[F.col(c) for c in partitions], bucket_id)
        elif one_file_per_bucket:
            out = out.repartition(num_buckets, *buckets)
        else:
            spread = files_per_bucket or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // num_buckets)
            piece = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
            out = out.repartition(num_buckets * spread, *[F.col(c) for c in partitions], bucket_id, piece)
    elif partitions and not arranged:
        out = out.hint("rebalance", *[F.col(c) for c in partitions])
    writer = out.write.mode("overwrite").format(format)
    if compression:
        writer = writer.option("compression", compression)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partitions:
        writer = writer.partitionBy(*partitions)
    if buckets:
        writer = writer.bucketBy(num_buckets, buckets[0], *buckets[1:])
        if sorts:
            writer = writer.sortBy(sorts[0], *sorts[1:])
    # A folder of its own for every write: a session whose catalogue does not
    # know the table of an earlier session can still store it again.
    writer.option("path", warehouse_path(spark, table.replace("`", ""))).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def with_year_rated(ratings: DataFrame) -> DataFrame:
    """Ratings plus ``year_rated``, the UTC year of ``timestamp_val``."""
    return ratings.select(*RATING_COLUMNS, utc_year("timestamp_val").alias("year_rated"))


def partition_by_rating(ratings: DataFrame, table: str = "ratings_partitioned", arranged: bool = False) -> DataFrame:
    """One partition per rating value (NULL and out-of-range values included)."""
    stored = write_layout(ratings.select(*RATING_COLUMNS), table, partition_by="rating", arranged=arranged)
    return stored.select(*RATING_COLUMNS)


def partition_by_gender(users: DataFrame, table: str = "users_partitioned") -> DataFrame:
    """One partition per stored gender value ('f' and 'F' differ, NULL apart).
    An empty gender fails the write: as a partition it would be read as NULL."""
    empty = F.raise_error(F.lit("an empty gender cannot be the value of a partition")).cast("string")
    named = users.select(*USER_COLUMNS).withColumn("gender", F.when(F.col("gender") == "", empty).otherwise(F.col("gender")))
    stored = write_layout(named, table, partition_by="gender")
    return stored.select("user_id", "age", "occupation", "zipcode", "gender")


def partition_by_year(ratings: DataFrame, table: str = "ratings_by_year", arranged: bool = False) -> DataFrame:
    """Ratings partitioned by the UTC year they were given (NULL partition for
    NULL timestamps)."""
    return write_layout(with_year_rated(ratings), table, partition_by="year_rated", arranged=arranged)


def bucket_ratings(ratings: DataFrame, table: str = "ratings_bucketed", n: int = 10) -> DataFrame:
    """Ratings hash-bucketed by user into ``n`` buckets."""
    stored = write_layout(
        ratings.select(*RATING_COLUMNS), table, bucket_by="user_id", num_buckets=n, one_file_per_bucket=False
    )
    return stored.select(*RATING_COLUMNS)


def bucket_users(users: DataFrame, table: str = "users_bucketed", n: int = 10) -> DataFrame:
    """Users bucketed like :func:`bucket_ratings` (same key type and count), so
    a join of the two needs no shuffle."""
    stored = write_layout(
        users.select(*USER_COLUMNS), table, bucket_by="user_id", num_buckets=n, one_file_per_bucket=False
    )
    return stored.select(*USER_COLUMNS)


def partition_and_bucket(ratings: DataFrame, table: str = "ratings_optimized", n: int = 8) -> DataFrame:
    """Partitioned by rating and bucketed by user into ``n`` buckets, one file
    per non-empty (partition, bucket)."""
    stored = write_layout(
        ratings.select(*RATING_COLUMNS), table, partition_by="rating", bucket_by="user_id", num_buckets=n
    )
    return stored.select(*RATING_COLUMNS)


def write_sorted_orc(ratings: DataFrame, table: str = "ratings_orc", n: int = 8, arranged: bool = False) -> DataFrame:
    """Snappy ORC, partitioned by UTC year, bucketed and sorted by user."""
    return write_layout(
        with_year_rated(ratings),
        table,
        partition_by="year_rated",
        bucket_by="user_id",
        num_buckets=n,
        sort_by="user_id",
        one_file_per_bucket=False,
        format="orc",
        compression="snappy",
        arranged=arranged,
    )


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partitions of a partitioned table as ``col=value`` text (``partition``)."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def describe_layout(spark: SparkSession, table: str) -> DataFrame:
    """The catalogue description of a stored table (``DESCRIBE TABLE EXTENDED``)."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def layout_stats(spark: SparkSession, table: str) -> DataFrame:
    """One row profiling a stored table: bucket count and columns (from the
    catalogue), and partitions, files, rows and bytes from one scan of the
    file metadata columns only (no data column is decoded)."""
    described = {
        row["col_name"]: row["data_type"]
        for row in describe_layout(spark, table)
        .where(F.col("col_name").isin("Num Buckets", "Bucket Columns"))
        .collect()
    }
    num_buckets = int(described["Num Buckets"]) if "Num Buckets" in described else None
    bucket_columns = (described.get("Bucket Columns") or "").strip("[]").replace("`", "").replace(" ", "") or None
    files = spark.table(table).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    )
    per_file = files.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    return per_file.agg(
        F.lit(num_buckets).cast("int").alias("num_buckets"),
        F.lit(bucket_columns).cast("string").alias("bucket_columns"),
        F.count_distinct(folder).alias("num_partitions"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def reconcile_layouts(spark: SparkSession, source: DataFrame, source_name: str, copies: Sequence[str]) -> DataFrame:
    """Row counts of a source and its stored copies (``table_name,
    row_count``); raises ``ValueError`` when a copy differs from the source."""
    tables = {source_name: source, **{name: spark.table(name) for name in copies}}
    rows = table_counts(tables).collect()
    counts = {row["table_name"]: row["row_count"] for row in rows}
    wrong = {name: count for name, count in counts.items() if count != counts[source_name]}
    if wrong:
        raise ValueError(f"row counts differ from {source_name} ({counts[source_name]}): {wrong}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


LAYOUT_SOURCES = {
    "ratings_partitioned": "ratings",
    "users_partitioned": "users",
    "ratings_by_year": "ratings",
    "ratings_bucketed": "ratings",
    "users_bucketed": "users",
    "ratings_optimized": "ratings",
    "ratings_orc": "ratings",
}


def build_layouts(spark: SparkSession, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Write all seven layouts, list the partitions and describe each one, and
    check that every copy counts exactly the rows of its source.

    Returns one row per table (the two sources and the seven copies)."""

    def from_the_optimized_copy() -> None:
        # Its files hold one rating and one user bucket each, and those of the
        # ORC copy one year, so three more copies need no shuffle of their own.
        stored = partition_and_bucket(ratings)
        partition_by_rating(stored, arranged=True)
        partition_by_year(write_sorted_orc(stored, arranged=True), arranged=True)

    writes = [
        from_the_optimized_copy,
        lambda: bucket_ratings(ratings),
        lambda: partition_by_gender(users),
        lambda: bucket_users(users),
    ]
    # Independent writes are submitted together: Spark runs them side by side
    # on the free executors instead of one after another.
    with small_tasks(spark, ratings.count(), read="32m"), ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()
    for name in LAYOUT_SOURCES:
        describe_layout(spark, name).collect()
        if name not in ("ratings_bucketed", "users_bucketed"):
            list_partitions(spark, name).collect()
    tables = {"ratings": ratings, "users": users, **{name: spark.table(name) for name in LAYOUT_SOURCES}}
    rows = table_counts(tables).collect()
    counts = {row["table_name"]: row["row_count"] for row in rows}
    wrong = {n: c for n, c in counts.items() if n in LAYOUT_SOURCES and c != counts[LAYOUT_SOURCES[n]]}
    if wrong:
        raise ValueError(f"stored copies differ from their sources: {wrong}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_partitions(batch: DataFrame, table: str) -> DataFrame:
    """Insert ``batch`` into the partitioned ``table``, replacing only the
    partitions present in the batch (dynamic overwrite) and keeping all
    others.  Columns are matched by position, as the stored table orders
    them, so the batch is reordered to the table's columns first.  Catalogue
    inserts take the overwrite mode only from the session, so it is set to
    dynamic for this insert alone and restored afterwards."""
    spark = batch.sparkSession
    columns = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        batch.select(*columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def refresh_year_partitions(ratings_batch: DataFrame, table: str = "ratings_by_year") -> DataFrame:
    """Reload a batch of ratings into the year-partitioned table, replacing
    only the years the batch contains."""
    return refresh_partitions(with_year_rated(ratings_batch), table)


RATINGS_COPY_SQL = "SELECT user_id, movie_id, rating, timestamp_val FROM ratings"
USERS_COPY_SQL = "SELECT user_id, gender, age, occupation, zipcode FROM users"
USERS_BY_GENDER_COPY_SQL = "SELECT user_id, age, occupation, zipcode, gender FROM users"
RATINGS_BY_YEAR_SQL = """
SELECT user_id, movie_id, rating, timestamp_val, CAST(year(epoch_ms(timestamp_val * 1000)) AS INTEGER) AS year_rated
FROM ratings
"""
LIST_PARTITIONS_SQL = """
SELECT DISTINCT CASE WHEN rating IS NULL THEN 'rating=__HIVE_DEFAULT_PARTITION__'
                     ELSE 'rating=' || CAST(rating AS VARCHAR) END AS partition FROM ratings
"""
RECONCILE_LAYOUTS_SQL = """
SELECT name AS table_name, (SELECT count(*) FROM ratings) AS row_count
FROM (VALUES ('ratings'), ('ratings_partitioned'), ('ratings_bucketed'), ('ratings_optimized')) t(name)
"""
BUILD_LAYOUTS_SQL = """
SELECT name AS table_name, CASE WHEN name LIKE 'users%' THEN (SELECT count(*) FROM users)
                               ELSE (SELECT count(*) FROM ratings) END AS row_count
FROM (VALUES ('ratings'), ('users'), ('ratings_partitioned'), ('users_partitioned'), ('ratings_by_year'),
             ('ratings_bucketed'), ('users_bucketed'), ('ratings_optimized'), ('ratings_orc')) t(name)
"""
