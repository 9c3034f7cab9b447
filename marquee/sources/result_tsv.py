"""Headerless tab-separated result folders.

Results are written as plain text part files, one line per row, fields in
column order separated by one tab.  Doubles are printed with exactly two
decimals (as ``%.2f`` prints them).  The default mode refuses to write into a
folder that already exists, so a finished result is never silently replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.delimited import integer_value, number_value, strip_whitespace


def _field_text(df: DataFrame, name: str):
    column = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = F.regexp_replace(F.format_number(column.cast("double"), 2), ",", "")
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(""))


def result_lines(df: DataFrame) -> DataFrame:
    """The rows of ``df`` rendered as tab-separated text lines (``value``)."""
    return df.select(F.concat_ws("\t", *[_field_text(df, name) for name in df.columns]).alias("value"))


def write_result_tsv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as headerless tab-separated text part files under ``path``.

    With the default ``mode="error"`` the write fails when ``path`` exists and
    leaves it unchanged.
    """
    result_lines(df).write.mode(mode).text(path)


def read_result_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Per-movie results (movie_id BIGINT, avg_rating DOUBLE, num_ratings
    BIGINT) from every part file under ``path``.

    A line is kept when, after stripping, it has at least three tab-separated
    fields whose first is an integer, second a number and third an integer;
    blank and malformed lines are dropped.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    stripped = strip_whitespace(F.col("value"))
    fields = F.split(stripped, "\t", -1)
    parsed = raw.select(
        F.size(fields).alias("_n"),
        integer_value(F.get(fields, 0)).alias("movie_id"),
        number_value(F.get(fields, 1)).alias("avg_rating"),
        integer_value(F.get(fields, 2)).alias("num_ratings"),
    )
    return parsed.where(
        (F.col("_n") >= 3) & F.col("movie_id").isNotNull() & F.col("avg_rating").isNotNull() & F.col("num_ratings").isNotNull()
    ).drop("_n")
