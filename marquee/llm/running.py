"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_BITS = 12


def running_total(rows: DataFrame, ties: list[str], piece_bits: int = PIECE_BITS) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows of the same ``grp``
    that come earlier in the order of ``key`` (then ``ties``).

    ``rows`` has the columns ``grp``, ``key`` (an evenly spread 64-bit hash),
    ``value`` and any others.  Each group is range-partitioned by the leading
    bits of the hash into ``2 ** piece_bits`` pieces of about equal size: the
    totals of the pieces are added up first, and only the rows inside one piece
    are sorted together.  A null group is a group like any other.  Rows that
    agree in key and ties are interchangeable.
    """
    pieces = rows.withColumn("piece", F.shiftrightunsigned("key", 64 - piece_bits))
    earlier = Window.partitionBy("grp").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces.groupBy("grp", "piece")
        .agg(F.sum("value").alias("value"))
        .select(
            F.col("grp").alias("o_grp"),
            F.col("piece").alias("o_piece"),
            F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("offset"),
        )
    )
    inside = (
        Window.partitionBy("grp", "piece").orderBy("key", *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    same: Column = F.col("grp").eqNullSafe(F.col("o_grp")) & (F.col("piece") == F.col("o_piece"))
    return (
        pieces.join(offsets, same)
        .withColumn("before", F.col("offset") + F.coalesce(F.sum("value").over(inside), F.lit(0)))
        .drop("o_grp", "o_piece", "offset", "piece")
    )
