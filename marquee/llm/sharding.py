"""Shards by jump consistent hashing, with a gapless slot for every row.

A key starts in shard 0 and jumps to ever higher shards; where it lands next
depends only on the key and the shard it is in.  The last landing below the
number of shards is its shard.  One more shard therefore takes its share of the
keys from all others and moves no other key, and no table of ring positions is
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.running import running_total

MOST_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key.

    A key jumps about ln(``shards``) times, so 64 jumps are never used up in
    practice; a key that did use them up would still obey the law of growth.
    A null key is a key like any other.
    """

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) * F.lit(2.0**-53)
        landing = (at + 1) / draw
        return F.when(landing < shards, F.floor(landing)).otherwise(at).cast("long")

    steps = F.sequence(F.lit(1), F.lit(max(1, min(shards, MOST_JUMPS))))
    return F.aggregate(steps, F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, law, shard,
    slot, grown_shard``.

    ``size`` is the length of the text in UTF-8 bytes plus 1, ``grown_shard``
    the shard when one more is added, and ``slot`` numbers the rows of a shard
    from 0 without gaps, in the order of a hash of the key.  A null text counts
    as empty.  Rows that repeat a doc_id share its shard and have slots of their
    own.  Other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("grp"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), F.col("doc_id")).alias("key"),
        F.lit(1).cast("long").alias("value"),
    )
    return running_total(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        F.col("grp").alias("shard"),
        F.col("before").alias("slot"),
        "grown_shard",
    )
