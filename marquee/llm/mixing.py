"""Mix sources to target weights, cut at each source's budget of words.

Every document gets a hash-random key.  Within its source it is taken in the
order of that key, epoch after epoch, until the budget is used up: with
distributed running totals of the word counts, each document knows by itself
how many times the budget reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]++"


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """Budget of every source, from one row per source: ``source, source_size``.

    The sources, by code point with null last, weigh ``weights`` in turn and
    share the sum of all sizes.  No budget exceeds ``most_epochs`` times its
    source; what is above is shared again by weight.  Sharing again and again
    ends at a level L where every budget is the smaller of weight x L and its
    cap, so L is found directly: with the sources ordered by cap / weight, the
    first of them meet their caps and the rest divide what is left.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn(
        "weight", F.element_at(shares, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = filling.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all with a higher cap stay below their caps.
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped_before), F.lit(0.0))
    ) / F.sum("weight").over(from_here)
    fits = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (
        ranked.withColumn("fits", fits)
        .withColumn("level", F.max("fits").over(everything))
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size,
    target, copies, taken``.

    ``size`` counts words, ``taken`` is ``size`` times ``copies``.  Whole epochs
    take every document; the last, partial one takes those whose middle word
    lies within what is left of the budget, so the words taken differ from it by
    half a document at most.  Documents without words are taken like their
    neighbours in the order, null sources form one source, rows that repeat a
    doc_id count one by one, other columns are ignored, and no rows give no
    rows.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("ties"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "t_source")
    rows = sized.select(
        "doc_id",
        "ties",
        F.col("source").alias("grp"),
        F.xxhash64(F.lit("mix"), F.col("doc_id")).alias("key"),
        F.col("size").alias("value"),
    )
    placed = running_total(rows, ["doc_id", "ties"]).join(targets, F.col("grp").eqNullSafe(F.col("t_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.col("target") - epochs * F.col("source_size")
    copies = (epochs + F.when(F.col("before") + F.col("value") / 2 < rest, 1).otherwise(0)).cast("int")
    return placed.select(
        "doc_id",
        F.col("value").alias("size"),
        "source_size",
        "target",
        F.least(copies, F.lit(most_epochs)).alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))
