"""Phrases whose words stand together more often than apart.

Phrases are counted size by size.  A phrase can only be frequent if its parts
are, so before longer ones are counted, each task leaves out those with a rare
part.  It knows the frequent parts from a bit map of fixed size: where two parts
share a bit, a rare phrase is counted in vain, and nothing is ever missed.

The counts are then kept as two sorted streams, one in the order of the phrases'
beginnings and one in that of their ends.  Merging these with the phrases in
lockstep gives, for every place to cut a phrase, how often its left and right
parts occur, and how often the phrase goes on in one and the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.words import read_words, sequence_codes, text_runs

MARKS = ".,;:!?\n\x0b\x0c\r"
RUN_BYTES = 1 << 22
FILTER_BITS = 25
SPELT = 1 << 16


def _bits(codes: np.ndarray) -> np.ndarray:
    return codes >> np.uint64(64 - FILTER_BITS)


def _words(count: Column) -> Column:
    """The first ``count`` words of the phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def frequent_parts(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit map of 4 MB with the bits of all ``phrases``, of ``size`` words each."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = sequence_codes(read_words(batch.column("phrase")).codes, size)[::size]
            yield pa.RecordBatch.from_arrays([pa.array(_bits(codes).astype(np.int64) + 1)], ["bit"])

    maps = (
        phrases.select("phrase")
        .mapInArrow(place, "bit long")
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in maps.collect():  # At most 1,024 maps of 4 KB.
        start = (row.bucket - 1) * len(row.bits)
        found[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def count_phrases(texts: DataFrame, sizes: range, parts: np.ndarray | None = None, part_size: int = 1) -> DataFrame:
    """Occurrences of all phrases of these ``sizes`` within pieces: ``lang, size,
    phrase, n``.  Phrases with a part of ``part_size`` words that ``parts`` lacks
    are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank = pa.scalar(" ", pa.large_string())
        for lang, run in text_runs(batches, "lang", RUN_BYTES):
            words = read_words(run, MARKS)
            if parts is not None:
                bits = _bits(sequence_codes(words.codes, part_size))
                frequent = (parts[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            for size in sizes:
                starts = max(len(words.codes) - size + 1, 0)
                inside = words.piece[:starts] == words.piece[size - 1 :][:starts]
                if parts is not None:
                    for i in range(size - part_size + 1):
                        inside &= frequent[i : i + starts]
                at = np.flatnonzero(inside)
                _, once, n = np.unique(sequence_codes(words.codes, size)[at], return_index=True, return_counts=True)
                # Phrases are spelt out a few at a time: their letters take most memory.
                for start in range(0, len(n), SPELT):
                    first, found = at[once[start : start + SPELT]], n[start : start + SPELT]
                    text = pc.binary_join_element_wise(*[words.strings(first + i) for i in range(size)], blank)
                    columns = [pa.repeat(lang, len(found)), pa.repeat(pa.scalar(size, pa.int32()), len(found)), text.cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["lang", "size", "phrase", "n"])

    # Each run has added up its own phrases, so hardly any more would meet in a task:
    # they are shuffled as they are, instead of being gathered in memory first.
    counts = texts.mapInArrow(count, "lang string, size int, phrase string, n long").repartition("lang", "size", "phrase")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, most_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words with at least ``least``
    occurrences (``lang, size, phrase, n``), and the number of words of each
    language (``lang, words``)."""
    words = stored(count_phrases(texts, range(1, 2)), "words")
    levels = [words.where(F.col("n") >= least)]
    for size, sizes in ((1, range(2, 3)), (2, range(3, most_words + 1))):
        if len(sizes) and sizes.start <= most_words:
            counts = count_phrases(texts, sizes, frequent_parts(levels[-1], size), size)
            levels.append(stored(counts.where(F.col("n") >= least), "phrases"))
    return reduce(DataFrame.unionByName, levels), words.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, most_words: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank,
    phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line ends, and these into words
    at blanks, with A-Z as a-z.  A phrase of two or more words occurs ``a``
    times.  Cut in two, its parts occur ``l`` and ``r`` times, and it scores two
    million times a / (l + r), rounded down, at the cut where this is lowest (the
    first of equals).  Phrases that a longer one contains in at least 80 % of
    their occurrences are left out.  Of the rest, each language keeps the ``top``
    best, ties by ``a`` and then by the phrase's bytes.  ``n`` counts all words.

    A null language is ``und``.  Null and empty texts have no phrases, repeated
    rows count each time, other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = frequent_phrases(texts, most_words, least)
    counts = counts.select("lang", "size", "phrase", F.col("n").cast("decimal(20,0)").alias("f"))
    phrases = counts.where("size > 1")

    begin, end = _words(F.col("cut")), _words(F.col("cut") - F.col("size"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    by_begin = counts.select("lang", F.col("phrase").alias("begin"), F.col("f").alias("l")).hint("merge")
    by_end = counts.select("lang", F.col("phrase").alias("end"), F.col("f").alias("r")).hint("merge")
    scored = (
        cuts.withColumns({"begin": begin, "end": end})
        .join(by_begin, ["lang", "begin"])
        .join(by_end, ["lang", "end"])
        .withColumn("score", F.call_function("div", F.col("f") * 2_000_000, F.col("l") + F.col("r")))
        .groupBy("lang", "phrase", "f")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    # A phrase inside a longer one is also inside one that is a single word longer
    # and at least as frequent as that.
    longer = phrases.where("size > 2")
    grown = (
        longer.select("lang", _words(F.col("size") - 1).alias("phrase"), "f")
        .unionByName(longer.select("lang", _words(1 - F.col("size")).alias("phrase"), "f"))
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
        .hint("merge")
    )
    kept = scored.join(grown, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * f")
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("f"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select(
            "lang",
            F.col("rank").cast("long").alias("rank"),
            "phrase",
            F.col("f").cast("long").alias("a"),
            F.col("lowest.l").cast("long").alias("l"),
            F.col("lowest.r").cast("long").alias("r"),
            F.col("words").alias("n"),
            F.col("lowest.score").cast("long").alias("score"),
        )
    )
