"""What each of several filters removes, in every order of applying them.

Each filter has a table of the documents that fail it.  What a filter removes
after some others are the documents in its table that are in none of theirs: a
left-anti join with each of them.  This doesn't depend on the order of those
others, so n filters have n * 2 ** (n - 1) different steps, and all orders are
put together from these.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.storage import stored
from marquee.llm.textmodels import small_runs
from marquee.llm.words import read_words

SYMBOLS = "#$%&*|"

# Each filter fails a text by its measures (see ``measure_texts``).
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 3 * chars",
    "D": "symbols > 0",
}
REPEATS = "E"


def _measures(texts: pa.Array) -> list[np.ndarray]:
    found = read_words(texts, fold=False)
    words = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(texts)), words)
    order = np.lexsort((found.codes, owner))
    codes, owner = found.codes[order], owner[order]
    new = np.diff(codes, prepend=~codes[:1]).astype(bool) | np.diff(owner, prepend=-1).astype(bool)
    byte = np.arange(256)
    kinds = [(byte >= 65) & (byte <= 90), (byte < 128) | (byte >= 192), np.isin(byte, [ord(c) for c in SYMBOLS])]
    capitals, chars, symbols = (np.add.reduceat(k[found.data], found.starts, dtype=np.int64) for k in kinds)
    return [words, np.bincount(owner[new], minlength=len(texts)), capitals, chars - 1, symbols]


def measure_texts(docs: DataFrame) -> DataFrame:
    """Every row as a struct ``doc`` without its text, and the text's ``words``,
    ``distinct_words`` (case counts), ``capitals`` (A-Z), ``chars`` (code points)
    and ``symbols``.  A null text is empty."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    names = ["words", "distinct_words", "capitals", "chars", "symbols"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in small_runs(batch, "text", 1 << 23):
                columns = [run.column("doc"), *map(pa.array, _measures(run.column("text")))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", *names])

    return rows.mapInArrow(measure, T.StructType([rows.schema["doc"], *[T.StructField(n, T.LongType()) for n in names]]))


def failing_tables(docs: DataFrame, filters: Mapping[str, str], repeats: str) -> tuple[DataFrame, DataFrame]:
    """The rows that fail each filter, as one stored table for each (``filter,
    one, two, doc_id, part``), and the number of rows of each part.

    ``one`` and ``two`` name a row by its id and text.  The filter ``repeats``
    fails texts that a smaller doc_id has as well.
    """
    text = F.coalesce("text", F.lit(""))
    codes = [F.xxhash64(text), F.xxhash64(F.lit(1), text)]
    named = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), codes[0].alias("one"), codes[1].alias("two"), "text")
    failed = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in filters.items()]))
    judged = stored(measure_texts(named).select("doc.*", failed.alias("failed")), "judged")
    # Joined by id and text, so that no task gets all rows of a frequent text.
    firsts = judged.groupBy("one", "two").agg(F.min("doc_id").alias("doc_id"))
    repeated = judged.where("doc_id IS NOT NULL").join(firsts, ["one", "two", "doc_id"], "left_anti")
    columns = [F.xxhash64("one", "doc_id").alias("one"), F.xxhash64("two", "doc_id").alias("two"), "doc_id", "part"]
    failing = judged.select(F.explode("failed").alias("filter"), *columns).unionByName(
        repeated.select(F.lit(repeats).alias("filter"), *columns)
    )
    return stored(failing, "failing", ["filter"]), judged.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))


def removals(failing: DataFrame, labels: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes after each set of others: ``part, filter, before,
    removed, good_lost, toxic_lost``, where ``before`` has a bit for each filter
    of the set.  Steps that remove nothing are left out."""
    kinds = {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")}
    rows = failing.withColumn("kind", F.lit("removed"))
    for kind, ids in kinds.items():
        rows = rows.unionByName(failing.join(ids.select("doc_id"), "doc_id", "left_semi").withColumn("kind", F.lit(kind)))
    rows = rows.select("filter", "part", "kind", "one", "two", F.lit(0).alias("before"))
    for place, name in enumerate(filters):
        # Each row goes on without this filter before it, and, unless the filter
        # has removed it, with it.
        applied = F.when(F.col("filter") == name, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1 << place)))
        rows = rows.withColumn("applied", F.explode(applied))
        earlier = failing.where(F.col("filter") == name).select(F.col("one").alias("e_one"), F.col("two").alias("e_two"))
        gone = (F.col("one") == F.col("e_one")) & (F.col("two") == F.col("e_two")) & (F.col("applied") > 0)
        rows = rows.join(earlier, gone, "left_anti").withColumn("before", F.col("before") + F.col("applied")).drop("applied")
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("removed", *kinds)]
    return rows.groupBy("part", "filter", "before").agg(*counts)


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS, repeats: str = REPEATS
) -> DataFrame:
    """One row for each part, order of the filters and step: ``part, filter_order,
    step, filter, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``.

    Parts are languages; a null one is empty.  Filters have names of one letter.
    Counts are rows of ``docs``: kept after the step, removed by it, failing its
    filter but removed earlier (``redundant``), failing its filter alone
    (``unique_fails``), and removed though labelled good, or as toxic.
    ``shapley`` sums what the filter removes over all orders.  A null text is
    empty; a row without doc_id repeats nothing and has no labels; repeated
    labels count once; other columns are ignored; no rows give no rows.
    """
    names = [*filters, repeats]
    failing, parts = failing_tables(docs.select("doc_id", "text", "lang"), filters, repeats)
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "filter": name, "before": sum(1 << names.index(n) for n in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    kind = "array<struct<filter_order: string, step: int, filter: string, before: int>>"
    grid = parts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), kind)))
    found = grid.join(removals(failing, labels, names), ["part", "filter", "before"], "left").fillna(
        0, ["removed", "good_lost", "toxic_lost"]
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    same = Window.partitionBy("part", "filter")
    return found.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(same).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(same).alias("shapley"),
    )
