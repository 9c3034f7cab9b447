"""Nearest neighbours by largest inner product, with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first.  It is posted in the inverted files of its nearest pivots; a
query reads the files of its own.  There, vectors are ranked by the footrule
distance between their order and the query's, and the best of them are ranked
again by the exact product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

PIVOTS = 128
ROWS_PER_PIVOT = 32
POSTED = 2
BLOCK = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part: not null, not zero,
    without null or non-finite components."""
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    some = F.exists("embedding", lambda v: v != 0)
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite & some)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _unit(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors on a sphere, where the nearest have the largest inner product: a
    candidate gets one more component that makes up for its length (``longest``
    set), a query only its direction."""
    vectors = vectors.astype(np.float64)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    if longest is None:
        return np.hstack([vectors / length, np.zeros_like(length)])
    return np.hstack([vectors / longest, np.sqrt(np.maximum(1 - (length / longest) ** 2, 0))])


def _posted(vectors: DataFrame, pivots: np.ndarray, longest: float | None, files: int) -> DataFrame:
    """One row per vector and file: ``pivot, vec_id, embedding, places``, the last
    the place of every pivot in the vector's order, one byte each."""
    width, count = pivots.shape[1] - 1, len(pivots)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.argsort(-(_unit(_matrix(batch.column("embedding"), width), longest) @ pivots.T), axis=1, kind="stable")
            places = np.empty(seen.shape, np.uint8)
            np.put_along_axis(places, seen, np.arange(count, dtype=np.uint8)[None], axis=1)
            near = np.ascontiguousarray(seen[:, :files]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)), pa.array(near.ravel()))
            columns = [batch.column("vec_id"), batch.column("embedding"), pa.array([p.tobytes() for p in places], pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "places", "pivots"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    rows = vectors.where(F.size("embedding") == width).mapInArrow(
        order, f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, places binary, pivots array<int>"
    )
    return rows.select(F.explode("pivots").alias("pivot"), "vec_id", "embedding", "places")


def _pivots(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` different vectors, chosen by a hash of their ids; copies
    count as one."""
    code, draw = F.xxhash64("embedding"), F.struct(F.xxhash64(F.lit("pivot"), F.col("vec_id")).alias("draw"), "vec_id")
    drawn = vectors.groupBy(code.alias("code")).agg(F.min(draw).alias("first")).orderBy("first").limit(most).collect()
    ids, place = [r.first.vec_id for r in drawn], {r.code: i for i, r in enumerate(drawn)}
    # Rows can repeat an id.
    rows = vectors.where(F.col("vec_id").isin(ids)).select(code.alias("code"), "embedding").dropDuplicates(["code"]).collect()
    chosen = {place[r.code]: r.embedding for r in rows if r.code in place}
    return np.array([chosen[i] for i in sorted(chosen)])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.25, least: int = 256) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, other than the
    one of its own id: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``embedding``.  Every vector is indexed.  The pivots
    are at most 128 different vectors chosen by a hash of their ids.  A query reads half of
    the inverted files (all, if there are few); in each it ranks again ``share``
    of the vectors by the exact product in double precision, and ``least`` at
    least.  Ties go to the smaller id.  Vectors that :func:`usable` leaves out,
    or of another length than most, take no part; no rows give no rows.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    lengths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    top = lengths.orderBy(F.desc("n"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if top is None:
        return spark.createDataFrame([], result)
    width, longest = top.width, top.longest
    chosen = _pivots(vectors.where(F.size("embedding") == width), max(1, min(PIVOTS, top.n // ROWS_PER_PIVOT)))
    pivots, count = _unit(chosen, longest), len(chosen)
    files = stored(_posted(vectors, pivots, longest, min(POSTED, count)), "pivot-files")
    asked = stored(_posted(queries, pivots, None, max(min(count, 16), count // 2)), "pivot-queries")

    # A file of any length is read in blocks: each block of vectors meets each
    # block of the queries that ask for it.
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    sizes = blocks(files, "v_blocks").join(blocks(asked, "q_blocks"), "pivot")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        mine = F.pmod(F.xxhash64("vec_id"), own)
        placed = rows.join(sizes, "pivot").select("pivot", "vec_id", "embedding", "places", mine.alias("mine"), every.alias("every"))
        pair = ("every", "mine") if query else ("mine", "every")
        return placed.select(F.xxhash64("pivot", *pair).alias("cell"), "vec_id", "embedding", "places", F.lit(query).alias("query"))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks().sort_by("vec_id")
        asks = cell.column("query").to_numpy()
        ids = cell.column("vec_id").to_numpy()
        all_vectors = _matrix(cell.column("embedding").chunk(0), width).astype(np.float64)
        places = np.frombuffer(b"".join(cell.column("places").to_pylist()), np.uint8).reshape(len(ids), count)
        own, orders = ids[~asks], np.ascontiguousarray(places[~asks].T)
        matrix, n = all_vectors[~asks], int((~asks).sum())
        best = min(n, max(least, int(n * share)))
        found = [], [], []
        if n:
            for query, vector, order in zip(ids[asks], all_vectors[asks], places[asks], strict=True):
                near = np.arange(n)
                if best < n:
                    order = order[:, None]
                    footrule = (np.maximum(orders, order) - np.minimum(orders, order)).sum(axis=0, dtype=np.uint16)
                    near = np.argpartition(footrule.astype(np.int64) * n + near, best - 1)[:best]
                near = near[own[near] != query]
                score = (matrix[near] * vector).sum(axis=1)
                first = np.lexsort((own[near], -score))[:k]
                for column, values in zip(found, (np.full(len(first), query), own[near][first], score[first]), strict=True):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(found, (np.int64, np.int64, np.float64), strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    cells = dealt(files, "v_blocks", "q_blocks", False).unionByName(dealt(asked, "q_blocks", "v_blocks", True))
    matches = cells.groupBy("cell").applyInArrow(search, "query_id long, vec_id long, score double")
    once = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
