"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Every ``a`` of ``pairs`` (``a, b``) with the smallest of its ``b`` and itself."""
    return pairs.groupBy(F.col("a").alias("c")).agg(F.min("b").alias("m")).select("c", F.least("c", "m").alias("m"))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them: the larger
    neighbours (``large``), or the smaller ones and the node itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    pairs = edges.unionByName(turned) if large else edges.unionByName(edges.select("a", F.col("a").alias("b")))
    hung = pairs.join(_to_smallest(pairs), F.col("a") == F.col("c"))
    if large:
        hung = hung.where("b > a")
    return hung.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node, root``.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type, in any
    direction.  Nodes without an edge to another one are left out.  Large-star
    and small-star steps alternate until nothing changes; both keep the
    components and end with each node linked to its root alone.
    """
    different = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stored(different, "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = stored(_star(_star(now, large=True), large=False), "edges")
