"""Near duplicates: a Jaccard join on word n-grams that skips work by what sets
have in common.

1. The n-grams of every text are hashed.  Texts with equal sets are one from
   then on.
2. All n-grams are dealt into more parts than two similar sets can differ in
   n-grams, so such sets agree in at least one part.  Sets that agree in one are
   gathered into clusters, and every similar pair lies within a cluster.  As a
   part holds several n-grams, a passage that two texts share rarely joins them.
3. Large clusters are taken apart: small bit maps of the sets rule out pairs that
   differ too much, and what the other pairs connect are the new clusters.
4. Clusters are joined exactly, each in one task or, if still large, cut into
   blocks that meet in pairs.  There, index lists are skipped up to the sets of
   comparable size, and the overlaps of a set that resembles an earlier one are
   derived from that one's by the n-grams in which they differ.
5. Links become groups by connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.parity import parity_maps, possible_groups
from marquee.llm.prefilter import likely_among
from marquee.llm.storage import stored
from marquee.llm.textmodels import padded_bytes, small_runs

CELL_NGRAMS = 2_000_000

# Bits of maps that one task compares, where each map counts for MAP_BITS more.
BLOCK_BITS = 1 << 26
MAP_BITS = 1 << 13

KEPT_OVERLAPS = 16_000_000
POSTED_BYTES = 1 << 23

# Sets are filed by size: each class ends this much above the one before.
CLASS_WIDTH = 1.5

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] = LOWER[97:123]
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct word n-grams of each text, ascending, and
    where each text's begin (one more entry than texts).

    Words are separated by ASCII white space, A-Z count as a-z.  A text with
    fewer than ``n`` words has one n-gram, all its words; one without has none.
    """
    data, starts, _ = padded_bytes(texts, 1, " ")
    bounds = np.zeros(len(starts) + 1, np.int64)
    word = ~BLANK[data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64), bounds
    # A word's hash is a difference of running sums, shifted back to its start.
    powers = np.full(len(data), BASE)
    powers[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LOWER[data] * np.cumprod(powers))])
    powers[1:] = INVERSE
    words = _mixed((sums[last] - sums[first]) * np.cumprod(powers)[first])
    begin = np.searchsorted(first, starts)
    count = np.diff(np.append(begin, len(first)))
    ngrams = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    owner = np.repeat(np.arange(len(starts)), ngrams)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(ngrams) - ngrams, ngrams) + begin[owner]
    end = (begin + count)[owner]
    padded = np.append(words, np.zeros(n, np.uint64))
    codes = np.zeros(len(owner), np.uint64)
    for i in range(n):
        codes = codes * BASE + np.where(at + i < end, padded[at + i], np.uint64(1))
    codes = _mixed(codes)
    edges = np.append(0, np.cumsum(ngrams))
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        codes[start:stop].sort()
    new = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))
    codes, owner = codes[new], owner[new]
    bounds[1:] = np.cumsum(np.bincount(owner, minlength=len(starts)))
    return codes, bounds


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest size of each class, and in how many n-grams two similar sets
    of that size can differ.  Similar sets lie in one class or in neighbours."""
    width, ends = max(CLASS_WIDTH, 101 / percent), [1]
    while ends[-1] < 2 * width * largest:
        ends.append(max(ends[-1] + 1, math.floor(ends[-1] * width)))
    return np.array(ends), 2 * np.array(ends) * (100 - percent) // (100 + percent)


def part_keys(codes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, of which similar sets share one at least, and where each
    set's begin.

    Every part that holds n-grams gives a key.  Where so few do that two similar
    sets may agree in empty parts alone, one more key stands for that.  A set
    with similar ones in the next size class is filed there as well.
    """
    sizes = np.diff(bounds)
    ends, differ = size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(ends, sizes)
    filled = np.flatnonzero(sizes)
    border = filled[sizes[filled] * 100 // percent > ends[own[filled]]]
    sets = np.concatenate([filled, border])
    classes = np.concatenate([own[filled], own[border] + 1])
    order = np.argsort(sets, kind="stable")
    sets, classes = sets[order], classes[order]
    length, parts = sizes[sets], (differ + differ // 16 + 2)[classes]
    filing = np.repeat(np.arange(len(sets)), length)
    first = np.cumsum(length) - length
    values = codes[np.arange(len(filing)) - first[filing] + bounds[sets][filing]]
    # Codes ascend within a set, and so do the parts that their leading bits give.
    part = ((values >> np.uint64(32)) * parts[filing].astype(np.uint64)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (filing[1:] != filing[:-1])) if len(part) else [])
    owner = filing[starts]
    keys = _mixed(np.add.reduceat(_mixed(values), starts) + classes[owner].astype(np.uint64)) if len(starts) else values
    few = np.flatnonzero(np.bincount(owner, minlength=len(sets)) <= differ[classes])
    keys = np.append(keys, _mixed(classes[few].astype(np.uint64) + BASE))
    owner = sets[np.append(owner, few)]
    order = np.argsort(owner, kind="stable")
    return keys[order], np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes))))


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per row: ``doc_id``, the size of its set, two sums that tell different sets
    apart, and the set's bit map."""
    rows = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                codes, bounds = word_ngrams(part.column("text"), n)
                running = [np.concatenate([[np.uint64(0)], np.cumsum(c)]) for c in (codes, _mixed(codes ^ BASE))]
                one, two = (pa.array((r[bounds[1:]] - r[bounds[:-1]]).view(np.int64)) for r in running)
                columns = [part.column("doc_id"), pa.array(np.diff(bounds)), one, two, parity_maps(codes, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "one", "two", "bits"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, size long, one long, two long, bits binary")


def join_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first one in its group, where sets are
    grouped by links of at least ``percent`` per cent Jaccard similarity.

    Each set is a sorted array of distinct values.
    """
    rank = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in rank])
    n, starts = len(sets), np.append(0, np.cumsum(sizes))
    values, tokens = np.unique(np.concatenate([sets[i] for i in rank]), return_inverse=True)
    # Index lists one after another, each by rising size of the sets: a position
    # within any of them is found by searching for token and rank.
    index = np.sort(tokens.astype(np.int64) * n + np.repeat(np.arange(n), sizes))
    group, mark = np.arange(n), np.zeros(len(values), bool)
    like, shared = np.full(n, -1), np.zeros(n, np.int64)
    kept: dict[int, np.ndarray] = {}

    def overlaps(of: np.ndarray, low: int, high: int) -> np.ndarray:
        """Number of the tokens ``of`` in each set from ``low`` to ``high``."""
        begin = np.searchsorted(index, of * n + low)
        count = np.searchsorted(index, of * n + high) - begin
        at = np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)
        return np.bincount(index[at] % n - low, minlength=high - low)

    for x in range(n):
        low, high = np.searchsorted(sizes * 100, sizes[x] * percent), x
        if (group[low:high] == group[x]).all():
            continue
        mine, base = tokens[starts[x] : starts[x + 1]], like[x]
        if base >= 0 and 3 * (sizes[x] + sizes[base] - 2 * shared[x]) < sizes[x]:
            its = tokens[starts[base] : starts[base + 1]]
            mark[its] = True
            more = mine[~mark[mine]]
            mark[its] = False
            mark[mine] = True
            less = its[~mark[its]]
            mark[mine] = False
            common = kept[base][low:high] + overlaps(more, low, high) - overlaps(less, low, high)
        elif (len(kept) + 1) * n <= KEPT_OVERLAPS:
            kept[x] = overlaps(mine, 0, n)
            closer = kept[x] > shared
            like[closer], shared[closer] = x, kept[x][closer]
            common = kept[x][low:high]
        else:
            common = overlaps(mine, low, high)
        linked = 100 * common >= percent * (sizes[x] + sizes[low:high] - common)
        joined = np.unique(np.append(group[low:high][linked], group[x]))
        group[np.isin(group, joined)] = joined[0]
    first = np.full(n, n)
    np.minimum.at(first, group, rank)
    found = np.empty(n, np.int64)
    found[rank] = first[group]
    return found


def _band(percent: int) -> Column:
    """Sizes in bands so wide that similar sets lie in the same or in neighbouring
    ones.  Filed under its own band and the next, a set meets all similar ones."""
    if percent == 100:
        return F.col("size").cast("int")
    return F.floor(F.log("size") / (math.log(100 / percent) * 1.000001)).cast("int")


def postings(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The keys of all documents: ``key, doc_id, first``.

    Where several documents of a run of texts have a key, only the first of them is
    posted for it, so a key that many documents share stays small.  The others are
    linked with it (``first``), under keys that spread them evenly.
    """
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in small_runs(batch, "text", POSTED_BYTES):
                keys, ends = [], [np.zeros(1, np.int64)]
                for part in small_runs(run, "text"):
                    found, bounds = part_keys(*word_ngrams(part.column("text"), n), percent)
                    keys.append(found)
                    ends.append(bounds[1:] + ends[-1][-1])
                keys, owner = np.concatenate(keys), np.repeat(np.arange(run.num_rows), np.diff(np.concatenate(ends)))
                order = np.argsort(keys, kind="stable")
                keys, owner = keys[order], owner[order]
                new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
                start = np.flatnonzero(new)
                first = np.repeat(owner[start], np.diff(np.append(start, len(keys))))
                links = np.unique(np.stack([owner[~new], first[~new]]), axis=1)
                ids = run.column("doc_id")
                columns = [
                    np.concatenate([keys[start], _mixed(links[0].astype(np.uint64))]).view(np.int64),
                    ids.take(pa.array(np.concatenate([owner[start], links[0]]))),
                    pa.concat_arrays([pa.nulls(len(start), ids.type), ids.take(pa.array(links[1]))]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *columns[1:]], ["key", "doc_id", "first"])

    return rows.mapInArrow(post, f"key long, doc_id {kind}, first {kind}")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings in order of key: each document with the first one of the same
    key, and the links that came with them (``a, b``)."""
    begun = None
    for batch in batches:
        linked = batch.filter(batch.column("first").is_valid())
        yield pa.RecordBatch.from_arrays([linked.column("doc_id"), linked.column("first")], ["a", "b"])
        rows = pa.Table.from_batches([batch.filter(batch.column("first").is_null())])
        if begun is not None:
            rows = pa.concat_tables([begun, rows])
        if not rows.num_rows:
            continue
        rows = rows.combine_chunks()
        key, ids = rows.column("key").to_numpy(), rows.column("doc_id").combine_chunks()
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = np.repeat(starts, np.diff(np.append(starts, len(key))))
        later = np.flatnonzero(first != np.arange(len(key)))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(later)), ids.take(pa.array(first[later]))], ["a", "b"])
        begun = rows.slice(starts[-1], 1)


def _clusters(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Documents that agree in a part, directly or over others: ``node, root``."""
    posted = postings(docs, n, percent)
    kind = posted.schema["doc_id"].dataType.simpleString()
    ordered = posted.repartition("key").sortWithinPartitions("key")
    return connected_components(ordered.mapInArrow(_meet, f"a {kind}, b {kind}"))


def _same_document(named: DataFrame, equal: DataFrame, same: Column) -> DataFrame | None:
    """Links (``a, b``) from each doc_id that has different sets to the first
    documents with these sets; None if there is no such doc_id."""
    code = F.xxhash64("size", "one", "two")
    sets = named.groupBy(F.col("doc_id").alias("a")).agg(F.min(code).alias("low"), F.max(code).alias("high"))
    several = stored(sets.where("low != high").select("a"), "ids-of-several-sets")
    if several.isEmpty():
        return None
    return named.join(several, F.col("doc_id") == F.col("a")).join(equal, same).select("a", F.col("first").alias("b"))


def _in_blocks(rows: DataFrame, weight: Column, most: int) -> DataFrame:
    """Deal rows with the same ``root`` and ``band`` into blocks of a total weight of
    about ``most``, and add the ``part`` in which two blocks meet: any two rows share
    one.  ``blocks`` is the number of blocks."""
    keys = ["root", "band"]
    dealt = rows.join(rows.groupBy(*keys).agg(F.ceil(F.sum(weight) / most).alias("blocks")), keys)
    block = F.pmod(F.xxhash64("node"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != block) | (F.col("blocks") == 1))
    part = F.xxhash64("root", "band", F.least("block", "other"), F.greatest("block", "other"))
    met = dealt.withColumn("block", block).withColumn("other", F.explode(others))
    return met.withColumn("part", part).drop("block", "other")


def _taken_apart(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Clusters (``node, root, size``), those of more than ``CELL_NGRAMS`` n-grams
    divided into what pairs connect that may be similar by their bit maps."""
    large = stored(members.groupBy("root").agg(F.sum("size").alias("total")).where(F.col("total") > CELL_NGRAMS).select("root"), "large-clusters")
    if large.isEmpty():
        return members
    inside = members.join(large, "root", "left_semi")
    nodes = inside.select("node", "root").distinct()
    maps = signed.where("size > 0").join(nodes, F.col("doc_id") == F.col("node")).dropDuplicates(["node", "size", "one", "two"])
    filed = maps.select("node", "root", "size", "bits", F.explode(F.array(_band(percent), _band(percent) + 1)).alias("band"))

    def compare(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        groups = possible_groups(part.column("size").to_numpy(), part.column("bits").to_pylist(), percent)
        return pa.table({"a": part.column("node"), "b": part.column("node").take(pa.array(groups))})

    kind = members.schema["node"].dataType.simpleString()
    met = _in_blocks(filed, F.col("size") + MAP_BITS, BLOCK_BITS).select("part", "node", "size", "bits")
    near = connected_components(met.groupBy("part").applyInArrow(compare, f"a {kind}, b {kind}"))
    near = near.unionByName(near.select(F.col("root").alias("node"), "root")).distinct()
    divided = inside.drop("root").join(near, "node").select("node", "root", "size")
    return stored(members.join(large, "root", "left_anti").select("node", "root", "size").unionByName(divided), "divided-clusters")


def _links(
    docs: DataFrame, clusters: DataFrame, distinct: DataFrame, signed: DataFrame, n: int, percent: int, more: DataFrame | None
) -> DataFrame:
    """Groups of similar sets: ``node, root``, the root being the smallest.
    ``distinct`` has one document (``node, size``) for each different set, and
    ``more`` further links."""
    roots = clusters.select(F.col("root").alias("node"), "root").distinct()
    members = _taken_apart(stored(clusters.unionByName(roots).join(distinct, "node"), "clusters"), signed, percent)
    total = members.agg(F.sum("size")).first()[0] or 0
    cells = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // CELL_NGRAMS)

    # A cluster that is still large is cut by size; where that is not enough, each
    # block of it meets each other block.
    sizes = members.groupBy("root").agg((F.sum("size") > CELL_NGRAMS).alias("large"))
    bands = F.when(F.col("large"), F.array(_band(percent), _band(percent) + 1)).otherwise(F.array(F.lit(-1)))
    filed = stored(members.join(sizes, "root").select("node", "root", "size", F.explode(bands).alias("band")), "cluster-bands")
    several = not filed.where("band >= 0").isEmpty()
    placed = _in_blocks(filed, F.col("size"), CELL_NGRAMS).select(
        "node", "part", F.when(F.col("blocks") == 1, F.pmod("part", F.lit(cells))).otherwise(F.col("part")).alias("cell")
    )
    # Stored, its size is known: if it is small, texts are not shuffled to meet it.
    placed = stored(placed, "cells")
    texts = likely_among(docs.select(F.col("doc_id").alias("t_doc_id"), "text"), "t_doc_id", placed.select("node"))
    texts = texts.join(placed, F.col("t_doc_id") == F.col("node"))

    def join(cell: pa.Table) -> pa.Table:
        rows = cell.select(["node", "part", "text"]).combine_chunks().sort_by([("part", "ascending"), ("node", "ascending")])
        sets = []
        for batch in rows.to_batches():
            for run in small_runs(batch, "text"):
                codes, bounds = word_ngrams(run.column("text"), n)
                sets += np.split(codes, bounds[1:-1])
        part = rows.column("part").to_numpy()
        edges = np.flatnonzero(np.diff(part)) + 1
        roots = np.concatenate([s + join_sets(sets[s:e], percent) for s, e in zip([0, *edges], [*edges, len(part)], strict=True)])
        return pa.table({"a": rows.column("node"), "b": rows.column("node").take(pa.array(roots))})

    kind = members.schema["node"].dataType.simpleString()
    links = texts.select("cell", "node", "part", "text").groupBy("cell").applyInArrow(join, f"a {kind}, b {kind}").where("a != b")
    if several or more is not None:
        return connected_components(links if more is None else links.unionByName(more))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates: ``doc_id, n_shingles, component_id``.

    Documents link when the sets of their word n-grams have a Jaccard similarity
    of ``percent`` per cent or more; a group is what links connect, named by its
    smallest doc_id.  Texts without words, and null ones, link with nothing.
    Rows that repeat a doc_id are one document; a null doc_id has a null group.
    Other columns are ignored; no rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs, n), "signatures")
    named = signed.where("size > 0 AND doc_id IS NOT NULL")
    equal = named.groupBy(F.col("size").alias("e_size"), F.col("one").alias("e_one"), F.col("two").alias("e_two")).agg(
        F.min("doc_id").alias("first")
    )
    same = (F.col("size") == F.col("e_size")) & (F.col("one") == F.col("e_one")) & (F.col("two") == F.col("e_two"))
    distinct = equal.select(F.col("first").alias("node"), F.col("e_size").alias("size"))
    clusters, more = _clusters(docs, n, percent), _same_document(named, equal, same)
    links = _links(docs, clusters, distinct, signed, n, percent, more)
    return (
        signed.select("doc_id", "size", "one", "two")
        .join(equal, same & F.col("doc_id").isNotNull(), "left")
        .join(links, F.col("first") == F.col("node"), "left")
        .select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "first", "doc_id").alias("component_id")
        )
    )
