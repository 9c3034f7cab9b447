"""Jobs on documents: sharding, mixing, near duplicates, decontamination.

All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import near_duplicates as nd
from marquee.llm.components import connected_components
from marquee.llm.decontamination import decontaminate
from marquee.llm.mixing import mix_sources
from marquee.llm.parity import parity_maps, possible_groups
from marquee.llm.prefilter import likely_among
from marquee.llm.sharding import assign_shards, jump_shard

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, a repeated and a null id,
    and a column whose name an operator uses itself."""
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "a b c d e f g h"), (5, "a b c d e f g h"), (6, "a b c d e f g h")]
    rows += [(7, "word " * 60_000), (None, "a b c d e f g h"), (8, "é ß 世界 " * 9)]
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], SCHEMA)


def test_shards_move_rows_only_into_the_new_one(spark):
    keys = spark.range(20_000)
    rows = keys.select(*[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8, 9)]).toPandas()
    assert (rows.s1 == 0).all()
    for old, new in (("s7", "s8"), ("s8", "s9")):
        moved = rows[rows[old] != rows[new]]
        assert (moved[new] == int(new[1:]) - 1).all()
        assert abs(len(moved) - 20_000 / int(new[1:])) < 300
    assert rows.s8.value_counts().between(2300, 2700).all()


def test_slots_have_no_gaps(spark):
    placed = assign_shards(odd_documents(spark), 3).toPandas()
    assert len(placed) == 10
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert placed.set_index("doc_id").loc[1, ["size", "text_crc32"]].tolist() == [1, 0]
    assert assign_shards(odd_documents(spark).limit(0), 3).count() == 0


def _targets(sizes, weights, cap):
    """Share by weight, again and again, what is above a cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    left, target, open_ = float(sum(sizes.values())), dict.fromkeys(names, 0.0), list(names)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    while left > 1e-6 and open_:
        total, share = sum(weight[n] for n in open_), left
        for n in list(open_):
            target[n] += share * weight[n] / total
        left = sum(max(0, target[n] - cap * sizes[n]) for n in open_)
        open_ = [n for n in open_ if target[n] < cap * sizes[n]]
        target = {n: min(t, cap * sizes[n]) for n, t in target.items()}
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    counts = {"a": 20, "b": 900, "c": 300, None: 200, "d": 5}
    rows = [(s, "w " * rng.randint(0, 30)) for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, None, s, "x") for i, (s, t) in enumerate(rows)], SCHEMA)
    mixed = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    by.index = [None if s != s else s for s in by.index]
    expected = _targets(by["size"].to_dict(), (5, 2, 1), 3)
    for source, row in by.iterrows():
        source = None if source != source else source
        assert row.target == pytest.approx(expected[source])
        assert abs(row.taken - row.target) <= 15
    again = mix_sources(docs.repartition(5)).select("doc_id", "taken").toPandas()
    assert sorted(again.values.tolist()) == sorted(mixed[["doc_id", "taken"]].values.tolist())
    assert mix_sources(odd_documents(spark)).count() == 10 and mix_sources(docs.limit(0)).count() == 0


def _brute_groups(texts, n, percent):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets, group = {i: grams(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("n", "percent", "cell"), [(4, 85, None), (5, 80, None), (2, 60, 400)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, n, percent, cell):
    if cell:
        monkeypatch.setattr(nd, "CELL_NGRAMS", cell)
    rng, texts = random.Random(n), {}
    for _ in range(25):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice((1, 3, 8, 40, 150)))]
        for _ in range(rng.choice((1, 2, 9))):
            words = [rng.choice((w, w, w.upper(), "new")) if rng.random() < 0.03 else w for w in base]
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, n, percent).collect()}
    assert found == _brute_groups(texts, n, percent)


def test_near_duplicates_of_odd_rows(spark):
    found = sorted(map(str, (tuple(r) for r in nd.near_duplicates(odd_documents(spark), 4, 85).collect())))
    expected = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 5, 5), (5, 5, 5), (6, 5, 5), (7, 1, 7), (8, 3, 8), (None, 5, None)]
    assert found == sorted(map(str, expected))
    assert nd.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_near_duplicates_of_repeated_ids(spark, monkeypatch):
    a, b = ([f"{letter}{i}" for i in range(60)] for letter in "ab")
    like = lambda words: " ".join([*words[:-1], "new"])
    rows = [(1, like(a)), (3, " ".join(a)), (3, " ".join(a)), (3, " ".join(a))]
    # An id with two texts joins the groups of both.
    other = [(11, like(b)), (12, "x y z"), (13, " ".join(b)), (13, "x y z"), (14, "u v")]
    for cell in (nd.CELL_NGRAMS, 50):
        monkeypatch.setattr(nd, "CELL_NGRAMS", cell)
        for docs, groups in ((rows, [1] * 4), (rows + other, [1] * 4 + [11] * 4 + [14])):
            found = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
            assert sorted((r.doc_id, r.component_id) for r in found) == list(zip([i for i, _ in docs], groups, strict=True))


def test_pipeline_stages_decide_by_row(spark, scratch_dir):
    passage, a, b = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "pab")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, a), (1, a), (2, a + " new"), (None, a), (None, b), (None, b), (3, passage), (3, "clean text"), (None, passage + " c")]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (None, b), (3, passage), (3, "clean text")} and kept.count() == 4
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in clean))) == sorted(map(str, [*rows[:6], rows[7]]))


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 901L"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(2, 201)} | {901: 900}


def test_benchmark_passages_equal_plain_search(spark):
    rng = random.Random(4)
    vocabulary = [f"t{i}" for i in range(30)] + ["École", "the", "THE"]
    items = {i: " ".join(rng.choices(vocabulary, k=rng.choice((3, 12, 25)))) for i in range(12)} | {12: "", 13: None}
    texts = {}
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        if i % 2:
            words[5:5] = (items[rng.randint(0, 11)]).upper().replace("É", rng.choice("Éé")).split()
        texts[i] = ", ".join(words)
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in texts.items()], SCHEMA)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {r.doc_id: r for r in decontaminate(docs, bench).collect()}
    for i, text in texts.items():
        words, hit, named = fold(text), set(), set()
        for item, wanted in items.items():
            wanted = fold(wanted)
            size = min(10, len(wanted))
            for start in range(len(wanted) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == wanted[start : start + size]:
                        hit |= set(range(at, at + size))
                        named.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(named))
    odd = {r.doc_id: r.n_hit for r in decontaminate(odd_documents(spark), bench).collect()}
    assert set(odd.values()) == {0}


def test_rare_words_near_each_other(spark):
    texts = {1: "rare and some words then scarce", 2: "scarce " + "and " * 50 + "rare", 3: "rare", 4: "rare scarce"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.sql("SELECT 7L AS item_id, 'rare scarce' AS text")
    found = {r.doc_id: (r.n_hit, r.near_item_ids) for r in decontaminate(docs, items).collect()}
    assert found == {1: (0, ["7"]), 2: (0, []), 3: (0, []), 4: (2, ["7"])}


def test_letters_beyond_ascii_keep_their_case_in_copies(spark):
    # Lower-casing a whole text turns a final capital sigma into another letter than lower-casing the word.
    text = " ".join(f"ΟΔΟΣ.Α{i}" for i in range(7))
    docs = spark.createDataFrame([(1, text), (2, text.lower())], "doc_id long, text string")
    found = {r.doc_id: r.n_hit for r in decontaminate(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()}
    assert found == {1: 14, 2: 0}


def test_bit_maps_never_part_similar_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 4000).astype(np.uint64)
    sets = []
    for size in (1, 2, 60, 64, 65, 700, 1500):
        for start in rng.integers(0, 2000, 6):
            base = pool[start : start + size]
            sets += [np.unique(np.where(rng.random(size) < share, rng.choice(pool, size), base)) for share in (0, 0.04, 0.1)]
    sizes = np.array([len(s) for s in sets])
    maps = parity_maps(np.concatenate(sets), np.append(0, np.cumsum(sizes))).to_pylist()
    for percent in (60, 80, 100):
        groups = possible_groups(sizes, maps, percent)
        for a, b in itertools.combinations(range(len(sets)), 2):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                assert groups[a] == groups[b]
    others = [np.sort(rng.choice(pool, size, replace=False)) for size in rng.integers(300, 450, 40)]
    sizes = np.array([len(s) for s in others])
    maps = parity_maps(np.concatenate(others), np.append(0, np.cumsum(sizes))).to_pylist()
    assert len(np.unique(possible_groups(sizes, maps, 80))) == 40


def test_prefilter_keeps_every_row_with_a_partner(spark):
    rows = spark.range(20_000).selectExpr("id", "IF(id % 7 = 0, NULL, id) AS node", "'a' AS map", "id AS bit")
    values = spark.range(0, 20_000, 3).unionByName(spark.createDataFrame([(None,), (3,)], "id long"))
    kept = {r.node for r in likely_among(rows, "node", values).collect()}
    wanted = {i for i in range(0, 20_000, 3) if i % 7}
    assert wanted <= kept and len(kept) < len(wanted) + 100
    assert likely_among(rows, "node", values.where("id < 0")).isEmpty()
