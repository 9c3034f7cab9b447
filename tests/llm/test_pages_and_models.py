"""Jobs on web pages and vectors, and the trained text models.

All pages, texts and vectors are made up for the tests, damaged archives too."""

from __future__ import annotations

import gzip
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from marquee.llm import extraction, jobs, language, nearest, quality, training_pages, warc
from marquee.llm.html_tree import Tree
from marquee.llm.url_reputation import judge_urls


def _pages(spark):
    rows = [(1, "http://a.org/x y", "<p>same"), (2, None, "<p>same"), (3, "http://b.org", None), (4, "u", ""), (5, "v", "é" * 90_000)]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")


def test_archives_round_trip(spark, scratch_dir):
    warc.write_archives(_pages(spark), f"{scratch_dir}/archives")
    records = warc.read_archives(spark, f"{scratch_dir}/archives")
    rows = {r.page_id: r for r in warc.archived_pages(records).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("response", None, 7), 2: ("revisit", 1, 7), 3: ("response", None, 0), 4: ("revisit", 3, 0), 5: ("response", None, 180_000)
    }
    assert rows[1].payload_digest == rows[2].payload_digest == warc.payload_digest(b"<p>same")
    assert records.where("record_id = '<urn:page:5>'").first().payload.decode() == "é" * 90_000


def test_pages_with_long_urls_are_read_back(spark, scratch_dir):
    url = "data:text/html," + "x" * 200_000
    warc.write_archives(spark.createDataFrame([(1, url, "<p>a")], "page_id long, url string, html string"), f"{scratch_dir}/long")
    assert [r.url for r in warc.archived_pages(warc.read_archives(spark, f"{scratch_dir}/long")).collect()] == [url]


def _archive(n: int) -> list[bytes]:
    rng = random.Random(2)
    return [warc.format_record(i, f"http://x/{i}", rng.randbytes(300), None, "2020-01-01T00:00:00Z") for i in range(n)]


def test_urls_cannot_write_header_fields(spark, scratch_dir):
    # Made-up URLs that hold line separators and fields of their own.
    urls = {i: f"http://a.org/{mark}WARC-Record-ID:<urn:page:99>" for i, mark in enumerate("\u2028\u2029\x85\n\r")}
    pages = spark.createDataFrame([(i, u, f"text {i}") for i, u in urls.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    found = {r.page_id: r.url for r in warc.archived_pages(warc.read_archives(spark, f"{scratch_dir}/archives")).collect()}
    assert set(found) == set(urls) and all(found[i] == urls[i] for i in (0, 1, 2))


def test_damage_is_a_gap_and_later_records_are_read():
    for pack in (bytes, gzip.compress):
        parts = [pack(r) for r in _archive(9)]
        starts = np.cumsum([0, *map(len, parts)])
        damaged = bytearray(b"".join(parts))
        damaged[starts[3] + len(parts[3]) // 2] ^= 255
        rows = list(warc.salvage(bytes(damaged)))
        gaps = [r for r in rows if "record_id" not in r]
        assert [r["record_id"] for r in rows if "record_id" in r] == [f"<urn:page:{i}>" for i in range(9) if i != 3]
        assert [(g["offset"], g["length"]) for g in gaps] == [(starts[3], len(parts[3]))]
        cut = list(warc.salvage(b"".join(parts)[:-50]))
        assert len(cut) == 9 and cut[-1]["problem"]
    assert list(warc.salvage(b"")) == []


def test_records_before_damage_in_their_member_are_read():
    whole = gzip.compress(b"".join(_archive(40)))
    for at, least in ((len(whole) - 6, 40), (len(whole) * 3 // 4, 28)):
        damaged = bytearray(whole)
        damaged[at] ^= 255
        rows = list(warc.salvage(bytes(damaged)))
        read = [r["record_id"] for r in rows if "record_id" in r]
        assert len(read) >= least and read[:least] == [f"<urn:page:{i}>" for i in range(least)]
        assert any(r.get("problem") for r in rows)


def test_rules_and_reputation(spark):
    rows = [(i, f"http://www.bad.com/de/{i}") for i in range(40)] + [(100, "http://www.bad.com/en/1")]
    rows += [(200 + i, f"https://good{i}.com/fr/") for i in range(40)] + [(300, "https://good1.com/en?q"), (301, None), (302, "no url")]
    rows += [(303, "HTTP://WWW.New.net#x"), (304, "http://notexample.org/es/"), (305, "http://sub.example.org/es/1?x")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(pages, ["org/", "com/fr/"], ["com/de/", "example.org/es/"]).collect()}
    assert len(found) == len(rows)
    assert [found[i].verdict for i in (0, 100, 200, 300, 303, 304, 305)] == ["block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (found[301].host, found[302].path, found[303].host, found[305].rule) == ("", "", "www.new.net", "example.org/es/")
    assert judge_urls(pages.limit(0), ["org/"], []).count() == 0


def test_extraction_of_unseen_layouts(spark):
    model, rng = extraction.train_extractor(400), random.Random(77)
    right = 0
    for _ in range(150):
        page = training_pages.training_page(rng)
        wanted = "\n".join(t for t in Tree(page).texts if t and training_pages.MAIN in t)
        right += extraction.extract_pages([page], model) == [wanted]
    assert right >= 140
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two, three.<p>Four, five six.</article><script>'</p>'</script>"
    assert extraction.extract_pages([page, ""], model) == ["A & B\nOne two, three.\nFour, five six.", ""]
    assert extraction.extract_main_text(_pages(spark), model).count() == 5


def test_unclosed_elements_hide_no_text_after_the_next_block():
    def texts(page):
        return [t for t in Tree(page).texts if t]

    for name in ("button", "svg", "object", "canvas", "select"):
        for rest in ("", f"<{name}>no</{name}>"):
            page = f"<article><p>One</p><{name}>no<p>Two</p><p>Three {rest}more</p></article><p>Four"
            assert texts(page) == ["One", "Two", "Three more", "Four"]
        assert texts(f"<div><p>One <{name}>no</p>Two</div><{name}>no</{name}>Three") == ["One", "Two", "Three"]
    assert texts("<p>One <button><div>no</div><p>no</button>two <a>three</a><p>Four") == ["One two three", "Four"]
    drawing = "<svg><g><text>no</text></g><foreignObject><div>no</div></foreignObject><text>no</text></svg>"
    assert texts(f"<p>One {drawing}two") == ["One two"]
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math>"
    assert texts(f"<p>If {formula}, stop.<math><mi>y</mi><p>Next") == ["If x=2, stop.y", "Next"]


def _texts(rng: random.Random, syllables: str, n: int) -> list[str]:
    word = lambda: "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(5, 200))) for _ in range(n)]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ('<p class="lead"">one</p><p>two</p><p class="end">three</p>', ["one", "two", "three"]),
        ("<p title=it's>one</p><p>two</p><p title='x>y'>three", ["one", "two", "three"]),
        ("<p>one</p><!--><p>two</p><!-- no --><p>three", ["one", "two", "three"]),
        ("<p>one</p><noscript><p>two</p><p>three", ["one", "two", "three"]),
        ("<p>one</p><noscript>no</noscript><p>two</p><!-- no <b>no", ["one", "two"]),
    ],
)
def test_faulty_markup_hides_no_text(page, texts):
    assert [t for t in Tree(page).texts if t] == texts


def test_pages_of_unclosed_tags_are_read_in_one_pass():
    started = time.process_time()
    for part in ("<a", "<a ", "<a ='", "<noscript>"):
        Tree(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_models_without_labels(spark):
    model = language.train_language_model([], [])
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    found = language.identify_languages(docs, model).collect()
    assert [(r.language, r.score, r.accepted) for r in found] == [("und", 0.0, False)] * 2
    for labels, score in (([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)):
        model = quality.train_quality_model(["a"] * len(labels), labels)
        assert [r.score for r in quality.classify_quality(docs, model).collect()] == pytest.approx([score] * 2)


def test_jobs_on_empty_tables(spark, scratch_dir):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.identify_document_languages, jobs.score_document_quality, jobs.score_document_likelihood, corpus_pipeline.run):
        assert job(spark, scratch_dir).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    one, two = _texts(rng, "ka ri to mu se", 80), _texts(rng, "sch ein ßer ung", 80)
    model = language.train_language_model(one[:60] + two[:60], ["x"] * 60 + ["y"] * 60)
    assert (language.score_texts(model, pa.array(one[60:] + two[60:])).argmax(axis=1) == [0] * 20 + [1] * 20).all()
    docs = spark.createDataFrame([(1, one[70]), (2, None), (3, "12 !?"), (4, ""), (5, two[70] * 500)], "doc_id long, text string")
    found = {r.doc.doc_id: (r.language, r.accepted) for r in language.identify_languages(docs, model).collect()}
    assert found == {1: ("x", True), 2: ("und", False), 3: ("und", False), 4: ("und", False), 5: ("y", True)}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    good = _texts(rng, "ka ri to mu se na", 120)
    poor = [" ".join(w + "!!" for w in t.upper().split()) for t in _texts(rng, "ka ri to mu se na", 120)]
    model = quality.train_quality_model(good[:90] + poor[:90], [1] * 90 + [0] * 90)
    scores = quality.score_quality(model, pa.array(good[90:] + poor[90:]))
    assert (scores[:30] > 0.5).mean() > 0.9 and (scores[30:] < 0.5).mean() > 0.9
    # A text scores the same alone and among others.
    assert np.allclose(quality.score_quality(model, pa.array([poor[95]])), scores[35], atol=1e-5)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, good[0] * 900)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality.classify_quality(docs, model).collect()}
    assert found[1] == found[2] and all(0 <= s <= 1 for s in found.values())


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 16)) * rng.uniform(0.5, 2, (6000, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(7001, None), (7002, [0.0] * 16), (7003, [float("nan")] * 16), (7004, [None] * 16), (7020, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, got in found.groupby("query_id"):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(6000), -score))[:20]
        hits += len({*best} & {*got.vec_id})
        assert sorted(got["rank"]) == list(range(1, 21)) and query not in set(got.vec_id)
        assert np.allclose(got.score, score[got.vec_id])
    assert found.query_id.nunique() == 120 and hits >= 0.9 * 120 * 20
    # A large group of copies gives one pivot.
    copies = table.where("vec_id < 3000").union(spark.range(10_000, 13_000).crossJoin(table.where("vec_id = 50").select("embedding")))
    pivots = nearest._pivots(copies, 128)
    assert pivots.shape == (128, 16) and len(np.unique(pivots, axis=0)) == 128
    few = nearest.nearest(table.where("vec_id < 5"), table.where("vec_id = 0"))
    assert few.count() == 4 and nearest.nearest(table.limit(0), table).count() == 0
