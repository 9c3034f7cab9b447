"""The n-gram model against the textbook formulas.  All texts are made up for
the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.kneser_ney import score_texts, train_ngram_model

SCHEMA = "doc_id long, text string, score double"


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class Plain:
    """Interpolated modified Kneser-Ney with counts in dictionaries."""

    def __init__(self, texts, order):
        self.order, self.single = order, Counter(t for text in texts for t in tokens(text))
        raw = Counter()
        for text in texts:
            padded = ["<s>"] * (order - 1) + tokens(text)
            raw.update(tuple(padded[i - order + 1 : i + 1]) for i in range(order - 1, len(padded)))
        self.counts = {order: raw}
        for n in range(order - 1, 0, -1):
            raw_shorter, shorter = Counter(), Counter()
            for gram, c in raw.items():
                raw_shorter[gram[1:]] += c
            for gram in self.counts[n + 1]:
                shorter[gram[1:]] += 1
            self.counts[n] = Counter({g: raw_shorter[g] if g[0] == "<s>" else c for g, c in shorter.items()})
            raw = raw_shorter
        self.off = {n: self.discounts(c) for n, c in self.counts.items()}

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        usual = [0, 0.5, 1, 1.5]
        if not all(n[k] for k in (1, 2, 3, 4)):
            return usual
        y = n[1] / (n[1] + 2 * n[2])
        found = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
        return [f if 0 < f <= k else u for k, (f, u) in enumerate(zip(found, usual, strict=True))]

    def chance(self, gram):
        n = len(gram)
        if not n:
            return 1 / (len(self.single) + 1)
        after = [c for g, c in self.counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return self.chance(gram[1:])
        off, c = self.off[n], self.counts[n][gram]
        rest = sum(off[min(c, 3)] for c in after)
        return (c - off[min(c, 3)] + rest * self.chance(gram[1:])) / sum(after)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_the_formulas(spark, order):
    draw = random.Random(order)
    words = [f"w{i}" for i in range(12)] + ["The", "the", "été"]
    texts = [" ".join(draw.choices(words, weights=range(15, 0, -1), k=draw.randrange(1, 30))) for _ in range(40)]
    learned = [None, "", " \t", texts[0], *texts]
    model = train_ngram_model(spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(learned)], SCHEMA).repartition(3), order)
    plain = Plain(learned, order)
    assert (model.words, model.different) == (sum(plain.single.values()), len(plain.single))
    seen = ["w1 w2", "unknown w1 the", None, "", "THE\r\nw3 w3 nothing known here", texts[3], texts[3]]
    scores = score_texts(spark.createDataFrame([(i // 2, t, 0.0) for i, t in enumerate(seen)], SCHEMA).coalesce(1), model).collect()
    assert len(scores) == len(seen)
    for text, row in zip(seen, scores, strict=True):
        of = tokens(text)
        padded = ["<s>"] * (order - 1) + of
        expected = sum(math.log10(plain.chance(tuple(padded[i : i + order]))) for i in range(len(of)))
        base = sum(math.log10((plain.single[t] + 1) / (model.words + model.different + 1)) for t in of)
        assert (row.n_tokens, row.n_known) == (len(of), sum(t in plain.single for t in of))
        assert row.score == pytest.approx(expected) and row.base_score == pytest.approx(base)
        assert row.perplexity == pytest.approx(10 ** (-expected / len(of)))
    total = sum(plain.chance(("w1", w)) for w in [*plain.single, "unknown"])
    assert total == pytest.approx(1)


def test_without_texts_no_word_is_known(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_ngram_model(none)
    assert score_texts(none, model).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", 0.0)], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0.0, 0.0)


def test_parts_don_t_change_scores(spark, monkeypatch):
    texts = [(i, f"a b{i % 7} c{i % 5} d the a", 0.0) for i in range(60)]
    rows = spark.createDataFrame(texts, SCHEMA)
    whole = train_ngram_model(rows)
    monkeypatch.setattr("marquee.llm.kneser_ney.PART_BYTES", 100)
    parts = train_ngram_model(rows)
    assert whole.bits == 0 and parts.bits > 3
    one, two = ({r.doc_id: r.score for r in score_texts(rows, m).collect()} for m in (whole, parts))
    assert one == pytest.approx(two)
