"""Phrase mining against a plain count.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from marquee.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, score string"


def plain(docs, most_words, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    rows = set()
    for lang, of in counts.items():
        frequent = [p for p, a in of.items() if len(p) > 1 and a >= least]
        found = []
        for p in frequent:
            inside = any(
                len(q) > len(p) and 100 * of[q] >= 80 * of[p] and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q in frequent
            )
            if not inside:
                cuts = [(2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(5)
    words = ["the", "The", "cat", "sat", "été", "on", "a", "mat", "New", "York", "city", "hall", "x\x85y"]
    docs = [(1, None, "en", ""), (2, "", None, ""), (3, " \t.;\r\n", "fr", ""), (4, "one", "en", "")]
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", " New York city "]) for _ in range(40))
        docs.append((i // 2, text, draw.choice(["en", "en", "fr", None, "und"]), ""))
    docs += docs[-3:] + [(None, "very long " * 30_000, "de", "")]
    rows = spark.createDataFrame(docs, SCHEMA).repartition(3)
    for most_words, least, top in ((4, 5, 2000), (3, 2, 40), (2, 12, 5)):
        found = collocations(rows, most_words, least, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        listed = [tuple(r) for r in found.collect()]
        assert len(listed) == len(set(listed)) and set(listed) == plain(docs, most_words, least, top)
    assert collocations(rows.limit(0)).count() == 0
