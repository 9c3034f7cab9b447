"""The filter audit against filters applied one after another.  All texts are
made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from marquee.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, source string, part string"


def plain(docs, labels):
    """Apply every order to the rows of each part, one filter after another."""
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails, parts = [], {}
    for n, (i, text, lang, *_) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        fails.append({k for k, v in rules.items() if v})
        parts.setdefault(lang or "", []).append(n)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    rows = {}
    for part, members in parts.items():
        total = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {n for n in left if name in fails[n]}
                left -= gone
                total[name] += len(gone)
                ids = [docs[n][0] for n in gone]
                failing = [n for n in members if name in fails[n]]
                rows[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[n] == {name} for n in failing),
                    sum(i in good for i in ids), sum(i in toxic for i in ids),
                ]
        for key, row in rows.items():
            if key[0] == part:
                row.append(total[key[1][key[2] - 1]])
    return rows


def test_audit_equals_applying_each_order(spark):
    draw = random.Random(3)
    docs = [(1, None, None, "s", "x"), (2, "", "en", "s", "x"), (None, "", "en", "s", "x"), (3, "Ä € 世界", "en", "s", "x")]
    for i in range(4, 90):
        words = [draw.choice(["alpha", "Beta", "beta", "GAMMA", "été", f"w{draw.randrange(900)}"]) for _ in range(draw.choice([5, 150, 230, 260]))]
        text = draw.choice([" ", "\t ", "\r\n"]).join(words) + draw.choice(["", "", " $5", " a|b"])
        docs.append((i, text, draw.choice(["en", "fr", None]), "s", "x"))
    docs += [(i + 100, text, lang, s, p) for i, text, lang, s, p in docs[4:30]] + docs[6:9] + [(6, "other", "en", "s", "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in [None, *range(1, 150), 7, 8]]
    rows = spark.createDataFrame(docs, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(rows, marks)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    listed = {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found.collect()}
    expected = plain(docs, labels)
    assert len(expected) == 3 * 120 * 5 and listed == expected
    assert audit_filters(rows.limit(0), marks).count() == 0
