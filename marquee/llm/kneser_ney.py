"""Scores of texts under an n-gram model with interpolated modified Kneser-Ney
smoothing.

Tasks count the n-grams of their texts and send them on in packed, sorted runs,
dealt by the words that begin them.  The tasks that merge these write sorted
arrays of hashes with the counts, and pass on what the next shorter n-grams need
to know: how many different words precede them.  The arrays lie in the folder
that the cluster shares.  Workers map them into memory and look up the n-grams
of many texts at once, in the order of the arrays.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.textmodels import small_runs
from marquee.llm.words import BASE, read_words, spread
from marquee.session import fresh_path

RUN_BYTES = 1 << 23
PART_BYTES = 1 << 24
MOST_PART_BITS = 16

BEGIN, END = np.uint64(1), np.uint64(2)
FOLLOWED = ("total", "once", "twice", "more")

# N-grams on their way to a part, or figures of a level.
PACKED_DDL = "part int, grams binary, counts binary, level int, stats array<long>"
PACKED = pa.schema(
    {"part": pa.int32(), "grams": pa.binary(), "counts": pa.binary(), "level": pa.int32(), "stats": pa.list_(pa.int64())}
)
SCORES = {
    "n_tokens": T.LongType,
    "n_known": T.LongType,
    "base_score": T.DoubleType,
    "score": T.DoubleType,
    "perplexity": T.DoubleType,
}


def sentence_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with the ``order - 1`` words before each, one row
    for each word and one for the end of each text; and how many rows each has."""
    words = read_words(texts)
    length = np.diff(words.bounds) + 1
    ends = np.cumsum(length + order - 1)
    tokens = np.full(ends[-1] if len(ends) else 0, BEGIN)
    at = np.arange(length.sum()) + np.repeat(ends - np.cumsum(length), length)
    last = np.cumsum(length) - 1
    tokens[at[last]] = END
    tokens[np.delete(at, last)] = words.codes
    return np.stack([tokens[at - i] for i in range(order - 1, -1, -1)], axis=1), length


def gram_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words before the last one, and of all.  Both begin with the
    same bits, so an n-gram lies in the same part as its beginning.  Single words
    are their own key."""
    if grams.shape[1] == 1:
        return np.zeros(len(grams), np.uint64), grams[:, 0]
    before = grams[:, 0]
    for column in grams.T[1:-1]:
        before = spread(before * BASE + column)
    before = spread(before ^ BASE)
    low = np.uint64((1 << (64 - MOST_PART_BITS)) - 1)
    return before, (before & ~low) | (spread(before * BASE + grams[:, -1]) & low)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, a position of each, and its sums of ``values``."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return keys[order][starts], order[starts], *[np.add.reduceat(v[order], starts) if len(starts) else v for v in values]


def _parts(keys: np.ndarray, bits: int) -> np.ndarray:
    """The part of each key: its first ``bits`` bits."""
    return (keys >> np.uint64(64 - MOST_PART_BITS)).astype(np.int64) >> (MOST_PART_BITS - bits)


def _packed(grams: np.ndarray, counts: np.ndarray, bits: int) -> list[dict]:
    """N-grams with their counts (one row of ``counts`` for each kind), by part."""
    keys = gram_keys(grams)[1]
    order = np.argsort(keys)
    part = _parts(keys[order], bits)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    runs = [order[start:end] for start, end in zip(starts, [*starts[1:], len(order)], strict=True)]
    # Columns of equal words, and of small numbers, compress well.
    return [
        {"part": int(part[start]), "grams": grams[of].T.tobytes(), "counts": counts[:, of].tobytes()}
        for start, of in zip(starts, runs, strict=True)
    ]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array in one step, so that a repeated task leaves a whole file."""
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, values)
    os.replace(draft, f"{folder}/{name}.npy")


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def _write_level(folder: str, part: int, grams: np.ndarray, n: np.ndarray, occurrences: np.ndarray) -> None:
    """Write sorted n-grams and, in order of their own, the words before their
    last one: how often these are followed at all, and by how many different words
    once, twice and more often."""
    level = grams.shape[1]
    before, keys = gram_keys(grams)
    _save(folder, f"{level}-{part}-keys", keys)
    _save(folder, f"{level}-{part}-n", _smallest(n))
    if level == 1:
        _save(folder, f"{level}-{part}-occurrences", _smallest(occurrences))
        return
    before, _, *totals = _sums(before, n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64))
    _save(folder, f"{level}-{part}-before", before)
    for name, values in zip(FOLLOWED, totals, strict=True):
        _save(folder, f"{level}-{part}-{name}", _smallest(values))


def _merge(folder: str, level: int, bits: int):
    """Merge one part of the n-grams of ``level`` words, write it, and pass on the
    shorter ones: without the first word, which counts how many different ones
    there are.  Figures of the level pass through to the end."""

    def merge(rows: pa.Table) -> pa.Table:
        found = rows.to_pylist()
        passed = [r for r in found if r["stats"] is not None]
        runs = [r for r in found if r["stats"] is None]
        if runs:
            os.makedirs(folder, exist_ok=True)
            grams = np.concatenate([np.frombuffer(r["grams"], np.uint64).reshape(level, -1).T for r in runs])
            counts = np.concatenate([np.frombuffer(r["counts"], np.int64).reshape(2, -1) for r in runs], axis=1)
            _, at, n, occurrences = _sums(gram_keys(grams)[1], *counts)
            grams = grams[at]
            _write_level(folder, runs[0]["part"], grams, n, occurrences)
            stats = [*(int((n == k).sum()) for k in (1, 2, 3, 4)), len(n), int(n.sum()), int(occurrences.sum())]
            passed.append({"part": runs[0]["part"], "level": level, "stats": stats})
            if level > 1:
                shorter = grams[:, 1:]
                # Before the beginning of a text stands nothing else.
                different = np.where(shorter[:, 0] == BEGIN, occurrences, 1)
                _, at, *counts = _sums(gram_keys(shorter)[1], different, occurrences)
                passed += _packed(shorter[at], np.stack(counts), bits)
        return pa.Table.from_pylist(passed, schema=PACKED)

    return merge


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of n-grams
    with counts 1 to 4; usual values where there are too few of these."""
    usual = np.array([0.0, 0.5, 1.0, 1.5])
    if not (n1 and n2 and n3 and n4):
        return usual
    share = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
    return np.where((found > 0) & (found <= np.arange(4)), found, usual)


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays of a model lie, and the figures of its levels."""

    folder: str
    order: int
    bits: int
    discounts: list[np.ndarray]  # by level, from single words on
    words: int  # words and ends of texts learned from
    different: int  # different ones of these
    single: np.ndarray  # single words by count (once, twice, more), and the sum of counts
    _open: dict = field(default_factory=dict, compare=False)

    def _array(self, name: str) -> np.ndarray:
        if name not in self._open:
            path = f"{self.folder}/{name}.npy"
            self._open[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self._open[name]

    def look_up(self, level: int, keys: np.ndarray, index: str, names: tuple[str, ...]) -> list[np.ndarray]:
        """Numbers stored for ``keys``, or 0.  They are searched for in the order
        of the arrays, so each page of these is read once."""
        order = np.argsort(keys)
        keys = keys[order]
        parts = _parts(keys, self.bits)
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        found = [np.zeros(len(keys), np.int64) for _ in names]
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            stored = self._array(f"{level}-{parts[start]}-{index}")
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[start:end]), len(stored) - 1)
                same = stored[at] == keys[start:end]
                for values, name in zip(found, names, strict=True):
                    values[order[start:end]] = np.where(same, self._array(f"{level}-{parts[start]}-{name}")[at], 0)
        return found

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the last word of each row after the others, and how often
        the word occurs in the training texts."""
        n, occurrences = self.look_up(1, grams[:, -1], "keys", ("n", "occurrences"))
        off, total = self.discounts[0], max(self.single[3], 1)
        # Even an unknown word has a share of what is taken off.
        rest = off[1:] @ self.single[:3] / total if self.single[3] else 1.0
        chance = (n - off[np.minimum(n, 3)]) / total + rest / (self.different + 1)
        for level in range(2, self.order + 1):
            before, keys = gram_keys(grams[:, self.order - level :])
            (n,) = self.look_up(level, keys, "keys", ("n",))
            total, *followed = self.look_up(level, before, "before", FOLLOWED)
            off, seen = self.discounts[level - 1], np.maximum(total, 1)
            rest = np.where(total > 0, off[1:] @ np.stack(followed) / seen, 1.0)
            chance = (n - off[np.minimum(n, 3)]) / seen + rest * chance
        return chance, occurrences


def train_ngram_model(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count the n-grams of ``order`` words and less in all ``docs`` (``text``).

    Words stand between ASCII white space, with A-Z as a-z, and each text has an
    end, which counts as a word.  Null texts are empty; no rows give a model that
    knows no word.  The folder in ``spark.checkpoint.dir`` must be one that workers
    can open as files.
    """
    if order < 2:
        raise ValueError("an n-gram model needs an order of 2 or more")
    place = urlparse(fresh_path(docs.sparkSession, "ngrams"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"arrays can't be mapped into memory from {place.scheme}: use a mounted folder")
    folder = unquote(place.path)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_PART_BITS, max(0, (size // PART_BYTES).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in small_runs(batch, "text", RUN_BYTES):
                grams = sentence_grams(run.column("text"), order)[0]
                _, at, n = _sums(gram_keys(grams)[1], np.ones(len(grams), np.int64))
                yield from pa.Table.from_pylist(_packed(grams[at], np.stack([n, n]), bits), schema=PACKED).to_batches()

    rows = docs.select("text").mapInArrow(count, PACKED_DDL)
    for level in range(order, 0, -1):
        rows = rows.groupBy("part").applyInArrow(_merge(folder, level, bits), PACKED_DDL)
    sums = rows.groupBy("level").agg(F.array(*[F.sum(F.get("stats", F.lit(i))) for i in range(7)]).alias("stats"))
    stats = {r.level: r.stats for r in sums.collect()}
    n1, n2, _, _, different, total, words = stats.get(1, [0] * 7)
    discounts = [_discounts(*stats.get(level, [0] * 4)[:4]) for level in range(1, order + 1)]
    return NgramModel(folder, order, bits, discounts, words, different, np.array([n1, n2, different - n1 - n2, total]))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """How likely every whole text is: ``doc_id, n_tokens, n_known, base_score,
    score, perplexity``.

    ``n_tokens`` counts the words and the end, ``n_known`` those that the training
    texts hold.  ``score`` is the log10 probability of the text, and
    ``base_score`` that by the frequency of single words alone, with one added to
    each count.  A null text is empty, repeated rows are scored one by one, other
    columns are ignored, and no rows give no rows.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in small_runs(batch, "text", RUN_BYTES >> 1):
                grams, length = sentence_grams(run.column("text"), model.order)
                starts = np.cumsum(length) - length
                chance, occurrences = model.score(grams)
                base = (occurrences + 1) / (model.words + model.different + 1)
                known, base, total = (
                    np.add.reduceat(v, starts) for v in ((occurrences > 0).astype(np.int64), np.log10(base), np.log10(chance))
                )
                columns = [length, known, base, total, 10 ** (-total / length)]
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), *map(pa.array, columns)], ["doc_id", *SCORES])

    return rows.mapInArrow(score, T.StructType([T.StructField("doc_id", kind), *[T.StructField(n, t()) for n, t in SCORES.items()]]))
