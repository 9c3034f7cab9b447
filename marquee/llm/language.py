"""Language identification with averaged, hashed subword embeddings.

Every run of three and of four bytes of a text is hashed to a row of an
embedding table; the average of the rows goes through a linear softmax.  Both
are trained by stochastic gradient descent.  Probabilities are calibrated with
a temperature on documents kept out of training, which also give the score
below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.textmodels import labelled_sample, padded_bytes, small_runs

BITS = 16
WIDTHS = (3, 4)
UNKNOWN = "und"

# A-Z to a-z; all other ASCII characters but letters count as a blank.
FOLD = np.full(256, 32, np.uint32)
FOLD[0] = 0
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per hashed subword, its embedding times the softmax weights
    bias: np.ndarray
    temperature: float
    reject_below: float


def _subwords(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that start at each byte; the texts' padding
    ends the last ones."""
    folded = FOLD[data]
    code = folded.copy()
    for i in range(1, width):
        code[:-i] = (code[:-i] << np.uint32(8)) | folded[i:]
    return (code * np.uint32(2654435761) + np.uint32(width * 40503)) >> np.uint32(32 - BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_language_model(
    texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 6, rate: float = 0.5, rejected: float = 0.001
) -> LanguageModel:
    """Fit the model; one text in eight only calibrates it.

    ``rejected`` is the share of correctly labelled calibration texts that may
    fall below the rejection score.  Without texts, the model knows no language.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 1), np.float32), np.zeros(1, np.float32), 1.0, 1.0)
    rng = np.random.default_rng(5)
    table = rng.normal(0, 0.1, (1 << BITS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    bags = []
    for text in texts:
        data, _, ends = padded_bytes(pa.array([text]), max(WIDTHS) - 1)
        found, counts = np.unique(
            np.concatenate([_subwords(data, w)[: max(1, ends[0])] for w in WIDTHS]), return_counts=True
        )
        bags.append((found, (counts / counts.sum()).astype(np.float32)))
    labels = np.array([names.index(x) for x in languages])
    order = rng.permutation(len(bags))
    calibrate, train = order[: len(bags) // 8], order[len(bags) // 8 :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            rows, share = bags[i]
            hidden = share @ table[rows]
            error = _softmax(hidden @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # Averages make single rows learn slowly: each moves by its share of
            # the text relative to the largest.
            table[rows] -= step * np.outer(share / share.max(), back)
    scores = table @ weights
    checks = calibrate if len(calibrate) else train
    logits = np.stack([bags[i][1] @ scores[bags[i][0]] + bias for i in checks])
    temperatures = np.geomspace(0.1, 10, 60)
    chance = [_softmax(logits / t)[np.arange(len(checks)), labels[checks]] for t in temperatures]
    best = int(np.argmin([-np.log(c + 1e-12).mean() for c in chance]))
    right = logits.argmax(axis=1) == labels[checks]
    threshold = min(0.5, float(np.quantile(chance[best][right], rejected))) if right.any() else 0.0
    return LanguageModel(names, scores, bias, float(temperatures[best]), threshold)


def fit_language_model(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` documents of each non-null ``lang``."""
    texts, languages = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    return train_language_model(texts, languages)


def score_texts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Calibrated probability of each language for each whole text."""
    data, starts, ends = padded_bytes(texts, max(WIDTHS) - 1)
    filled = np.flatnonzero(ends > starts)
    total = np.zeros((len(starts), len(model.bias)), np.float64)
    if len(filled):
        # Sums up to each text's end, and over its padding, which is dropped.
        edges = np.stack([starts[filled], ends[filled]], axis=1).ravel()
        for width in WIDTHS:
            total[filled] += np.add.reduceat(model.scores[_subwords(data, width)], edges, axis=0)[::2]
    lengths = np.maximum(ends - starts, 1)[:, None] * len(WIDTHS)
    return _softmax((total / lengths + model.bias) / model.temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of every row: struct ``doc`` of the columns ``keep``, and
    ``language``, ``score`` and ``accepted``.

    A null text and one without any letter are ``und`` with score 0 and not
    accepted, and so are all texts if the model knows no language; others get the most likely language, accepted unless its calibrated
    probability is below the model's rejection score.  Equal texts get equal
    results; no rows give no rows.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*keep).alias("doc"), F.when(letters, F.col("text")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in small_runs(batch, "text"):
                chance = score_texts(model, part.column("text"))
                known = part.column("text").is_valid().to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
                score = np.where(known, chance.max(axis=1), 0.0)
                best = np.where(known, chance.argmax(axis=1), len(names) - 1)
                columns = [part.column("doc"), names[best], score, known & (score >= model.reject_below)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "language", "score", "accepted"])

    kind = T.StructType([rows.schema["doc"]])
    return rows.mapInArrow(
        label, kind.add("language", "string").add("score", "double").add("accepted", "boolean")
    )
