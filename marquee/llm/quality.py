"""Quality classifier: a small byte-level convolutional network in numpy.

Learned filters over six bytes run over the whole document.  Their responses
are max-pooled over overlapping chunks; the mean and the maximum of the chunks'
values go through one logistic unit, which gives the document's probability.
Because a filter is a sum of one weight per byte and position, two positions at
a time are looked up in a table of byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textmodels import labelled_sample, padded_bytes, small_runs, spans

WIDTH = 6
HALF_CHUNK = 128

# ASCII characters are themselves; the bytes of all others share 32 codes.
CODES = np.arange(256, dtype=np.uint16)
CODES[128:] = CODES[128:] & 31
ALPHABET = 128


@dataclass
class QualityModel:
    pairs: np.ndarray  # (WIDTH / 2, ALPHABET ** 2, filters): responses to byte pairs
    weights: np.ndarray  # of the chunks' mean and maximum per filter
    bias: float


def _filters_of(chunks: np.ndarray, labels: np.ndarray, filters: int, epochs: int, rate: float) -> np.ndarray:
    """Train the filters on single chunks (codes, one row each) with a logistic
    unit on the max-pooled responses, by AdaGrad; gradients reach only the bytes
    under each filter's maximum."""
    rng = np.random.default_rng(7)
    kernel = rng.normal(0, 0.3, (WIDTH, ALPHABET, filters)).astype(np.float32)
    out, bias = rng.normal(0, 0.3, filters).astype(np.float32), 0.0
    seen_kernel, seen_out = np.full_like(kernel, 0.1), np.full_like(out, 0.1)
    positions = chunks.shape[1] - WIDTH + 1
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(chunks)), max(1, len(chunks) // 32)):
            codes = chunks[batch]
            response = sum(kernel[j][codes[:, j : j + positions]] for j in range(WIDTH))
            top = response.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(response, top[:, None], 1)[:, 0], 0)
            error = (1 / (1 + np.exp(-(pooled @ out + bias))) - labels[batch]) / len(batch)
            back = np.where(pooled > 0, error[:, None] * out, 0)
            step = np.zeros_like(kernel)
            for j in range(WIDTH):
                np.add.at(step[j], (np.take_along_axis(codes, top + j, 1), np.arange(filters)), back)
            slope = pooled.T @ error
            seen_kernel += step**2
            seen_out += slope**2
            kernel -= rate * step / np.sqrt(seen_kernel)
            out -= rate * slope / np.sqrt(seen_out)
            bias -= rate * error.sum()
    return kernel


def _pooled(pairs: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and maximum over the overlapping chunks of each text, per filter;
    zeros for empty texts."""
    data, starts, ends = padded_bytes(texts, WIDTH)
    filters = pairs.shape[2]
    found = np.zeros((len(starts), 2 * filters), np.float32)
    filled = np.flatnonzero(ends > starts)
    if not len(filled):
        return found
    codes = CODES[data]
    pair = codes[:-1] * np.uint16(ALPHABET) + codes[1:]
    positions = len(pair) - WIDTH + 2
    response = pairs[0][pair[:positions]]
    for j in range(1, WIDTH // 2):
        response += pairs[j][pair[2 * j : 2 * j + positions]]
    halves, first = spans(starts[filled], ends[filled], HALF_CHUNK)
    # A half's responses end with the next half or the text's padding.
    top = np.maximum(np.maximum.reduceat(response, halves, axis=0), 0)
    last = np.append(first[1:], len(halves)) - 1
    following = np.arange(len(halves)) + 1
    following[last] = last
    chunks = np.maximum(top, top[following])
    # The last half alone is no chunk of its own unless the text has only one.
    counted = np.ones(len(halves), np.float32)
    counted[last[last > first]] = 0
    sums = np.add.reduceat(chunks * counted[:, None], first, axis=0)
    found[filled, :filters] = sums / np.add.reduceat(counted, first)[:, None]
    found[filled, filters:] = np.maximum.reduceat(chunks, first, axis=0)
    return found


def train_quality_model(
    texts: list[str], labels: list[int], filters: int = 12, epochs: int = 4, rate: float = 0.1, chunks_per_text: int = 4
) -> QualityModel:
    """Fit the filters on chunks drawn from all over each text, then the
    document's logistic unit on whole texts.

    Without texts of both labels, all texts get the same score: the share of good
    ones, with one text of either label added.
    """
    if len(set(labels)) < 2:
        odds = (sum(labels) + 1) / (len(labels) - sum(labels) + 1)
        return QualityModel(np.zeros((WIDTH // 2, ALPHABET**2, 1), np.float32), np.zeros(2, np.float32), float(np.log(odds)))
    rng = np.random.default_rng(11)
    target = np.array(labels, np.float32)
    length, rows, owners = 2 * HALF_CHUNK, [], []
    for i, text in enumerate(texts):
        data, _, _ = padded_bytes(pa.array([text]), length)
        for start in rng.integers(0, max(1, len(data) - 2 * length + 1), chunks_per_text):
            rows.append(CODES[data[start : start + length]])
            owners.append(i)
    kernel = _filters_of(np.stack(rows).astype(np.int64), target[owners], filters, epochs, rate)
    pairs = np.stack(
        [(kernel[j][:, None] + kernel[j + 1][None]).reshape(ALPHABET**2, filters) for j in range(0, WIDTH, 2)]
    )
    pooled = np.concatenate([_pooled(pairs, pa.array([text])) for text in texts])
    scale = pooled.std(axis=0) + 1e-3
    weights, bias = np.zeros(pooled.shape[1]), 0.0
    seen, seen_bias = np.full(len(weights), 1e-2), 1e-2
    for _ in range(600):
        error = (1 / (1 + np.exp(-(pooled / scale @ weights + bias))) - target) / len(target)
        slope = (pooled / scale).T @ error + 1e-4 * weights
        seen += slope**2
        seen_bias += error.sum() ** 2
        weights -= 0.2 * slope / np.sqrt(seen)
        bias -= 0.2 * error.sum() / np.sqrt(seen_bias)
    return QualityModel(pairs, (weights / scale).astype(np.float32), float(bias))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> QualityModel:
    """Train on about ``per_label`` documents of either ``quality`` in ``labels``."""
    return train_quality_model(
        *labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label)
    )


def score_quality(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for each whole text."""
    return 1 / (1 + np.exp(-(_pooled(model.pairs, texts) @ model.weights + model.bias).astype(np.float64)))


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row.

    Null and empty texts get the score that the model gives to no text at all;
    equal texts get equal scores; other columns are ignored; no rows give no
    rows.
    """
    rows = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                scores = pa.array(score_quality(shared.value, part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
