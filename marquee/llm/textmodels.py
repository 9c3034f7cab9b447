"""What the text models share: labelled samples, and texts as arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_SAMPLE = 100_000


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list[str], list]:
    """Texts and labels to train on: about ``per_label`` documents of each label
    (all, if fewer), chosen by a hash of their ids, so runs agree.

    ``labels`` has ``doc_id, label``; null labels, null texts and, for training
    only, texts of more than ``LONGEST_SAMPLE`` characters are left out.  The
    sample is bounded by ``per_label`` times the number of labels.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = {r.label: r.n for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1_000_003)) / 1_000_003.0
    wanted = F.lit(False)
    for label, n in sorted(counts.items()):
        wanted = wanted | ((F.col("label") == label) & (draw < per_label / n))
    of = {r.doc_id: r.label for r in labels.where(wanted).collect()}
    if not of:
        return [], []
    rows = docs.where(F.col("doc_id").isin(list(of)) & (F.length("text") <= LONGEST_SAMPLE)).select("doc_id", "text")
    texts = sorted((r.doc_id, r.text) for r in rows.collect())
    return [text for _, text in texts], [of[doc_id] for doc_id, _ in texts]


def padded_bytes(texts: pa.Array, padding: int, fill: str = "\0") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by ``padding`` times ``fill``
    (an ASCII character), and where each text starts and ends.  Null texts are
    empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    padded = pc.binary_join_element_wise(texts, pa.scalar(fill * padding, pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = padded.buffers()
    edges = np.frombuffer(offsets, np.int64)[padded.offset : padded.offset + len(padded) + 1]
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    return data, edges[:-1], edges[1:] - padding


def small_runs(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most_bytes`` of text each (more only
    where a single text is longer), so that arrays made per byte stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // most_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(start, end - start)


def spans(starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each span into pieces of ``length`` (the last one shorter): the
    pieces' starts, and the index of the first piece of each span.  Empty spans
    must be left out."""
    pieces = -(-(ends - starts) // length)
    first = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    return np.repeat(starts, pieces) + within * length, first
