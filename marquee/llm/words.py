"""Words of many texts as 64-bit codes that numpy can count and compare."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.textmodels import padded_bytes

# Arrays of several numbers for each byte are made for this many bytes at a time.
SLICE = 1 << 17

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] = LOWER[97:123]
SPACE = " \t\n\x0b\x0c\r"


def spread(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    both = np.full((2, length), [[BASE], [INVERSE]])
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1))


@dataclass(frozen=True)
class Words:
    """The words of a run of texts, in order."""

    codes: np.ndarray
    piece: np.ndarray  # rises at every mark that ends a piece, and from text to text
    bounds: np.ndarray  # where the words of each text begin, and the end of all
    starts: np.ndarray  # where the bytes of each text begin; each ends with a line feed
    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    letters: np.ndarray  # the byte that stands for each byte

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at these positions as text."""
        length = self.last[at] - self.first[at]
        ends = np.cumsum(length)
        index = np.arange(ends[-1] if len(at) else 0) + np.repeat(self.first[at] - ends + length, length)
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int64))
        return pa.LargeStringArray.from_buffers(len(at), offsets, pa.py_buffer(self.letters[self.data[index]]))


def read_words(texts: pa.Array, marks: str = "", fold: bool = True) -> Words:
    """Words between ASCII white space and ``marks``, which end pieces as well.

    A-Z count as a-z if ``fold`` is set.  Null texts are empty.  A word's code is a hash of its bytes: a difference of
    running sums, shifted back to the word's start.
    """
    data, starts, _ = padded_bytes(texts, 1, "\n")
    letters = LOWER if fold else np.arange(256, dtype=np.uint8)
    mark = np.isin(np.arange(256), [ord(c) for c in marks])
    blank = mark | np.isin(np.arange(256), [ord(c) for c in SPACE])
    edges = np.flatnonzero(np.diff(~blank[data], prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    codes = np.empty(len(first), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, len(data), SLICE)), len(first)))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        low, length = first[i], last[j - 1] - first[i]
        powers, inverse = _powers(max(2 * SLICE, 1 << int(length).bit_length()))
        values = letters[data[low : low + length]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:length])])
        codes[i:j] = spread((sums[last[i:j] - low] - sums[first[i:j] - low]) * inverse[first[i:j] - low])
    ends = np.union1d(np.flatnonzero(mark[data]), starts)
    piece, bounds = np.searchsorted(ends, first, "right"), np.append(np.searchsorted(first, starts), len(first))
    return Words(codes, piece, bounds, starts, data, first, last, letters)


def sequence_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` consecutive words."""
    total = codes[: max(len(codes) - size + 1, 0)].copy()
    for i in range(1, size):
        total = spread(total * BASE + codes[i : len(codes) - size + 1 + i])
    return total


def text_runs(batches: Iterator[pa.RecordBatch], by: str, most_bytes: int) -> Iterator[tuple[object, pa.Array]]:
    """The column ``text`` of the batches in runs of one value of ``by`` and about
    ``most_bytes`` each (more only where a single text is longer)."""
    for batch in batches:
        groups = batch.column(by).dictionary_encode()
        of = groups.indices.to_numpy(zero_copy_only=False)
        for group, value in enumerate(groups.dictionary.to_pylist()):
            texts = batch.column("text").take(pa.array(np.flatnonzero(of == group)))
            sizes = np.array(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
            run = (np.cumsum(sizes) - sizes) // most_bytes
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
                yield value, texts.slice(start, end - start)
