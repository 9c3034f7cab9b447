"""Bit maps of sets that show which sets cannot be similar.

Each value of a set flips one bit of its map.  Values that two sets share flip the
same bits in both maps, so the maps differ in at most as many bits as the sets do
in values.  Sets whose maps differ in more bits than similar sets may in values are
ruled out for certain, and a map takes about one bit for each value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = 64


def parity_maps(codes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bit map of each set, of evenly spread 64-bit ``codes``.  Its length is
    the power of two, 64 at least, that has a bit for every value."""
    sizes = np.diff(bounds)
    width = WORD << np.ceil(np.log2(np.maximum(sizes, WORD) / WORD)).astype(np.int64)
    ends = np.append(0, np.cumsum(width))
    at = (codes & np.repeat(width - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(ends[:-1], sizes)
    flips = np.bincount(at, minlength=ends[-1]) & 1
    data = np.packbits(flips.astype(np.uint8), bitorder="little")
    buffers = [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _folded(maps: list[bytes]) -> np.ndarray:
    """All maps at the length of the shortest, one per column.  Halves of a longer
    one are laid over each other, which keeps the parity of every bit."""
    words = min(len(m) for m in maps) // 8
    folded = np.empty((words, len(maps)), np.uint64)
    for i, bits in enumerate(maps):
        folded[:, i] = np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, words), axis=0)
    return folded


def possible_groups(sizes: np.ndarray, maps: list[bytes], percent: int) -> np.ndarray:
    """For each set, the index of one set of its group.  Sets that may have a Jaccard
    similarity of ``percent`` per cent, by their sizes and maps, share a group."""
    order = np.argsort(sizes, kind="stable")
    sizes, bits = sizes[order], _folded([maps[i] for i in order])
    group = np.arange(len(sizes))
    lowest = np.searchsorted(sizes * 100, sizes * percent)
    for x, low in enumerate(lowest):
        if (group[low:x] == group[x]).all():
            continue
        differ = np.bitwise_count(bits[:, low:x] ^ bits[:, x : x + 1]).sum(axis=0, dtype=np.int64)
        near = differ * (100 + percent) <= (sizes[low:x] + sizes[x]) * (100 - percent)
        joined = np.unique(group[low:x][near])
        if len(joined):
            group[x] = joined[0]
        if len(joined) > 1:
            group[:x][np.isin(group[:x], joined[1:])] = joined[0]
    found = np.empty(len(sizes), np.int64)
    found[order] = order[group]
    return found
