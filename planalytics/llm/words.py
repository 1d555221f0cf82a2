"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of digits, letters a-z and non-ASCII characters, after
lower-casing A-Z. Words are compared by 64-bit hashes of their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
#: Byte map: A-Z to a-z, digits, a-z and bytes of non-ASCII characters kept, the rest to a space.
LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else SPACE
    for b in range(256)
)
#: Bytes scanned at a time; bounds the temporary arrays.
SCAN_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """Words of a column of texts, in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    prefixes: dict[int, np.ndarray]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_STEP)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    steps = [np.full(n, x & (2**64 - 1), np.uint64) for x in (_BASE, inverse)]
    for x in steps:
        x[0] = 1
    return tuple(np.multiply.accumulate(x) for x in steps)


def binary_parts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return b"", np.zeros(len(texts) + 1, np.int64)
    return bytes(memoryview(data)[int(offsets[0]) : int(offsets[-1])]), offsets - offsets[0]


def scan(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of ``texts``, and its first k bytes for each k of ``prefixes``."""
    raw, offsets = binary_parts(texts)
    raw = raw.translate(LETTERS)
    starts, hashes, heads = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], {k: [np.zeros(0, np.uint64)] for k in prefixes}
    at = 0
    while at < len(raw):
        end = len(raw) if at + SCAN_BYTES >= len(raw) else raw.find(b" ", at + SCAN_BYTES)
        end = len(raw) if end < 0 else end
        part = np.frombuffer(raw, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = part != SPACE
        edge = np.zeros(len(part) + 1, bool)  # where a text begins, the word before it ends
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at] = True
        begin = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        stop = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        if len(begin):
            power, inverse = _powers(1 << max(20, len(part).bit_length()))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=total[1:])
            back = inverse[begin]
            hashes.append(mix((total[stop] - total[begin]) * back))
            for k in prefixes:
                heads[k].append(mix((total[np.minimum(begin + k, stop)] - total[begin]) * back))
            starts.append(begin + at)
        at = end
    where = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(where, offsets), {k: np.concatenate(v) for k, v in heads.items()})


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text of fewer words, but not none, has one run of all its words.
    """
    first, last = words.first[:-1], words.first[1:]
    counts = np.where(last > first, np.maximum(last - first - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) + np.repeat(first - begins[:-1], counts)
    end = np.repeat(last, counts)
    found = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        found += np.where(at + k < end, padded[at + k] * np.uint64(pow(_STEP, k, 1 << 64) | 1), np.uint64(0))
    return mix(found), begins


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each part hold about ``most_bytes`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
