"""Vectorised word hashing for Arrow batches of texts.

Texts of a batch are laid end to end as UTF-8 and hashed block by block with
numpy, so the work per word is a handful of array operations instead of a
Python loop, and memory stays at a few megabytes whatever a text's length.
A word's hash depends on its bytes alone: equal words hash alike in every
task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Words are runs of anything but space and the control characters from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Words are runs of digits, letters and non-ASCII characters.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them may be used alone."""
    h = h ^ (h >> np.uint64(30))
    h = h * _MIX_A
    h = h ^ (h >> np.uint64(27))
    h = h * _MIX_B
    return h ^ (h >> np.uint64(31))


# Multipliers of the words of a shingle, by position: unrelated odd numbers, so that no exchange of words cancels out.
_PLACES = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown to the longest block seen."""

    up = np.zeros(0, dtype=np.uint64)
    down = np.zeros(0, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up, cls.down


def _block_words(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word in a block that cuts no word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def text_words(texts: Sequence[str | None], separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of all texts, and where each text's words begin.

    Returns ``(hashes, bounds)``: text i has ``hashes[bounds[i]:bounds[i + 1]]``.
    A null text has no words.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    data = LOWER[np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)]
    all_starts, all_hashes, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + BLOCK, len(data))
        while hi < len(data):  # move the cut back to a separator, or on if a word fills the block
            cut = np.flatnonzero(separators[data[lo:hi]])
            if len(cut):
                hi = lo + int(cut[-1]) + 1
                break
            hi = min(hi + BLOCK, len(data))
        starts, hashes = _block_words(data[lo:hi], separators)
        all_starts.append(starts + lo)
        all_hashes.append(hashes)
        lo = hi
    if not all_starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(encoded) + 1, dtype=np.int64)
    return np.concatenate(all_hashes), np.searchsorted(np.concatenate(all_starts), begins)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive words; the whole sequence as one shingle when it is shorter."""
    k = min(k, len(words))
    if k == 0:
        return words
    n = len(words) - k + 1
    out = np.full(n, np.uint64(k), dtype=np.uint64)
    for j in range(k):
        out += words[j : j + n] * _PLACES[j]
    return mix(out)


def in_slices(texts: Sequence[str | None], size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``size`` characters each (one text at least)."""
    lo, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield lo, i + 1
            lo, held = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts)


def text_slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[list[str | None]]:
    """An Arrow column's texts in consecutive lists of about ``size`` bytes each (one text at least).

    Only one list at a time is held as Python strings, however large the batch.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    for lo, hi in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(lo, hi - lo).to_pylist()
