"""Words and shingles of whole Arrow text columns as 64-bit hashes, without a loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lowered unless asked otherwise. All of these are single bytes in UTF-8, so word
borders are found on the raw bytes of the column. A word's hash is a polynomial over its
bytes modulo 2**64 (random code per byte value), read off running sums, then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SPACES)] = False
_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED_CODES = _CODES[_LOWER]
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """The words of consecutive texts: text i holds words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        inverse = pow(_BASE, -1, 2**64)
        _POWERS[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)], dtype=np.uint64)
            for b in (_BASE, inverse)
        ]
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts of about ``size`` bytes: (rows, bytes, offsets from 0)."""
    raw, bounds = text_bytes(texts)
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield slice(at, to), raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def words(raw: np.ndarray, bounds: np.ndarray, lower: bool = True, breaks: np.ndarray | None = None) -> Words:
    """The hashed words of the texts that ``bounds`` cuts from ``raw``.

    ``breaks`` marks bytes before which a word ends even without white space.
    """
    codes = _LOWERED_CODES if lower else _CODES
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = _IN_WORD[raw]
    edge = inside[1:] != inside[:-1]
    begins, ends = np.zeros(len(raw) + 1, dtype=bool), np.zeros(len(raw) + 1, dtype=bool)
    begins[1:] = edge & inside[1:]
    ends[1:] = edge & inside[:-1]
    cuts = np.zeros(len(raw) + 1, dtype=bool)
    cuts[bounds] = True
    if breaks is not None:
        cuts[:-1] |= breaks
    begins |= inside & cuts
    ends[1:] |= inside[:-1] & cuts[1:]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * power[: len(raw)], out=total[1:])
    hashes = scramble((total[end] - total[begin]) * inverse[begin])
    return Words(hashes, np.searchsorted(begin, bounds), begin, end)


def runs(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, and the text's offsets in them.

    A text of fewer words gives its whole sequence as one run; one without words gives none.
    """
    count = np.diff(w.first)
    full = np.maximum(count - length + 1, 0)
    mixed = np.zeros(max(len(w.hashes) - length + 1, 0), dtype=np.uint64)
    for k in range(length):
        mixed += w.hashes[k : k + len(mixed)] * np.uint64(pow(_BASE, k + 1, 2**64))
    short = np.flatnonzero((count > 0) & (count < length))
    sizes = full.copy()
    sizes[short] = 1
    first = np.r_[0, np.cumsum(sizes)]
    out = np.empty(first[-1], dtype=np.uint64)
    starts = np.repeat(w.first[:-1] - np.r_[0, np.cumsum(full)[:-1]], full) + np.arange(full.sum())
    whole = np.repeat(full > 0, sizes)
    out[whole] = mixed[starts]
    for i in short:
        own = w.hashes[w.first[i] : w.first[i + 1]]
        factors = np.array([pow(_BASE, k + 1, 2**64) for k in range(len(own))], dtype=np.uint64)
        out[first[i]] = (own * factors).sum(dtype=np.uint64) + np.uint64(len(own))
    return scramble(out), first
