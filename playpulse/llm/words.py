"""Word positions and hashes of whole Arrow text columns, computed with array arithmetic.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes of one byte
class, and never spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # texts are taken in chunks of about this size, so temporary arrays stay small

_SPACE = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[_SPACE] = False
#: ASCII letters and digits, and every byte of a character beyond ASCII.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CASELESS_VALUE = _BYTE_VALUE.copy()
_CASELESS_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = [int(x) for x in _random.integers(1, 2**63, 64, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


_powers: dict[str, np.ndarray] = {}


def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        _powers["up"] = _power_table(_BASE, max(size, 2 * CHUNK_BYTES))
        _powers["down"] = _power_table(_INVERSE, max(size, 2 * CHUNK_BYTES))
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: word i spans bytes starts[i]:ends[i]; text d has words bounds[d]:bounds[d+1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, cased: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; A-Z count as a-z unless `cased`."""
        values = _BYTE_VALUE if cased else _CASELESS_VALUE
        up, down = _powers_of(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def word_hash(word: str) -> np.uint64:
    """The hash `Words.hashes` gives this word."""
    return find_words(*text_bytes(pa.array([word])), NOT_SPACE).hashes()[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of runs of whole texts of about CHUNK_BYTES; a longer text comes alone."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and the bounds of each text's runs.

    A text with fewer words (but at least one) has its whole word sequence as its only run.
    """
    counts = np.diff(bounds)
    windows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_bounds = np.concatenate([[0], np.cumsum(windows)])
    total = max(0, len(hashes) - size + 1)
    sums = np.zeros(total, dtype=np.uint64)
    for j in range(size):
        sums += hashes[j: j + total] * np.uint64(_PLACE[j] | 1)
    long = counts >= size
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], windows) + np.arange(out_bounds[-1])
    out = np.zeros(out_bounds[-1], dtype=np.uint64)
    from_long = np.repeat(long, windows)
    out[from_long] = mix(sums[starts[from_long]])
    for d in np.flatnonzero(~long & (counts > 0)):
        own = hashes[bounds[d]: bounds[d + 1]]
        places = np.array(_PLACE[: len(own)], dtype=np.uint64) | np.uint64(1)
        out[out_bounds[d]] = mix(np.sum(own * places, keepdims=True, dtype=np.uint64) + np.uint64(len(own)))[0]
    return out, out_bounds


def distinct_runs(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their bounds."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
