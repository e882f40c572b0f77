"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a longest run of characters other than space and tab to carriage return. All work is
on whole arrays, so a text costs a few passes over its bytes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


@dataclass
class Words:
    """Words of a run of texts. ``text``: index of each word's text; ``start``, ``end``: its bytes
    in ``data``; ``hash``: a 64-bit value equal for equal words; ``first``: index of each text's
    first word, with the number of words at the end."""

    data: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte range ``data[start:end]``, equal for equal bytes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``; ``lower`` folds A-Z to a-z."""
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, text, start, end, run_hashes(data, start, end), first)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``size`` words, in order; a text with fewer words gives its
    whole sequence as one, a text without words none."""
    h, counts = words.hash, np.diff(words.first)
    n = max(0, len(h) - size + 1)
    value = np.full(n, size, np.uint64)
    for i in range(size):
        value = mix(value + h[i : i + n] * np.uint64(2 * i + 3))
    whole = words.text[:n] == words.text[size - 1 :][:n]
    text, value = words.text[:n][whole], value[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.empty(len(short), np.uint64)
        for j, i in enumerate(short):
            x = np.full(1, counts[i], np.uint64)
            for k in range(counts[i]):
                x = mix(x + h[words.first[i] + k :][:1] * np.uint64(2 * k + 3))
            own[j] = x[0]
        text, value = np.concatenate([text, short]), np.concatenate([value, own])
        order = np.argsort(text, kind="stable")
        text, value = text[order], value[order]
    return text, value


def text_chunks(column: pa.Array, most_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` of runs of rows with about ``most_bytes`` of text each (a longer
    text is a run of its own). Null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1)
        yield row, every[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop
