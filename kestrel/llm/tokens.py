"""Token ids of whole texts, with the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from kestrel.llm.words import text_chunks

# Both the byte-level and the word-end vocabularies split a text before white space that follows another
# character, and between an ASCII letter and a sign, before they merge anything. What lies between such places
# can be encoded alone. Apostrophes can belong to the letters after them, and angle brackets and bars to
# special tokens, so they aren't among the signs.
_BLANK, _LETTER, _SIGN = (np.isin(np.arange(256), list(chars)) for chars in (
    b" \n", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!\"#$%&()*+,-./:;=?@[]^{}~"))
# Texts with other white space are encoded whole. Its UTF-8 forms begin with one of these bytes.
_OTHER_SPACE = re.compile("[^\\S \n]|᠎")
_SUSPECT = np.isin(np.arange(256), [*range(9), *range(11, 32), 0xC2, 0xE1, 0xE2, 0xE3])
_KEPT = 1_000_000


def part_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the parts of the texts ``data[bounds[i]:bounds[i + 1]]`` begin, in order."""
    blank, letter, sign = _BLANK[data], _LETTER[data], _SIGN[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (blank[1:] & ~blank[:-1]) | (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
    suspect = np.flatnonzero(_SUSPECT[data])
    for i in np.unique(np.searchsorted(bounds, suspect, side="right") - 1):
        if _OTHER_SPACE.search(data[bounds[i] : bounds[i + 1]].tobytes().decode()):
            starts[bounds[i] : bounds[i + 1]] = False
    starts[bounds[:-1]] = True
    starts[-1] = False
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts part by part and remembers the parts: natural text repeats most of them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def _ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, how many each part has)``. A special token keeps parts apart in one long text, which the
        library encodes faster than many short ones."""
        mark = next(iter(self._tokenizer.get_added_tokens_decoder().items()), None)
        if mark is None or any(mark[1].content in p for p in parts):
            coded = [c.ids for c in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64)
        runs = [mark[1].content.join([*parts[i : i + 5000], ""]) for i in range(0, len(parts), 5000)]
        ids = np.concatenate([np.array(self._tokenizer.encode_batch_fast([r], add_special_tokens=False)[0].ids, np.uint32) for r in runs])
        marks = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]], np.diff(marks, prepend=-1) - 1

    def _learn(self, parts: list[str]) -> None:
        ids, sizes = self._ids_of(parts)
        used, known = self._ends[-1], len(self._ends) - 1
        if used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(ids)), np.uint32)])
        self._ids[used : used + len(ids)] = ids
        self._known.update(zip(parts, range(known, known + len(parts))))
        self._ends = np.concatenate([self._ends, used + np.cumsum(sizes)])

    def encode(self, data: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, where each text's begin and the last's end)`` for UTF-8 texts; the ids are those that the
        library gives for the whole text, then ``end``."""
        if len(self._known) > _KEPT:
            self._known, self._ends = {}, self._ends[:1]
        starts = part_starts(data, bounds)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        parts = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if new := [p for p in distinct if p not in self._known]:
            self._learn(new)
        place = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        size = self._ends[place + 1] - self._ends[place]
        stop = np.cumsum(size)
        text_ends = np.append(0, stop)[np.searchsorted(starts, bounds)]
        gathered = self._ids[np.repeat(self._ends[place] - (stop - size), size) + np.arange(stop[-1] if len(stop) else 0)]
        return np.insert(gathered, text_ends[1:], end), text_ends + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker and vocabulary file."""
    return Encoder(path)


def encode_column(column: pa.Array, path: str, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, bounds)`` for runs of rows: the ids of text ``i`` of a run are ``ids[bounds[i]:bounds[i + 1]]``.
    Null texts count as empty."""
    for row, data, bounds in text_chunks(column):
        yield row, *encoder(path).encode(data, bounds, end)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
