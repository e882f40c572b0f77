"""Encoding and decoding with a sentencepiece vocabulary, as shortest paths.

The vocabulary is compiled into a weighted transducer. Its normaliser writes blanks as ``▁``; each
piece is an arc over its characters; a character without a piece is an arc that writes its bytes.
Composed with a text this is a graph over the text's positions, and its shortest path in the
(min, +) semiring spells the ids.

In a unigram vocabulary an arc weighs the piece's negative log-probability. In a BPE vocabulary the
weight is on the step from one piece to the next: 0 if merging the two pieces' characters gives just
these two pieces again, else infinite. A sequence of pieces is the BPE encoding of its text exactly
if that holds for all its neighbours, so the one path of finite weight is the encoding.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.tokens import vocabulary
from kestrel.llm.words import text_chunks
from kestrel.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

BLANK = "▁"
_KEPT = 1_000_000


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The numbered fields of a serialized message; of repeated fields the last."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        size = {0: 0, 1: 8, 5: 4}.get(tag & 7)
        if size == 0:
            found[tag >> 3] = number()
        else:
            size = number() if size is None else size
            found[tag >> 3], at = message[at : at + size], at + size
    return found


class PieceTransducer:
    """A compiled vocabulary file."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        spec = _fields(model.serialized_model_proto())
        trainer, normalizer = _fields(spec.get(2, b"")), _fields(spec.get(3, b""))
        if normalizer.get(2) or trainer.get(3, 1) not in (1, 2) or not normalizer.get(5, 1):
            raise ValueError("only unigram and BPE vocabularies that keep characters as they are can be compiled")
        self._merges = trainer.get(3, 1) == 2
        self._prefix, self._squeeze = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        self._unknown = model.unk_id()
        self._piece: dict[str, int] = {}
        self._bytes, self._written = {}, []
        for i in range(model.get_piece_size()):
            piece, special = model.id_to_piece(i), model.is_control(i) or model.is_unknown(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._written.append(bytes([int(piece[3:5], 16)]))
            else:
                self._written.append(b"" if special else piece.replace(BLANK, " ").encode())
                if not special:
                    self._piece[piece] = i
        self._weight = {p: -model.get_score(i) for p, i in self._piece.items()}
        self._arcs = Automaton()
        for piece in self._piece:
            self._arcs.add_word(piece, piece)
        self._arcs.make_automaton()
        self._parts = self._cuts()
        self._known: dict[str, bytes] = {}
        self._joins: dict[tuple[str, str], float] = {}

    def _cuts(self) -> re.Pattern:
        """Parts of a text that can be encoded alone, as no piece reaches across their ends.

        That holds before a run of blanks, around a line's end and after a word, wherever no piece
        has the two characters side by side.
        """
        pieces, letter = "\n\n".join(self._piece), f"[{LETTERS}]"
        if re.search(f"[^{BLANK}\n]{BLANK}", pieces) or any("\n" in p for p in self._piece):
            return re.compile("(?s).+")
        after_word = set(re.findall(rf"(?<={letter})[\W\d_]", pieces)) - {"\n"}
        ends = re.escape("".join(sorted(set(re.findall(r"[\W\d_]", pieces)) - after_word - {BLANK})))
        return re.compile(rf"{BLANK}*{letter}+(?=[{ends}{BLANK}]|\Z)|\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")

    def normalize(self, text: str) -> str:
        if self._squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (BLANK if self._prefix and text else "") + text.replace(" ", BLANK)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts = self._parts.findall(self.normalize(text))
        known = self._known
        if len(known) > _KEPT:
            known.clear()
        for part in parts:
            if part not in known:
                known[part] = array("I", self._shortest_path(part)).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids write."""
        text = b"".join(map(self._written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text

    def _shortest_path(self, part: str) -> list[int]:
        weight, merges, joins = self._weight, self._merges, self._joins
        # for each position: weight of the best path to it, start and piece of that path's last arc
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(inf, -1, "")] * len(part)
        settled = 0

        def settle(upto: int) -> None:
            """A character that no path reaches has no piece: it is an arc of its own."""
            nonlocal settled
            while settled < upto:
                settled += 1
                if best[settled][0] == inf:
                    best[settled] = (best[settled - 1][0] + (0.0 if merges else 1e6), settled - 1, "")

        for last, piece in self._arcs.iter(part):  # by their ends, so all paths to an arc's start are known
            if settled < last:
                settle(last)
            end = last + 1
            if merges and best[end][0] < inf:
                continue  # there is one path of finite weight only
            start = end - len(piece)
            before = best[start]
            step = joins.get((before[2], piece)) if merges else weight[piece]
            total = before[0] + (self._join(before[2], piece) if step is None else step)
            if total < best[end][0]:
                best[end] = (total, start, piece)
        settle(len(part))
        ids, at = [], len(part)
        while at:
            _, start, piece = best[at]
            ids.append([self._piece[piece]] if piece else self._fall_back(part[start:at]))
            at = start
        return list(chain.from_iterable(reversed(ids)))

    def _fall_back(self, character: str) -> list[int]:
        return [self._bytes[b] for b in character.encode()] if self._bytes else [self._unknown]

    def _join(self, left: str, right: str) -> float:
        """Weight of the step between two pieces of a BPE vocabulary."""
        self._joins[left, right] = 0.0 if self._merged(left + right) == [p for p in (left, right) if p] else inf
        return self._joins[left, right]

    def _merged(self, text: str) -> list[str]:
        """What merging gives for a text of two pieces at most: the best pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            cost, at = min((self._weight.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """One compiled vocabulary for each Python worker and file."""
    return PieceTransducer(path)


_CODED = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("ids_crc32", T.LongType()), T.StructField("decoded", T.StringType()),
])


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (of the whole text), ``ids_crc32`` (over 32-bit little-endian ids) and
    ``decoded``, the text written back from the ids.

    ``decoded`` equals the text unless that holds ``▁`` itself, which reads as a blank. Null and empty
    texts have no ids. Columns of these names are replaced; an empty table gives an empty result.
    """
    def code(column: pa.Array) -> pa.Array:
        machine = transducer(model)
        ids, sums, texts, ends = [np.zeros(0, np.uint32)], [], [], [0]
        for row, _, bounds in text_chunks(column):
            for value in column.slice(row, len(bounds) - 1).fill_null("").to_pylist():
                own = machine.encode(value)
                ids.append(own)
                sums.append(zlib.crc32(own))
                texts.append(machine.decode(own))
                ends.append(ends[-1] + len(own))
        flat = pa.array(np.concatenate(ids).view(np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(sums, pa.int64()), pa.array(texts, pa.string())],
            ["ids", "ids_crc32", "decoded"])

    coded = docs.withColumn("__coded", F.arrow_udf(code, _CODED)(text))
    return coded.withColumns({c: F.col(f"__coded.{c}") for c in _CODED.names}).drop("__coded")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they write its text back."""
    coded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
