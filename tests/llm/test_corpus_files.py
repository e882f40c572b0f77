import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import neighbours, packing, pieces, shards, token_files
from kestrel.llm.storage import new_path
from kestrel.llm.tokens import encode_column, vocabulary
from tests.llm.conftest import WORDS

BLANKS = ["a  b \n c\td\n\nx y'll  <|endoftext|> z\xa0 q  ", "  lead", "\x1c a\x85 b 　c é f ́g", "", " \n", "a\r\nb c", "x 1 234 5,6. B.c ."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_encode_like_whole_texts(name, odd_docs):
    path = vocabulary(name)
    whole = Tokenizer.from_file(path)
    texts = BLANKS + [r.text or "" for r in odd_docs.collect()]
    texts += ["a. b, c.d e.", "1. x", "don't. stop,\n\n ok", "x.\u2003y", "a\x1cb. c", "É. é, "]
    rng = random.Random(1)
    texts += ["".join(rng.choices("ab st'.,-<|>_\n1é\u0301=\"", k=30)) for _ in range(3000)]
    for row, ids, ends in encode_column(pa.array(texts), path, 7):
        for text, own in zip(texts[row:], np.split(ids, ends[1:-1])):
            assert own.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]
    assert row + len(ends) - 1 == len(texts)


def test_token_files_round_trip(spark, odd_docs, no_docs):
    path, whole = new_path(spark, "t"), Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    token_files.write_token_files(odd_docs.repartition(5), path, vocabulary("word_bpe_49k.json"), end=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32("ids")).collect()}
    start = 0
    for r in odd_docs.orderBy("doc_id").collect():
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (rows[r.doc_id].start, rows[r.doc_id].ids) == (start, ids)
        assert rows[r.doc_id].crc == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    empty = new_path(spark, "t")
    token_files.write_token_files(no_docs, empty, vocabulary("word_bpe_49k.json"), end=2)


def test_packing(odd_docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    ids = {r.doc_id: [*Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect()}
    rows, sequences, seen = packing.pack_documents(odd_docs, path, end=1, window=256).collect(), defaultdict(list), defaultdict(int)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(own), zlib.crc32(own), len(ids[r.doc_id]))
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(no_docs, path, end=1).count() == 0


def test_plan_wastes_little():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 2049, 20000), np.minimum(2048, rng.lognormal(6, 1, 20000).astype(int) + 1), np.full(500, 700)):
        counts = np.bincount(lengths, minlength=2049)
        plan = packing.Plan(counts)
        ranks = np.concatenate([np.arange(c) for c in counts])
        filled = np.bincount(plan.find(np.repeat(np.arange(2049), counts), ranks), np.repeat(np.arange(2049), counts))
        assert filled.max() <= 2048 and len(filled) == plan.sequences and filled.min() > 0
        if len(set(lengths)) > 1:
            assert filled.mean() > 0.98 * 2048


def test_least_squares_has_no_better_neighbour():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.random((8, 15)), rng.random(8) * 5
        x = packing.fit_counts(a, b)
        slope = a.T @ (a @ x - b)
        assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope @ x) < 1e-6


def test_pieces_match_the_library(spark, odd_docs, no_docs):
    path, rng = vocabulary("piece_bpe_32k.model"), random.Random(5)
    library, machine = sentencepiece.SentencePieceProcessor(model_file=path), pieces.transducer(path)
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    for text in BLANKS + ["日本語 🎉🎉 ok", "a" * 50, "=--=   --"] + ["".join(rng.choices(known, k=8)) for _ in range(300)]:
        assert machine.encode(text).tolist() == library.encode(text)
        assert machine.decode(machine.encode(text)) == text
    for r in pieces.encode_pieces(odd_docs, path).collect():
        assert r.ids == library.encode(r.text or "") and r.decoded == (r.text or "").replace("▁", " ")
    assert pieces.encode_pieces(no_docs, path).count() == 0


def test_shards(spark, odd_docs, no_docs):
    docs = odd_docs.union(odd_docs).withColumn("slot", F.lit("mine"))
    first, again = (shards.shuffle_into_shards(docs.repartition(n), new_path(spark, "s"), shards=4, bucket_bytes=50_000).collect() for n in (1, 7))
    assert {(r.doc_id, r.shard, r.slot) for r in first} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert sorted(r.doc_id for r in first) == sorted(r.doc_id for r in docs.collect())
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 4
    assert shards.shuffle_into_shards(no_docs, new_path(spark, "s")).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 16)) * rng.random((900, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), len(WORDS)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] * 16, 1), (904, [float("nan")] * 16, 1), (905, [1.0], 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = defaultdict(list)
    for r in neighbours.nearest(table.union(table.limit(400)), F.col("vec_id") % 20 == 0, k=10, shard_rows=40, block_rows=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id]) and np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id], rtol=1e-12)
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, got in found.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -score.round(12))) if i != q][:10]
        hits += len(set(best) & {i for i, _ in got})
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and len(got) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6
