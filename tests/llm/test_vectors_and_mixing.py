import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import mixing, vector_codes, whitening


def test_eigenvectors_of_awkward_spectra():
    rng = np.random.default_rng(1)
    for spectrum in (np.linspace(1, 2, 60), np.repeat([5.0, 4, 1], 20), np.r_[np.full(50, 3.0), np.ones(10)], np.r_[7.0, np.zeros(59)], np.geomspace(1, 1e-9, 60)):
        turn = np.linalg.qr(rng.normal(size=(60, 60)))[0]
        matrix = turn * spectrum @ turn.T
        values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 60, 10)
        assert np.allclose(values, np.sort(spectrum)[::-1][:10], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11


@pytest.mark.parametrize("whole", [True, False])
def test_whitening_gives_the_identity(spark, whole):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 50 + 10_000
    x[:, 5] = x[:, 4]  # one direction without variance
    x = np.floor(x) if whole else x
    kind = "long" if whole else "double"
    rows = spark.createDataFrame([(i, (v.astype(int) if whole else v).tolist()) for i, v in enumerate(x)], f"id long, v array<{kind}>").repartition(5).cache()
    fit = whitening.fit_whitening(rows, "v", 12, components=12)
    assert (fit.n, len(fit.values)) == (700, 11) and fit.identity_error < 1e-10
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fit.values, values[:11], rtol=1e-9) and np.isclose(fit.trace, values.sum())
    y = np.array([r.y for r in rows.select(fit.column("v").alias("y")).collect()])
    assert np.allclose(y.T @ y / 700, np.eye(11), atol=1e-9) and np.allclose(y.mean(0), 0, atol=1e-9)
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    assert len(whitening.fit_whitening(same, "v", 2).values) == 0
    assert whitening.fit_whitening(same.limit(0), "v", 2) is None


def _plain_codes(rows, parts, size, rounds):
    """Lloyd's rounds with every distance computed."""
    rows = sorted(rows)
    x = np.array([v for _, v in rows])
    cut = np.array_split(np.arange(x.shape[1]), parts)
    books = [x[:size, c].copy() for c in cut]
    for turn in range(rounds + 1):
        away = [((x[:, None, c] - b) ** 2).sum(2) for c, b in zip(cut, books)]
        label = [a.argmin(1) for a in away]
        if turn < rounds:
            books = [np.array([x[y == j][:, c].sum(0) // (y == j).sum() if (y == j).any() else b[j] for j in range(len(b))]) for c, b, y in zip(cut, books, label)]
    codes = ["".join(f"{y[i]:02x}" for y in label) for i in range(len(x))]
    text = ",".join(str(v) for b in books for v in b.ravel().tolist())
    return sorted(zip([k for k, _ in rows], codes, sum(a.min(1) for a in away).tolist())), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("kind", ["spread", "clustered", "coarse", "few", "equal"])
def test_codes_match_plain_rounds(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(3)
    x = {
        "spread": rng.normal(size=(1000, 17)) * 900, "clustered": rng.normal(size=(9, 17))[rng.integers(0, 9, 1000)] * 5000 + rng.normal(size=(1000, 17)),
        "coarse": rng.integers(-2, 3, (1000, 17)), "few": rng.normal(size=(5, 17)) * 90, "equal": np.full((400, 17), 7),
    }[kind].astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, v array<long>").repartition(3)
    coded, books = vector_codes.compress(table, "v", 17, "id", parts=4, size=16, rounds=4)
    expected, digest = _plain_codes(rows, 4, 16, 4)
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == expected and books.digest == digest


def test_codes_of_nothing(spark):
    table = spark.createDataFrame([(1, [1 << 40])], "id long, v array<long>")
    coded, books = vector_codes.compress(table, "v", 1, "id", parts=1)
    assert coded.columns == ["id", "code", "error"] and not coded.collect() and books.entries == []


@pytest.mark.parametrize("name", ["whitened_embeddings", "embedding_codes"])
def test_embedding_queries_skip_unusable_vectors(spark, scratch, name):
    rng = np.random.default_rng(4)
    good = [(i, i % 3 or None, rng.normal(size=16).tolist()) for i in range(40)]
    bad = [(90, 1, None), (91, 1, []), (92, 1, [None] * 16), (93, 1, [float("nan")] * 16), (94, 1, [float("inf")] * 16)]
    schema = "vec_id long, label int, embedding array<double>"
    run = getattr(whitening if name == "whitened_embeddings" else vector_codes, name)
    spark.createDataFrame(good + bad + good[:1], schema).write.parquet(f"{scratch}/embeddings.parquet")
    rows = run(spark, scratch).collect()
    assert {r.vec_id for r in rows} == set(range(40))
    if name == "embedding_codes":
        totals = defaultdict(int)
        for r in rows:
            totals[r.vec_id % 3] += r.error
        assert len(rows) == 41 and all(r.label_error == totals[r.vec_id % 3] for r in rows)
    else:
        x = np.floor(64 * np.array([v for *_, v in good + good[:1]])).astype(int) + 1_000_000
        apart = 41 * x - x.sum(0)
        assert {(r.vec_id, r.deviation) for r in rows} == {(i % 40, int(d)) for i, d in enumerate((apart**2).sum(1))}
        assert len(rows) == 41 * 16 and rows[0].identity_error < 1e-4
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert run(spark, f"{scratch}/none").count() == 0


def _plain_targets(sizes, weights, epochs):
    total, full = sum(sizes.values()), set()
    while True:
        free = sum(weights[s] for s in sizes if s not in full)
        level = (total - sum(epochs * sizes[s] for s in full)) / free if free else 0
        over = {s for s in sizes if s not in full and weights[s] * level > epochs * sizes[s]}
        if not over:
            return {s: epochs * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(5)
    shares = {"a": 0.02, "b": 0.6, None: 0.1, "d": 0.05, "e": 0.03, "f": 0.2}
    names = list(shares)
    of = [names[i] for i in rng.choice(6, 6000, p=list(shares.values()))]
    rows = [(i, s, int(n), "mine") for i, (s, n) in enumerate(zip(of, rng.lognormal(3, 1, 6000)))] + [(6000, "empty", 0, "x"), (6001, "a", None, "x")]
    weights = {"a": 50, "b": 1, None: 5, "d": 2, "e": 40, "f": 0, "empty": 9}
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(7)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix_sources(docs, table).collect()
    sizes = defaultdict(int)
    for _, s, n, _ in rows:
        sizes[s] += n or 0
    targets, taken = _plain_targets(sizes, weights, 3), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and np.isclose(r.target, targets[r.source]) and 0 <= r.repeats <= 3
        taken[r.source] += r.repeats * (r["size"] or 0)
    assert len(found) == len(rows) and np.isclose(sum(targets.values()), sum(sizes.values()))
    largest = max(n or 0 for _, _, n, _ in rows)
    assert all(abs(taken[s] - targets[s]) <= largest / 2 for s in sizes)
    again = mixing.mix_sources(docs.repartition(2), table).collect()
    assert sorted((r.doc_id, r.repeats) for r in again) == sorted((r.doc_id, r.repeats) for r in found)
    other = mixing.mix_sources(docs, table, seed=1).collect()
    assert sorted((r.doc_id, r.repeats) for r in other) != sorted((r.doc_id, r.repeats) for r in found)


def test_mix_of_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("size", F.lit(2))
    weights = docs.select("source", F.lit(1).alias("weight")).distinct()
    assert mixing.mix_sources(docs, weights).count() == docs.count()
    assert not mixing.mix_sources(no_docs.withColumn("size", F.lit(2)), weights).collect()
    assert {r.repeats for r in mixing.mix_sources(docs.withColumn("size", F.lit(0)), weights).collect()} == {0}
    alone = mixing.mix_sources(docs.limit(1), weights.limit(0)).collect()
    assert [r.repeats for r in alone] == [0]
