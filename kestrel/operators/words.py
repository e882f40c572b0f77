"""Word statistics and a two-class naive Bayes model over documents.

Documents become ``(doc, term, n)`` rows: tokenising and counting run per document,
and term statistics are grouped aggregates that combine map-side, so very common terms
cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import tokens


def term_counts(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, term, n)``: occurrences of each token in each document."""
    return (
        docs.select(doc, F.explode(tokens(F.col(text))).alias("term"))
        .groupBy(doc, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary(counts: DataFrame, doc: str = "doc_id") -> DataFrame:
    """``(term, n_docs, n_occurrences)`` over all documents."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_occurrences"))


def term_vectors(counts: DataFrame, vocab: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Bag-of-words ``n`` and set-of-words ``present`` for vocabulary terms only."""
    return counts.join(vocab.select("term").distinct(), "term", "left_semi").select(
        doc, "term", "n", F.lit(1).alias("present")
    )


def naive_bayes_fit(train_terms: DataFrame, train_docs: DataFrame, vocab: DataFrame, doc: str = "doc_id",
                    label: str = "label") -> DataFrame:
    """Two-class model with set-of-words counts: per vocabulary term
    ``logp_c = ln((docs of class c containing it + 1) / (2 + class-c distinct-term total))``
    and the unsmoothed prior P(class 1). Returns ``(term, logp0, logp1, prior)``."""
    labelled = train_terms.select(doc, "term").distinct().join(train_docs.select(doc, label), doc)
    in_vocab = labelled.join(vocab.select("term").distinct(), "term", "left_semi")
    per_term = in_vocab.groupBy("term").agg(
        F.count_if(F.col(label) == 0).alias("c0"), F.count_if(F.col(label) == 1).alias("c1")
    )
    totals = in_vocab.agg(F.count_if(F.col(label) == 0).alias("t0"), F.count_if(F.col(label) == 1).alias("t1")).first()
    prior_row = train_docs.agg(F.avg(F.col(label).cast("double")).alias("p")).first()
    t0, t1 = float(totals["t0"] or 0), float(totals["t1"] or 0)
    prior = float(prior_row["p"]) if prior_row["p"] is not None else None
    full = vocab.select("term").distinct().join(per_term, "term", "left")
    return full.select(
        "term",
        F.log((F.coalesce("c0", F.lit(0)) + 1) / F.lit(2.0 + t0)).alias("logp0"),
        F.log((F.coalesce("c1", F.lit(0)) + 1) / F.lit(2.0 + t1)).alias("logp1"),
        F.lit(prior).cast("double").alias("prior"),
    )


def _safe_log(p: float | None) -> float:
    import math

    if p is None:
        return float("nan")
    return math.log(p) if p > 0 else float("-inf")


def naive_bayes_predict(test_terms: DataFrame, test_docs: DataFrame, model: DataFrame, doc: str = "doc_id",
                        label: str = "label") -> DataFrame:
    """Scores ``s0, s1`` (prior plus term log-probabilities of each document's distinct
    vocabulary terms) and the prediction (1 only if s1 > s0). Documents without terms
    keep the prior scores."""
    prior = model.select("prior").first()
    p = prior["prior"] if prior else None
    lp1, lp0 = _safe_log(p), _safe_log(None if p is None else 1 - p)
    distinct_terms = test_terms.select(doc, "term").distinct()
    scored = distinct_terms.join(model.select("term", "logp0", "logp1"), "term").groupBy(doc).agg(
        F.sum("logp0").alias("_t0"), F.sum("logp1").alias("_t1")
    )
    out = test_docs.select(doc, label).join(scored, doc, "left").select(
        doc, label,
        (F.coalesce("_t0", F.lit(0.0)) + F.lit(lp0)).alias("s0"),
        (F.coalesce("_t1", F.lit(0.0)) + F.lit(lp1)).alias("s1"),
    )
    return out.withColumn("predicted", F.when(F.col("s1") > F.col("s0"), F.lit(1)).otherwise(F.lit(0)))
