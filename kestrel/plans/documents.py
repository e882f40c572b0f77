"""Word jobs over the document corpus and its quality and toxicity labels.

The labelled documents with ``doc_id mod 5 = 0`` are held out; the others train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import words as Wd
from kestrel.sources.tables import ensure_checkpoint_dir, read_table, spread


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return docs.join(labels, "doc_id")


def _held_out() -> F.Column:
    return F.col("doc_id") % 5 == 0


def tokenize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-case word tokens of all documents with document and occurrence counts."""
    counts = Wd.term_counts(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    return Wd.vocabulary(counts).select("term", "n_docs", F.col("n_occurrences").cast("long").alias("n_occurrences"))


def term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag- and set-of-words rows of labelled documents over the training vocabulary."""
    lab = _labelled(spark, data_dir)
    counts = Wd.term_counts(lab)
    vocab = counts.join(lab.where(~_held_out()).select("doc_id"), "doc_id", "left_semi").select("term")
    return Wd.term_vectors(counts, vocab).select("doc_id", "term", "n", F.col("present").cast("int").alias("present"))


def _model_inputs(spark: SparkSession, data_dir: str):
    labelled = _labelled(spark, data_dir)
    ensure_checkpoint_dir(spark)
    counts = Wd.term_counts(labelled).checkpoint()
    lab = labelled.where(F.col("toxic").isNotNull()).withColumnRenamed("toxic", "label")
    vocab = counts.select("term").distinct()
    train = lab.where(~_held_out())
    test = lab.where(_held_out())
    train_terms = counts.join(train.select("doc_id"), "doc_id", "left_semi")
    test_terms = counts.join(test.select("doc_id"), "doc_id", "left_semi")
    return train, test, train_terms, test_terms, vocab


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary term the class log-probabilities of the toxicity word model, and the prior."""
    train, _, train_terms, _, vocab = _model_inputs(spark, data_dir)
    return Wd.naive_bayes_fit(train_terms, train, vocab)


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out documents classified with the fitted word model (a tie is class 0)."""
    train, test, train_terms, test_terms, vocab = _model_inputs(spark, data_dir)
    model = Wd.naive_bayes_fit(train_terms, train, vocab).cache()
    return Wd.naive_bayes_predict(test_terms, test, model).select(
        "doc_id", F.col("label").cast("int").alias("label"), "s0", "s1", F.col("predicted").cast("int").alias("predicted")
    )


def run_spam_filter(spark: SparkSession, corpus: DataFrame, model_path: str) -> DataFrame:
    """Whole filter job over a labelled corpus ``(doc_id, text, label)``: fit on the
    training split, store the term table at ``model_path``, classify the held-out split
    and report the error."""
    lab = corpus.where(F.col("label").isNotNull())
    counts = Wd.term_counts(lab).cache()
    vocab = counts.select("term").distinct()
    train, test = lab.where(~_held_out()), lab.where(_held_out())
    model = Wd.naive_bayes_fit(counts.join(train.select("doc_id"), "doc_id", "left_semi"), train, vocab)
    model.write.mode("overwrite").parquet(model_path)
    stored = spark.read.parquet(model_path)
    pred = Wd.naive_bayes_predict(counts.join(test.select("doc_id"), "doc_id", "left_semi"), test, stored)
    res = pred.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") != F.col("label")).alias("n_errors")).first()
    n_train = train.count()
    n_test, n_err = int(res["n_test"]), int(res["n_errors"])
    return spark.createDataFrame(
        [(n_train, n_test, n_err, (n_err / n_test) if n_test else None)],
        "n_train long, n_test long, n_errors long, error_rate double",
    )


def spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity filter over the labelled documents: training and test sizes and the error rate."""
    from kestrel.sources.tables import fresh_path

    corpus = _labelled(spark, data_dir).withColumnRenamed("toxic", "label")
    return run_spam_filter(spark, corpus, fresh_path(spark, "word-model"))


_TOK = r"""tok AS (SELECT doc_id, lower(t) AS term FROM (
  SELECT doc_id, unnest(regexp_split_to_array(coalesce(text, ''), '[^\p{L}\p{N}_]+')) AS t FROM {src})
  WHERE length(lower(t)) > 2)"""
_LAB = """lab AS (SELECT d.doc_id, d.text, l.toxic FROM documents d JOIN labels l ON d.doc_id = l.doc_id)"""

TOKENIZE_VOCABULARY_SQL = f"""WITH {_TOK.replace('{src}', 'documents')},
c AS (SELECT doc_id, term, count(*) AS n FROM tok GROUP BY 1, 2)
SELECT term, count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_occurrences FROM c GROUP BY term"""

TERM_VECTORS_SQL = f"""WITH {_LAB}, {_TOK.replace('{src}', 'lab')},
c AS (SELECT doc_id, term, count(*) AS n FROM tok GROUP BY 1, 2),
v AS (SELECT DISTINCT term FROM c WHERE doc_id % 5 <> 0)
SELECT doc_id, term, n, 1 AS present FROM c WHERE term IN (SELECT term FROM v)"""

_NB = f"""{_LAB}, l2 AS (SELECT * FROM lab WHERE toxic IS NOT NULL), {_TOK.replace('{src}', 'lab')},
dt AS (SELECT DISTINCT doc_id, term FROM tok),
tr AS (SELECT * FROM l2 WHERE doc_id % 5 <> 0),
trt AS (SELECT dt.doc_id, dt.term, tr.toxic FROM dt JOIN tr ON dt.doc_id = tr.doc_id),
tot AS (SELECT count(*) FILTER (WHERE toxic = 0) AS t0, count(*) FILTER (WHERE toxic = 1) AS t1 FROM trt),
pc AS (SELECT term, count(*) FILTER (WHERE toxic = 0) AS c0, count(*) FILTER (WHERE toxic = 1) AS c1 FROM trt GROUP BY term),
voc AS (SELECT DISTINCT term FROM dt),
model AS (SELECT v.term, ln((coalesce(c0, 0) + 1) / (2.0 + t0)) AS logp0, ln((coalesce(c1, 0) + 1) / (2.0 + t1)) AS logp1,
            (SELECT avg(toxic) FROM tr) AS prior FROM voc v LEFT JOIN pc ON v.term = pc.term, tot)"""

NAIVE_BAYES_FIT_SQL = f"WITH {_NB} SELECT term, logp0, logp1, prior FROM model"

NAIVE_BAYES_PREDICT_SQL = f"""WITH {_NB},
te AS (SELECT * FROM l2 WHERE doc_id % 5 = 0),
pr AS (SELECT any_value(prior) AS p FROM model),
s AS (SELECT dt.doc_id, sum(logp0) AS t0, sum(logp1) AS t1 FROM dt JOIN model m ON dt.term = m.term
      WHERE dt.doc_id % 5 = 0 GROUP BY dt.doc_id),
r AS (SELECT te.doc_id, te.toxic AS label, coalesce(s.t0, 0) + ln(1 - p) AS s0, coalesce(s.t1, 0) + ln(p) AS s1
      FROM te LEFT JOIN s ON te.doc_id = s.doc_id, pr)
SELECT doc_id, label, s0, s1, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS predicted FROM r"""

SPAM_FILTER_SQL = f"""WITH p AS ({NAIVE_BAYES_PREDICT_SQL})
SELECT (SELECT count(*) FROM documents d JOIN labels l ON d.doc_id = l.doc_id
        WHERE l.toxic IS NOT NULL AND d.doc_id % 5 <> 0) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE predicted <> label) AS n_errors,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted <> label) / count(*) END AS error_rate
FROM p"""
