import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import words as Wd
from kestrel.plans import documents as Dc
from tests.oracle import assert_matches

CASES = [
    (Dc.tokenize_vocabulary, Dc.TOKENIZE_VOCABULARY_SQL),
    (Dc.term_vectors, Dc.TERM_VECTORS_SQL),
    (Dc.naive_bayes_fit, Dc.NAIVE_BAYES_FIT_SQL),
    (Dc.naive_bayes_predict, Dc.NAIVE_BAYES_PREDICT_SQL),
    (Dc.spam_filter, Dc.SPAM_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_word_model_against_counts(spark):
    # notes made up for the test; the expected scores are counted here, each word once a note
    notes = [
        (1, "parcel arrived early thanks", 0), (2, "refund the broken kettle now", 1),
        (3, "kettle works thanks again", 0), (4, "broken lid broken handle", 1), (5, "early refund", 0),
    ]
    docs = spark.createDataFrame(notes, "doc_id long, text string, label int")
    counts = (docs.select("doc_id", F.explode(F.split("text", " ")).alias("term"))
              .groupBy("doc_id", "term").count().withColumnRenamed("count", "n"))
    model = {r.term: r for r in Wd.naive_bayes_fit(counts, docs, counts.select("term").distinct()).collect()}
    tokens = {c: [w for _, text, label in notes if label == c for w in set(text.split())] for c in (0, 1)}
    assert set(model) == set(tokens[0]) | set(tokens[1])
    for term, row in model.items():
        assert math.isclose(row.prior, 2 / 5)
        assert math.isclose(row.logp0, math.log((1 + tokens[0].count(term)) / (2 + len(tokens[0]))))
        assert math.isclose(row.logp1, math.log((1 + tokens[1].count(term)) / (2 + len(tokens[1]))))
