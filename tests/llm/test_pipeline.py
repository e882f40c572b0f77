import random

import pytest

import corpus_pipeline as P
from tests.llm.conftest import WORDS


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: prose, a near copy, junk, a repeated line, an address, and columns that stages use themselves."""
    rng = random.Random(8)
    prose = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(80)) for _ in range(12)]
    texts = [*prose, prose[0] + " end", None, "", "too short", prose[1] + "\nshared line", prose[2] + "\nshared line",
             "shared line", prose[3] + "\nshared line", "write to someone@example.org " + " ".join(reversed(prose[4].split()))]
    rows = [(i, t, "en", "s", len(t or ""), 0.5, True, i, "mine") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality double, kept boolean, n_dropped int, found string"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", P.STAGES[:-1])
def test_stages_keep_columns_and_stand_empty_tables(spark, docs, data_dir, name, stage):
    before = {r.doc_id: r for r in docs.collect()}
    after = stage(spark, docs, data_dir)
    assert after.columns == docs.columns and [f.dataType for f in after.schema] == [f.dataType for f in docs.schema]
    for r in after.collect():
        old = before[r.doc_id]
        assert (r.lang, r.source, r.quality, r.kept, r.n_dropped, r.found) == (old.lang, old.source, 0.5, True, old.n_dropped, "mine")
        assert r.text == old.text or r.n_chars == len(r.text)
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_what_each_stage_does(spark, docs, data_dir):
    texts = {r.doc_id: r.text for r in docs.collect()}
    good = {r.doc_id for r in P.keep_good_documents(spark, docs, data_dir).collect()}
    assert good == {i for i, t in texts.items() if len((t or "").split()) >= 50}
    lines = {r.doc_id: r.text for r in P.drop_repeated_lines(spark, docs, data_dir).collect()}
    assert lines == {i: t and t.replace("\nshared line", "") for i, t in texts.items() if t != "shared line"}
    masked = {r.doc_id: r.text for r in P.mask_identifiers(spark, docs, data_dir).collect()}
    assert masked == {i: t and t.replace("someone@example.org", "<email>") for i, t in texts.items()}


def test_whole_pipeline(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pieces = P.run(spark, data_dir).collect()
    # junk goes; of the copies of documents 0 to 3, the first stay
    assert {r.doc_id for r in pieces} == {*range(12), 20}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048


def test_text_is_put_together_once(spark, docs, data_dir):
    plan = P.drop_repeated_lines(spark, docs, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(text") <= 8
