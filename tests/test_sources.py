import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources import files as Fl
from kestrel.sources import schemas, stores


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)


def test_read_delimited_keeps_text_and_nulls(spark, scratch):
    # made-up profile lines
    _write(f"{scratch}/p/a.txt", "1|24|M|technician|00501\n2||F||\n3|53|F|other|A1B2C\n")
    rows = sorted(Fl.read_delimited(spark, f"{scratch}/p", schemas.VIEWERS, sep="|").collect())
    assert rows[0].zip == "00501" and rows[1].age is None and rows[1].occupation is None and rows[2].zip == "A1B2C"


def test_read_delimited_tags_file_name(spark, scratch):
    _write(f"{scratch}/px/000089.csv", "date,open\n2024-01-02,1.5\n2024-01-03,\n")
    schema = T.StructType.fromDDL("date date, open double")
    rows = Fl.read_delimited(spark, f"{scratch}/px", schema, header=True, tag_from_file="code").collect()
    assert {r.code for r in rows} == {"000089"} and sorted(r.open is None for r in rows) == [False, True]


def test_feature_table_width(spark, scratch):
    _write(f"{scratch}/f/a.txt", "1\t2\t3\n4\t5\t6\n")
    rows = Fl.read_feature_table(spark, f"{scratch}/f", add_bias=True).orderBy("label").collect()
    assert rows[0].features == [1.0, 1.0, 2.0] and rows[0].label == 3.0
    _write(f"{scratch}/g/a.txt", "1\t2\t3\n4\t5\n")
    with pytest.raises(ValueError):
        Fl.read_feature_table(spark, f"{scratch}/g")


def test_text_corpus_and_bitmaps(spark, scratch):
    _write(f"{scratch}/c/good/1/11.txt", "héllo wörld")
    _write(f"{scratch}/c/bad/2/12.txt", "spam")
    _write(f"{scratch}/c/bad/2/12.bak", "spam")
    _write(f"{scratch}/c/good/1/a b.txt", "")
    rows = {r.name: r for r in Fl.read_text_corpus(spark, f"{scratch}/c", labels={"good": 1, "bad": 0}).collect()}
    assert set(rows) == {"11.txt", "12.txt", "a b.txt"} and rows["a b.txt"].text == "" and rows["11.txt"].text == "héllo wörld" and rows["12.txt"].label == 0
    _write(f"{scratch}/b/3_7.txt", "01\n10\n")
    bm = Fl.read_bitmaps(spark, f"{scratch}/b").first()
    assert (bm.id, bm.label, bm.pixels) == (7, 3, [0.0, 1.0, 1.0, 0.0])


def test_load_with_rejects(spark, scratch):
    _write(f"{scratch}/r/a.txt", "1\t2\t5\t100\n1\t2\t9\t100\n1\tx\t3\t100\n1\t2\t3\n" + "2\t2\t4\t7\n" * 40)
    good = Fl.load_with_rejects(spark, f"{scratch}/r", schemas.RATINGS, f"{scratch}/q", max_reject_share=0.1, checks={"rating": (1, 5)})
    assert good.count() == 41
    q = {r.reason for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert q == {"rating outside 1..5", "item_id is not an integer", "expected 4 fields"}
    with pytest.raises(ValueError):
        Fl.load_with_rejects(spark, f"{scratch}/r", schemas.RATINGS, f"{scratch}/q2", max_reject_share=0.05, checks={"rating": (1, 5)})


def test_typed_fields_keep_their_text_or_are_rejected(spark, scratch):
    schema = "day date, code string, n int, name string, share decimal(8,2)"
    good = ["2024-02-29|007| x |".replace(" x ", "1") + "a\\|b\\\\n\\nc  |1.50", "2024-01-01||-3||.5", "2024-01-01|\\\\\\||+4|\u3000|100"]
    bad = ["2024-02-30|1|1|x|1", "2024-1-1|1|1|x|1", "2024-01-01|1|99999999999|x|1", "2024-01-01|1|1|x|n/a", "2024-01-01|1|1|x|1234567.00",
           "2024-01-01|1|1|x|0.005", "2024-01-01|1|1|1", "2024-01-01|1|1|x|1|", "|1|1|x|1", "2024-01-01|1|1|a\\b|1", "", "2024-01-01|1|1|x|1\\"]
    _write(f"{scratch}/t/a.txt", "\n".join(good + bad) + "\n")
    rows = Fl.load_with_rejects(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, f"{scratch}/tq", "|", 0.9, escaped=True).collect()
    assert [(str(r.day), r.code, r.n, r.name, str(r.share)) for r in rows] == [
        ("2024-02-29", "007", 1, "a|b\\n\nc  ", "1.50"), ("2024-01-01", "", -3, "", "0.50"), ("2024-01-01", "\\|", 4, "\u3000", "100.00")]
    rejected = spark.read.parquet(f"{scratch}/tq").collect()
    assert sorted(r.line for r in rejected) == sorted(bad) and all(r.reason for r in rejected)


def test_even_files(spark, scratch):
    rows = spark.range(5000).selectExpr("if(id < 4000, 'busy', 'other') AS who", "id % 7 AS n").repartition(6, "who")
    for _ in range(2):  # a rerun replaces the files
        report = {r.file_no: r.rows for r in stores.write_even_files(rows, f"{scratch}/even", 8).collect()}
        assert set(report) == set(range(8)) and sum(report.values()) == 5000 and all(abs(n - 625) <= 22 for n in report.values())
    back = spark.read.parquet(f"{scratch}/even")
    assert back.exceptAll(rows).count() == 0 == rows.exceptAll(back).count()
    assert [r.rows for r in stores.write_even_files(rows.limit(0), f"{scratch}/even", 8).collect()] == [0] * 8


def test_copy_layout_inventory_export(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    e = spark.createDataFrame([], "k int, v string")
    out = {r.table_name: r.rows_copied for r in stores.copy_tables(spark, {"ha": a, "hb": e, "z": a}, "^h", {"ha": F.col("k") > 1}, f"{scratch}/copy").collect()}
    assert out == {"ha": 2}
    assert spark.read.parquet(f"{scratch}/copy/ha").count() == 2
    stores.write_with_layout(a, f"{scratch}/lay", ["v"], ["k"])

    def key(r):
        return tuple((x is None, x) for x in r)

    assert sorted(spark.read.parquet(f"{scratch}/lay").collect(), key=key) == sorted(a.select("v", "k").collect(), key=key)
    inv = stores.partition_inventory(spark, f"{scratch}/lay", "k").first()
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(f"{scratch}/lay") for f in fs if f.endswith(".parquet")]
    assert inv.n_partitions == 2 and inv.n_files == len(sizes) and inv.total_bytes == sum(sizes)
    res = {r.table_name: (r.status, r.rows_written) for r in stores.export_csv(spark, {"a": a, "e": e, "x": a}, ["x"], f"{scratch}/csv").collect()}
    assert res == {"a": ("exported", 3), "e": ("empty", 0), "x": ("excluded", 0)}
    back = spark.read.schema("k int, v string").csv(f"{scratch}/csv/a")
    assert sorted(back.collect(), key=key) == sorted(a.collect(), key=key)
    stores.export_csv(spark, {"a": a.limit(1)}, [], f"{scratch}/csv")
    assert spark.read.csv(f"{scratch}/csv/a").count() == 1


def test_storage_root_uses_the_context_folder(spark):
    from kestrel.sources.tables import fresh_path, storage_root

    root = storage_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root)


def test_exported_text_keeps_its_blanks(spark, scratch):
    # made-up names
    rows = [(1, " led"), (2, "trailing  "), (3, None), (4, "a, b"), (5, "plain")]
    stores.export_csv(spark, {"t": spark.createDataFrame(rows, "id int, name string")}, [], scratch)
    back = spark.read.schema("id int, name string").csv(f"{scratch}/t")
    assert sorted(map(tuple, back.collect())) == rows


def test_store_of_number_like_codes(spark, scratch):
    from kestrel.sources.tables import read_store

    schema = spark.createDataFrame([], "code string, rpt_date date, value double").schema
    assert read_store(spark, f"{scratch}/s", schema).count() == 0
    points = spark.createDataFrame([("000123", dt.date(2024, 1, 1 + i), 1.0) for i in range(20)], schema)
    stores.append_series(points, f"{scratch}/s", "code", "rpt_date")
    assert {r.code for r in read_store(spark, f"{scratch}/s", schema).collect()} == {"000123"}
