import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import identifiers, lines, near_duplicates, quality, urls
from tests.oracle import assert_matches

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.mark.parametrize("job,sql", [(urls.url_verdicts, urls.URL_VERDICTS_SQL), (lines.site_lines, lines.SITE_LINES_SQL)])
def test_matches_reference_sql(spark, data_root, job, sql):
    assert_matches(job(spark, f"{data_root}/sf0.001"), f"{data_root}/sf0.001", sql)


def test_url_rules(spark):
    cases = [
        ("HTTPS://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://b.net/en/", "b.net", "/en/", "net/", "block"), ("http://net?x=/", "net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"), ("//x.org/fr/", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("x://cheap-pills.org/EN", "cheap-pills.org", "/EN", None, "block"), ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "mine") for i, c in enumerate(cases)], "page_id long, url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, urls.SITE_RULES + urls.JUNK_HOSTS).select(
        "page_id", "host", "path", "rule", "verdict").collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert urls.judge_urls(pages.limit(0), urls.SITE_RULES).count() == 0


def test_boilerplate_lines(odd_docs, no_docs):
    found = {r.doc_id: r for r in lines.drop_boilerplate(odd_docs.withColumn("source", F.lit("s")), max_share=0.1).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for i, text in texts.items():
        assert found[i].text == (text and "\n".join(x for x in text.split("\n") if x != "shared line"))
        assert found[i].n_dropped == (text or "").split("\n").count("shared line")
    assert lines.drop_boilerplate(no_docs).count() == 0


def test_copied_texts_keep_their_lines(spark):
    copied = ["first part of it", "", "second part of it", "", "third part of it", "the end"]
    near = [f"{x} of a text that others copy and change" for x in ("one", "two", "three", "four", "five", "six")]
    texts = ["\n".join(copied)] * 9 + ["\n".join(near[:i] + near[i + 1:]) for i in range(6)]
    texts += [f"home\nonly page {i} says this\n\n" for i in range(5)] + ["home", "home\n\nhome"]
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    want = {i: t.replace("home\n", "") for i, t in enumerate(texts[:-2])}
    got = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_boilerplate(docs).collect()}
    assert {i: t for i, (t, _) in got.items()} == want | {20: "", 21: ""}
    assert [got[i][1] for i in range(22)] == [0] * 15 + [1] * 6 + [2]
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == want


def test_lines_on_a_few_pages_in_a_hundred_go(spark):
    frame = {"terms of use": 50, "about this site": 20, "printed on paper": 7}
    texts = ["\n".join([f"page {i} has a line of its own that is longer than what frames it", *(x for x, every in frame.items() if i % every == 0)]) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = lines.drop_boilerplate(docs).collect()
    assert all(r.text == f"page {r.doc_id} has a line of its own that is longer than what frames it" for r in got)
    assert sum(r.n_dropped for r in got) == sum(len(range(0, 400, every)) for every in frame.values())


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        sets[i] = set(runs or ([tuple(words)] if words else []))
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(odd_docs, no_docs, size, percent):
    want = brute_groups([(r.doc_id, r.text) for r in odd_docs.collect()], size, percent)
    assert {tuple(r) for r in near_duplicates.near_duplicates(odd_docs, size=size, percent=percent).collect()} == want
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A chain of edits whose ends are unlike, in blocks so small that most links cross them."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(100)]
    texts = [(k, " ".join(f"v{i}" if i < 2 * k else w for i, w in enumerate(base))) for k in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, size=3, percent=85).collect()} == brute_groups(texts, 3, 85)


def test_near_duplicates_outside_the_main_component(spark, monkeypatch):
    """Groups over many blocks: one dense, and chains where each text is linked to its neighbours only, so that
    most links are between sets outside the largest component."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    words = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(words[:60] + [f"x{i}"]) for i in range(30)}
    texts |= {100 + i: " ".join(words[100 + 3 * i : 160 + 3 * i]) for i in range(40)}  # 55 of 61 shingles shared with the next
    texts |= {200 + i: " ".join(words[:40] + [f"y{i % 7}"] * 8 + words[40:60]) for i in range(14)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, size=3, percent=85).collect()} == brute_groups(texts.items(), 3, 85)


def test_near_duplicates_with_repeated_keys(spark):
    """One key with two unlike texts, each with a near copy under a key of its own."""
    first, second = (" ".join(f"{c}{i}" for i in range(80)) for c in "vw")
    rows = [(1, first), (1, second), (1, second), (2, first + " end"), (3, second + " end"), (4, "some other text")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found.collect()) == [
        (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(None, a), (7, a), (3, a + " more"), (3, a), (None, b), (None, b), (None, c), (9, "d e f g h i"), (9, "j k l m n o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(3, a + " more"), (None, b), (None, c), *rows[-2:]]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1300).astype(np.uint64)
    for shared in (0, 400, 900):
        a, b = pool[: 500 + shared // 2], pool[500 - shared // 2 : 1000]
        value, first = np.concatenate([np.sort(a), np.sort(b)]), np.array([0, len(a), len(a) + len(b)])
        one, two = near_duplicates.sketches_of(value, first, 1024)
        assert abs((one == two).mean() - len(set(a) & set(b)) / len(set(a) | set(b))) < 0.07


def brute_counts(text):
    text = text or ""
    words, runs = WORD.findall(text), Counter()
    runs.update(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    used = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(used) - len(set(used)), len(covered)


def test_quality_counts_match_brute_force(spark, data_root, odd_docs, no_docs):
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")):
        for r in quality.judge_quality(docs, None).collect():
            want = brute_counts(r.text)
            assert tuple(r[c] for c in quality.COUNTS) == want
            assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and r.kept != r.base_failed
    assert quality.judge_quality(no_docs, None).count() == 0


def test_quality_model_on_unseen_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality IS NOT NULL")
    model = quality.train_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed")
    right = judged.agg(F.avg((F.col("kept") == (labels["quality"] == 1)).cast("double"))).first()[0]
    assert right > 0.95
    assert quality.train_quality(docs, labels.limit(0)) is None


def brute_spans(text):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in forms.items() for m in re.finditer(p, text or "") if sound(k, m.group())]


def test_identifiers(spark, odd_docs, no_docs):
    # addresses, numbers and passwords below are made up for the test
    cases = [
        "a@b.c+d@e.f x@y@z.w", "1.2.3.4.5.6.7.8 999.1.1.1 00012.1.1.1", "pay 4111 1111-1111 1111 or 4111 1111 1111 1112",
        "é +1 (938) 555-0822 ++1(((", "1" * 5000 + ".", "a@b" + ".c" * 5000, "1 " * 4000 + "x", "a" * 200000, None, "",
        *(f"login pin: zz{i}kk{i * 7919 % 97}abcdefgh{i}q9 now" for i in range(12)), "login pin: abc123 now", "route abc124 now",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, found string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in identifiers.find_identifiers(docs).collect()}
    for i, text in enumerate(cases):
        assert [s for s in found[i] if s[0] != "id"] == brute_spans(text)
    assert found[len(cases) - 2] == [("id", 11, 17)] and found[len(cases) - 1] == []
    assert identifiers.find_identifiers(odd_docs).count() == odd_docs.count()
    assert identifiers.find_identifiers(no_docs).count() == 0


def test_contexts_do_not_vouch_for_themselves(spark):
    # the keys and part numbers are made up for the test
    keys, parts = [f"zz{i}kk{i * 7919 % 97}abcdefgh{i}q9" for i in range(6)], [f"10400{i}" for i in range(4)]
    texts = [f"item no: {v}" for v in keys + parts]
    # what a good context introduces is an identifier in others too
    texts += [f"login pin: {v}" for v in [*(k[::-1] for k in keys), "abc123"]] + [f"his code: {v}" for v in [*keys[:4], "abc123", "abc124"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = {texts[r.doc_id] for r in identifiers.find_identifiers(docs).collect() if r.found}
    assert marked == set(texts) - {f"item no: {v}" for v in parts}


def test_redaction(spark):
    spans = "array<struct<kind: string, start: int, end: int>>"
    rows = [("é a@b.c, 12", [("email", 2, 7), ("id", 9, 11)]), ("abc", []), (None, []), ("abcdef", [("x", 1, 3), ("y", 2, 4), ("z", 1, 4)])]
    got = spark.createDataFrame(rows, f"text string, found {spans}").select(identifiers.redact(F.col("text"), F.col("found")).alias("t"))
    assert [r.t for r in got.collect()] == ["é <email>, <id>", "abc", None, "a<z>ef"]


def test_digest_of_a_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for r in identifiers.personal_data(spark, data_dir).collect():
        written = ",".join("%s:%s:%s" % s for s in brute_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and r.spans.startswith(written)


def test_url_rules_against_brute_force(spark):
    """Random site rules over random addresses, with a rule that has no literal and thousands that fit nothing."""
    rng = np.random.default_rng(7)
    names = ["a", "b", "shop", "x-y", "com", "net", "org"]

    def pick(n):
        return ".".join(rng.choice(names, n))

    texts = {f"{pick(rng.integers(1, 4))}/{rng.choice(['', 'en/', 'En/a', 'de'])}": str(rng.choice(["block", "allow"])) for _ in range(60)}
    rules = [urls.site_rule(t, v) for t, v in texts.items()] + [urls.site_rule(f"site{i}.example.com/", "block") for i in range(5000)]
    rules.append(urls.UrlRule("^[^/]*[0-9]", "block", ()))
    addresses = [f"http://{pick(rng.integers(1, 5))}{rng.choice(['', '9'])}/{rng.choice(['', 'en/', 'En/ab', 'de', 'den/x'])}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    for r in urls.judge_urls(pages, rules).collect():
        host, _, path = r.url[7:].partition("/")
        fits = [t for t in texts if ("." + host).endswith("." + t.partition("/")[0]) and ("/" + path).startswith("/" + t.partition("/")[2])]
        best = max(fits, key=lambda t: (len(t), t), default=None)
        assert r.rule == best and r.verdict == (texts[best] if best else "block" if "9" in host else "allow")
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {"allow"}


def test_quality_model_on_a_few_labels(spark):
    good, bad = "the river runs past the quiet stone house ", "zx9 qqq kj4 vvv ww8 zz "
    docs = spark.createDataFrame([(i, (good if i % 2 else bad) * 12 + str(i)) for i in range(12)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train_quality(docs.union(docs), labels.where("doc_id < 4"))
    assert quality.train_quality(docs, labels.where("doc_id < 3")) is None
    judged = {r.doc_id: r.quality for r in quality.judge_quality(docs, model).collect()}
    assert min(judged[i] for i in range(1, 12, 2)) > 0.5 > max(judged[i] for i in range(0, 12, 2))
