"""Personal data and other identifiers in texts.

Well-formed addresses and numbers are found by their form. They and key-like strings are the seeds of a
search by context: the words before a seed become a pattern, patterns are scored by how many of the
different values they introduce are identifiers, values by the patterns that introduce them, and this
repeats. Patterns that nearly always introduce identifiers then mark values that no form would find,
like a short password. All of it is column expressions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table

# The repeats are possessive and matches start where a run of characters does, or where the last match
# ended: the same matches, but long runs are read once and need no stack.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "id")

_VALUE = "[A-Za-z0-9_+/.-]"
VALUE = rf"(?<!{_VALUE})(?=[A-Za-z_+/.-]*+[0-9]){_VALUE}{{6,}}+(?<![.-])"
_SPANS = "array<struct<start: int, end: int, value: string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches with their places in characters (``end`` is exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, F.slice(before, 1, F.size(found)), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
    kind = f"struct<at: int, out: {_SPANS}>"

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["g"]
        end = start + F.length(pair["m"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start, end, pair["m"])).cast(_SPANS)).alias("out")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out")).cast(kind)
    return F.aggregate(pairs, start, add, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right doubled, less 9 above 9: the sum must end in 0."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _between(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that is known by its form; matches that fail its check are dropped."""
    none = F.array().cast(_SPANS)
    return {
        "email": F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(F.when(text.rlike(IP), find_spans(text, IP)).otherwise(none), lambda s: _is_ip(s["value"])),
        "card": F.filter(F.when(text.rlike(r"(?:[0-9][\x20-]?){16}"), find_spans(text, CARD)).otherwise(none),
                         lambda s: F.when(_between(s["value"], 16, 19), _passes_luhn(s["value"])).otherwise(False)),
        "phone": F.filter(F.when(F.contains(text, F.lit("+")), find_spans(text, PHONE)).otherwise(none), lambda s: _between(s["value"], 8, 15)),
    }


def _is_key(value: Column) -> Column:
    """Long strings of letters and digits well mixed, as keys and tokens are."""
    return value.rlike("^[A-Za-z0-9]{16,}$") & value.rlike("(?:[0-9][A-Za-z]*+){3}") & value.rlike("(?:[A-Za-z][0-9]*+){3}")


def _trusted_patterns(seen: DataFrame, rounds: int, min_values: int, min_share: float) -> DataFrame:
    """Contexts that introduce ``min_values`` different values or more, ``min_share`` of them identifiers.

    What a value is worth in a context comes from its seed and from the best of the other contexts that
    introduce it, so no context vouches for itself.
    """
    links = stored(seen.groupBy("context", "value").agg(F.max("seed").alias("seed")), "contexts")
    score = links.groupBy("context").agg(F.count("*").alias("n"), F.avg("seed").alias("share")).where(F.col("n") >= min_values)
    for _ in range(rounds - 1):
        rated = links.join(score, "context").select("context", "value", F.greatest("seed", "share").alias("worth"))
        best = rated.groupBy("value").agg(F.max(F.struct("worth", "context")).alias("best"), F.count("*").alias("contexts"))
        best = stored(best.where("contexts > 1").select("value", "best"), "values")
        second = rated.join(best, "value").where("context <> best.context").groupBy("value").agg(F.max("worth").alias("second"))
        others = F.when(F.col("context") == F.col("best.context"), F.col("second")).otherwise(F.col("best.worth"))
        worth = links.join(best.join(second, "value"), "value", "left").withColumn("worth", F.greatest("seed", F.coalesce(others, F.lit(0.0))))
        score = stored(worth.groupBy("context").agg(F.count("*").alias("n"), F.avg("worth").alias("share"))
                       .where(F.col("n") >= min_values), "patterns")
    return score.where(F.col("share") >= min_share).select("context")


def find_identifiers(docs: DataFrame, text: str = "text", rounds: int = 3, min_values: int = 5, min_share: float = 0.8) -> DataFrame:
    """``docs`` with ``found``: each identifier as (kind, start, end) in characters, by kind and start.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, known by their form, and ``id``: key-like strings,
    and values of six characters or more with a digit in a context trusted over the whole corpus. An
    ``id`` never overlaps one of the others. Null and empty texts have none. Equal texts have equal
    results. A column named ``found`` is replaced; an empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = docs.withColumns({f"__{k}": s for k, s in base_spans(whole).items()})
    base = F.concat(*[F.col(f"__{k}") for k in KINDS[:-1]])
    others = F.filter(F.when(whole.rlike("[0-9]"), find_spans(whole, VALUE)).otherwise(F.array().cast(_SPANS)),
                      lambda s: ~F.exists("__base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    read = read.withColumn("__base", base).withColumn("__other", others)

    def in_context(spans: str, known: bool) -> Column:
        def tail(s: Column) -> Column:
            left = F.substring(whole, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
            return F.lower(F.regexp_extract(left, r"([A-Za-z_]++[^A-Za-z_]{0,4})$", 1))

        seed = (lambda v: F.lit(1.0)) if known else (lambda v: F.when(_is_key(v), 1.0).otherwise(0.0))
        return F.transform(spans, lambda s: F.struct(
            tail(s).alias("context"), s["value"].alias("value"), seed(s["value"]).alias("seed"),
            s["start"].alias("start"), s["end"].alias("end"), F.lit(known).alias("known")))

    key = [F.xxhash64(whole).alias("__hash"), F.length(whole).alias("__length")]
    seen = stored(read.where(F.size("__base") + F.size("__other") > 0).select(
        *key, F.explode(F.concat(in_context("__base", True), in_context("__other", False))).alias("s")).select("__hash", "__length", "s.*"), "values")
    trusted = _trusted_patterns(seen.where("context <> ''"), rounds, min_values, min_share)
    new = seen.where("NOT known").join(trusted.withColumn("__trusted", F.lit(True)), "context", "left").where("seed = 1 OR __trusted")
    new = stored(new.groupBy("__hash", "__length").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("__id")), "identifiers")

    joined = read.withColumns({"__hash": key[0], "__length": key[1]}).join(new, ["__hash", "__length"], "left")
    def named(kind: str) -> Column:
        spans = F.coalesce(f"__{kind}", F.array().cast("array<struct<start: int, end: int>>")) if kind == "id" else F.col(f"__{kind}")
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return joined.withColumn("found", F.concat(*map(named, KINDS))).select(*[c for c in docs.columns if c != "found"], "found")


def redact(text: Column, found: Column) -> Column:
    """The text with each span written as its kind in angle brackets; of overlapping spans the first
    counts, and the longer one of those that start together. Null texts stay null."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, s: Column) -> Column:
        part = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.struct((-s["end"]).alias("at"), F.concat(state["out"], part, F.lit("<"), s["kind"], F.lit(">")).alias("out"))
        return F.when(s["start"] >= state["at"], new).otherwise(state).cast("struct<at: int, out: string>")

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at: int, out: string>")
    return F.when(F.size(found) > 0, F.aggregate(
        ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's identifiers: counts, a digest of those known by form, and all spans."""
    found = find_identifiers(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "found")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(written(F.filter("found", lambda s: s["kind"] != "id")), 256)
    return found.select("doc_id", *map(count, KINDS[:-1]), digest.alias("base_sha256"), written(F.col("found")).alias("spans"))
