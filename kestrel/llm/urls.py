"""Allow and block rules over page addresses.

Every rule is a regular expression with the literal tokens that any address it fits must hold.
Rules are indexed by the rarest of those tokens in the addresses at hand, so an address runs only
the few expressions that its own tokens fetch. The index is a table that is joined, so a list can hold
any number of rules, and each different address is judged once, however often it repeats.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path together; ``tokens`` are lower-case words that stand
    there whole whenever it fits; a rule without any is tried on every address. ``text`` names a listed rule; unnamed rules are the general ones,
    asked only where no listed rule fits."""

    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    text: str | None = None


def site_rule(text: str, verdict: str) -> UrlRule:
    """A rule like ``example.org/en/``: the host and all its subdomains, paths from that start on."""
    host, slash, path = text.partition("/")
    words = re.findall("[a-z0-9]+", host.lower())
    words += [w for w in re.findall("(?<![a-z0-9])[a-z0-9]+(?=[^a-z0-9])", (slash + path).lower())]
    return UrlRule(rf"^([^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", verdict, tuple(words), text)


def word_rule(*words: str, verdict: str = "block") -> UrlRule:
    """A general rule: the words in this order in one host name, joined by hyphens."""
    return UrlRule(rf"^([^/]*[.-])?{'-'.join(words)}([.-]|/|$)", verdict, words)


SITE_RULES = (
    site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"),
)
JUNK_HOSTS = (
    word_rule("ads", "track"), word_rule("spam", "farm"), word_rule("casino"), word_rule("adult"),
    word_rule("cheap", "pills"), word_rule("free", "bets"),
)


def _fold(c: Column) -> Column:
    return F.translate(c, UPPER, LOWER)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_fold(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(_fold(address), "[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    Of the listed rules that fit, the longest decides (equally long ones: the last in text order), and
    ``rule`` names it. Elsewhere ``rule`` is null and the general rules decide, a block before an
    allow; where none fits the verdict is ``default``. Null addresses and addresses without ``://``
    have an empty host and path, which site rules never fit. Repeated rows are judged alike; an empty table
    gives an empty result, and without rules every verdict is ``default``.
    """
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    address = F.concat("host", "path")
    addresses = judged.select("host", "path").distinct()
    held = addresses.select("host", "path", F.explode(F.array_union(_tokens(address), F.array(F.lit("")))).alias("token"))
    fetched = held.join(_index(held, rules), "token").where(F.rlike(address, F.col("pattern")))
    best = fetched.groupBy("host", "path").agg(F.max(F.struct("rank", "text", "decided")).alias("__best"))
    return (judged.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("__best.text"), "verdict": F.coalesce("__best.decided", F.lit(default))})
            .select(*[c for c in judged.columns if c not in ("rule", "verdict")], "rule", "verdict"))


def _index(held: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``(token, rank, text, decided, pattern)``: each rule once, by the one of its tokens that the fewest
    addresses hold; the empty token, which all hold, stands for rules without any."""
    fields = ("number", "rank", "text", "decided", "pattern", "tokens")
    listed = [dict(zip(fields, (i, 10 + len(r.text) if r.text is not None else int(r.verdict == "block"), r.text, r.verdict, r.pattern, list(r.tokens) or [""])))
              for i, r in enumerate(rules)]
    schema = "array<struct<number: int, rank: int, text: string, decided: string, pattern: string, tokens: array<string>>>"
    # one text in the plan, however many rules there are
    table = held.sparkSession.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(listed)), schema)))
    words = table.select("number", F.explode("tokens").alias("token"))
    seen = held.join(words.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = (words.join(seen, "token", "left").groupBy("number")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token")))
    return table.drop("tokens").join(rarest, "number").drop("number")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the site rules, and by the junk-host rules where none fits."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + JUNK_HOSTS).select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH u AS (SELECT page_id, CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest FROM pages),
p AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
  regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM u),
r AS (SELECT *, '.' || host AS h FROM p),
j AS (SELECT page_id, host, path, CASE
  WHEN h LIKE '%.example.net' AND starts_with(path, '/en/') THEN 'example.net/en/'
  WHEN h LIKE '%.example.com' AND starts_with(path, '/de/') THEN 'example.com/de/'
  WHEN h LIKE '%.org' AND starts_with(path, '/fr/') THEN 'org/fr/'
  WHEN h LIKE '%.net' AND starts_with(path, '/') THEN 'net/' END AS rule FROM r)
SELECT page_id, host, path, rule, CASE WHEN rule IN ('example.net/en/', 'org/fr/') THEN 'allow'
  WHEN rule IS NOT NULL OR regexp_matches(host, '(^|[.-])(ads-track|spam-farm|casino|adult|cheap-pills|free-bets)([.-]|$)') THEN 'block'
  ELSE 'allow' END AS verdict FROM j
"""
