"""Allow and block rules for URLs, by host and path prefix.

A rule is a host and the beginning of a path; it fits its host and every
subdomain.  Each URL is expanded into the expressions a fitting rule can
have: every ending of its host at a dot, joined with the beginnings of its
path.  Only the lengths that occur among the rules are expanded, so a URL
gives few expressions however long it is.  Expressions and rules meet in an
equi-join on the first four bytes of their SHA-256 digests; the full digests
then confirm the match, and the longest fitting rule decides (of two equally
long ones, a block).

The host stands after the first ``://``, up to ``/``, ``?``, ``#`` or the
end, with A-Z in lower case; the path goes on up to ``?``, ``#`` or the end.
A null URL, or one without ``://``, has neither, and no rule fits it.  A URL
that no rule fits gets the default verdict.  Repeated rows are judged each;
other columns pass through, and those named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.texts import read_table
from bidlake.operators.joins import lookup_join

#: Verdict, host and path of each rule that the page query applies.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
RESULTS = ("host", "path", "rule", "verdict")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host of ``url``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of ``url``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def rule_table(rules: DataFrame) -> DataFrame:
    """``(key, found)``: the digests, texts and verdicts of all rules whose digests begin alike.

    ``rules`` holds ``verdict``, ``host`` and ``path``.
    """
    text = F.concat(F.lower("host"), "path")
    digest = F.sha2(F.concat_ws(" ", F.lower("host"), "path"), 256)
    known = rules.select(digest.alias("digest"), F.length(text).alias("length"), (F.col("verdict") == "block").alias("blocks"),
                         text.alias("rule"), "verdict")
    return known.groupBy(_key(F.col("digest")).alias("key")).agg(F.collect_set(F.struct(*known.columns)).alias("found"))


def expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The digests of the expressions of a URL: ``shapes`` holds host labels and path characters."""
    labels = sorted({count for count, _ in shapes})
    made = []
    for count in labels:
        ending = F.substring_index(host, ".", -count)
        whole = F.length(host) - F.length(F.replace(host, F.lit("."))) >= count - 1  # else the host has fewer labels
        lengths = F.array(*[F.lit(size) for own, size in sorted(shapes) if own == count])
        fitting = F.filter(lengths, lambda size: (F.length(path) >= size) & whole & (host != ""))
        made.append(_digests(fitting, ending, path))
    return F.concat(*made) if made else F.array().cast("array<string>")


def _digests(lengths: Column, ending: Column, path: Column) -> Column:
    return F.transform(lengths, lambda size: F.sha2(F.concat_ws(" ", ending, F.substr(path, F.lit(1), size)), 256))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` (or null) and its ``verdict``."""
    kept = [c for c in pages.columns if c.lower() not in RESULTS]
    parts = F.split(F.lower("host"), r"\.")
    shapes = [tuple(row) for row in rules.select(F.size(parts), F.length("path")).distinct().toLocalIterator()]
    page = pages.select(F.struct(*kept).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    page = page.withColumn("row", F.monotonically_increasing_id())
    asked = page.select("*", F.explode_outer(expressions(F.col("host"), F.col("path"), shapes)).alias("asked"))
    met = lookup_join(asked.withColumn("key", _key(F.col("asked"))), rule_table(rules), "key")
    right = F.filter("found", lambda rule: rule["digest"] == F.col("asked"))
    best = F.max(F.array_max(F.transform(right, lambda rule: F.struct(rule["length"], rule["blocks"], rule["rule"], rule["verdict"]))))
    judged = met.groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
                                    best.alias("best"))
    return judged.select(*[F.col("page")[c].alias(c) for c in kept], "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by ``PAGE_RULES``."""
    values = ", ".join(f"('{verdict}', '{host}', '{path}')" for verdict, host, path in PAGE_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
    return judge(read_table(spark, folder, "pages", "page_id", "url"), rules).drop("url")
