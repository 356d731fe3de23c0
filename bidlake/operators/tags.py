"""Audience tags: each log row emits weighted tags in nine families.

A family is a column of ``array<string>`` computed from the row (and, for
the app and business-area families, from a joined lookup).  Every emission
weighs 1.  Keyword tags are filtered against the stop words with a join, not
a per-row lookup, so the stop-word set can be any size.

Per row, the tags become entries: one per emission (for weights) and one per
distinct tag (for row counts).  Tag counts, audience profiles and reach all
aggregate entries, with a partial aggregation before any shuffle.  The same
text from two families is one tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.functions import not_blank, utf16_length
from bidlake.operators import geo
from bidlake.operators.joins import lookup_join


def _empty() -> Column:
    return F.array().cast("array<string>")


def ad_slot() -> Column:
    """'LC0n' for slot types 1-9, 'LCn' above 9, none at 0 or below; 'LN ' + slot name unless blank."""
    t = F.col("adspacetype")
    lc = (F.when(t > 9, F.concat(F.lit("LC"), t.cast("string")))
          .when(t >= 1, F.concat(F.lit("LC0"), t.cast("string"))))
    ln = F.when(not_blank("adspacetypename"), F.concat(F.lit("LN "), F.col("adspacetypename")))
    return F.array_compact(F.array(lc, ln))


def app(dict_name: str = "dict_name", fallback: str = "appname") -> Column:
    """'APP ' + the dictionary name, else + the ``fallback`` column (logged name or app id)."""
    return F.array(F.concat(F.lit("APP "), F.coalesce(F.col(dict_name), F.col(fallback))))


def channel() -> Column:
    """'CN ' + ad platform id."""
    return F.array(F.concat(F.lit("CN "), F.col("adplatformproviderid").cast("string")))


# Operating-system tags by client code; any other code is "other".
OS_TAGS = {1: "1 Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003"}
OS_OTHER_TAG = "_ 其 他 D00010004"


def operating_system() -> Column:
    """Operating-system tag by client code."""
    expr = F.lit(OS_OTHER_TAG)
    for code, tag in sorted(OS_TAGS.items(), reverse=True):
        expr = F.when(F.col("client") == code, F.lit(tag)).otherwise(expr)
    return F.array(expr)


def network() -> Column:
    """Network name + ' D0002000' + network id."""
    return F.array(F.concat(F.col("networkmannername"), F.lit(" D0002000"),
                            F.col("networkmannerid").cast("string")))


def carrier() -> Column:
    """Carrier name + ' D0003000' + carrier id."""
    return F.array(F.concat(F.col("ispname"), F.lit(" D0003000"), F.col("ispid").cast("string")))


def location() -> Column:
    """'ZP' + province and 'ZC' + city, even when empty."""
    return F.array(F.concat(F.lit("ZP"), F.col("provincename")),
                   F.concat(F.lit("ZC"), F.col("cityname")))


def business_area(areas: str = "areas") -> Column:
    """The bare business-area names attached to the row (null names skipped)."""
    return F.coalesce(F.array_compact(F.col(areas)), _empty())


KEYWORD_MIN, KEYWORD_MAX = 3, 8


def keyword_words() -> Column:
    """Candidate keywords: pipe-separated parts of 3 to 8 UTF-16 units, repeats kept."""
    parts = F.split(F.col("keywords"), r"\|", -1)
    return F.filter(parts, lambda w: utf16_length(w).between(KEYWORD_MIN, KEYWORD_MAX))


def keyword_tags(words: Column) -> Column:
    """'K' + word for each candidate keyword, repeats kept."""
    return F.transform(words, lambda w: F.concat(F.lit("K"), w))


_ENTRY = "array<struct<tag:string,weight:int,row:int,keyword:boolean>>"
# A weighted family: (tag, weight) pairs, for caller families whose emissions
# do not all weigh 1.
WEIGHTED = "array<struct<tag:string,weight:int>>"


def _entries(tags: Column, weight: int, row: int, keyword: bool) -> Column:
    n = F.size(tags)
    zipped = F.arrays_zip(tags, F.array_repeat(F.lit(weight), n), F.array_repeat(F.lit(row), n),
                          F.array_repeat(F.lit(keyword), n))
    return zipped.cast(_ENTRY)


def tag_entries(plain: Column, words: Column | None = None, weights: bool = True,
                rows: bool = True, marker: bool = False, weighted: Column | None = None) -> Column:
    """One row's tag entries ``(tag, weight, row, keyword)`` for counting.

    Weight entries are one per emission, repeats kept: weight 1 for
    ``plain`` tags and keywords, the given weight for the ``(tag, weight)``
    pairs of ``weighted``.  Row entries (``row = 1``) are one per distinct
    tag of the row, so that a tag emitted by several families or several
    times counts the row once.
    ``keyword`` marks entries that come only from a keyword and are dropped
    if the word is a stop word; a keyword tag that the row also emits from
    another family keeps its row entry there.  Built from code-generated
    array functions, linear in the number of tags.  ``marker`` adds one
    entry with a null tag and no weight, so that a row without tags still
    leaves a trace (its user) in the same pass.
    """
    kw = keyword_tags(words) if words is not None else None
    named = plain if weighted is None else F.concat(plain, F.transform(weighted, lambda p: p["tag"]))
    parts = []
    if weights:
        parts.append(_entries(plain, 1, 0, False))
        if weighted is not None:
            parts.append(F.transform(weighted, lambda p: F.struct(
                p["tag"], p["weight"], F.lit(0), F.lit(False))).cast(_ENTRY))
        if kw is not None:
            parts.append(_entries(kw, 1, 0, True))
    if rows:
        parts.append(_entries(F.array_distinct(named), 0, 1, False))
        if kw is not None:
            parts.append(_entries(F.array_except(kw, named), 0, 1, True))
    if marker:
        parts.append(F.array(F.struct(F.lit(None).cast("string"), F.lit(0), F.lit(0),
                                      F.lit(False))).cast(_ENTRY))
    return F.concat(*parts)


def without_stop_words(exploded: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Exploded tag entries without the keyword entries whose word is a stop word.

    Stop words are joined, broadcast when their number is bounded and
    shuffled otherwise (hot words joined map-side); other entries pass the
    join untouched.
    """
    if stop_words is None:
        return exploded.drop("keyword")
    stops = stop_words.select(F.col("word").alias("_word")).distinct()
    words = exploded.withColumn("_word", F.when(F.col("keyword"), F.expr("substring(tag, 2)")))
    return lookup_join(words, stops, "_word", "left_anti").drop("_word", "keyword")


def entry_weights(rows: DataFrame, entries: Column, keep: Sequence[str],
                  stop_words: DataFrame | None) -> DataFrame:
    """Explode tag entries and drop keyword entries whose word is a stop word."""
    exploded = rows.select(*keep, F.inline(entries))
    return without_stop_words(exploded, stop_words).select(*keep, "tag", "weight", "row")


def tag_counts(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per tag: total emissions (``weight``) and rows emitting it at least once (``rows``).

    ``by`` names further grouping columns kept on the entries (a day, a region).
    """
    counts = entries.groupBy(*by, "tag").agg(F.sum("weight").cast("long").alias("weight"),
                                             F.sum("row").cast("long").alias("rows"))
    return counts.where(F.col("tag").isNotNull())


def custom_family(expr: Column) -> Column:
    """A caller's tag family: any ``array<string>`` column expression over the log row.

    Each tag weighs 1; nulls inside the array and a null array emit nothing.
    """
    return F.coalesce(F.array_compact(expr.cast("array<string>")), _empty())


def weighted_family(expr: Column) -> Column:
    """A caller's weighted family: an array of ``(tag, weight)`` structs over the log row.

    Fields are taken by position.  A null pair, a pair with a null tag or
    weight, and a null array emit nothing.
    """
    pairs = expr.cast(WEIGHTED)
    kept = F.filter(pairs, lambda p: p.isNotNull() & p["tag"].isNotNull() & p["weight"].isNotNull())
    return F.coalesce(kept, F.array().cast(WEIGHTED))


def _is_weighted(rows: DataFrame, expr: Column) -> bool:
    """True when ``expr`` over ``rows`` is an array of structs (analysis only, no job)."""
    dtype = rows.select(expr).schema.fields[0].dataType
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)


# The nine built-in families, in the order the profile jobs combine them.
FAMILIES = ("ad_slot", "app", "channel", "os", "network", "carrier", "keyword", "location",
            "business_area")
# Families that give every row a tag.
ALWAYS_TAGGING = frozenset(("app", "channel", "os", "network", "carrier", "location"))


def row_tags(log: DataFrame, families: Sequence[str] = FAMILIES, *,
             app_dict: DataFrame | None = None, app_fallback: str = "appname",
             geo_cache: DataFrame | None = None,
             extra: Sequence[Column] = ()) -> DataFrame:
    """Add ``plain`` (non-keyword tags), ``words`` (keyword candidates) and ``weighted``.

    Caller ``extra`` families are ``array<string>`` columns, whose tags join
    ``plain``, or arrays of ``(tag, weight)`` structs, which form
    ``weighted``.

    ``app_dict`` (``appid, dict_name``, one row per id) is needed for the app
    family, whose fallback is the logged ``appname`` or the ``appid``;
    ``geo_cache`` (``geohash, areas``) for the business-area family.  Both
    are joined as dimensions.  Keyword candidates stay words until
    ``entry_weights`` removes the stop words.
    """
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    rows = log
    plain: list[Column] = []
    for family in families:
        if family == "app":
            if app_dict is None:
                raise ValueError("the app family needs an app dictionary")
            rows = lookup_join(rows, app_dict.select("appid", "dict_name"), "appid", "left")
            plain.append(app(fallback=app_fallback))
        elif family == "business_area":
            if geo_cache is None:
                raise ValueError("the business-area family needs the geo cache")
            rows = geo.attach_areas(geo.with_cell(rows), geo_cache)
            plain.append(business_area())
        elif family != "keyword":
            plain.append(_SIMPLE[family]())
    weighted = [weighted_family(e) for e in extra if _is_weighted(rows, e)]
    plain.extend(custom_family(e) for e in extra if not _is_weighted(rows, e))
    plain_col = F.concat(*plain) if plain else _empty()
    words = keyword_words() if "keyword" in families else _empty()
    weighted_col = F.concat(*weighted) if weighted else F.array().cast(WEIGHTED)
    return rows.withColumns({"plain": plain_col, "words": words, "weighted": weighted_col})


def emitted_tags(rows: DataFrame) -> Column:
    """Every emitted tag of a row from ``row_tags``, keyword candidates as 'K' + word."""
    return F.concat(F.col("plain"), F.transform("weighted", lambda p: p["tag"]),
                    keyword_tags(F.col("words")))


_SIMPLE = {
    "ad_slot": ad_slot, "channel": channel, "os": operating_system, "network": network,
    "carrier": carrier, "location": location,
}
