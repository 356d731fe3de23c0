"""Tag counts: how often each tag is emitted over the log, and by how many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.operators import tags
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.plans import duck
from bidlake.sources.tables import ad_log, read_table


def family_counts(spark: SparkSession, base_dir: str, families: Sequence[str],
                  app_fallback: str = "appname", by: dict[str, Column] | None = None) -> DataFrame:
    """``(tag, weight, rows)`` over the log for the given tag families.

    ``by`` maps further grouping column names to expressions over the log
    row; the counts are then per group and tag.
    """
    by = by or {}
    needs = set(families)
    app_dict = (load_app_dict(read_table(spark, base_dir, "app_dict_lines"))
                if "app" in needs else None)
    geo_cache = read_table(spark, base_dir, "geo_cache") if "business_area" in needs else None
    stops = (load_stopwords(read_table(spark, base_dir, "stop_words"))
             if "keyword" in needs else None)
    log = ad_log(spark, base_dir)
    if by:
        log = log.withColumns(by)
    rows = tags.row_tags(log, families, app_dict=app_dict, app_fallback=app_fallback,
                         geo_cache=geo_cache)
    entries = tags.tag_entries(F.col("plain"), F.col("words"), weighted=F.col("weighted"))
    return tags.tag_counts(tags.entry_weights(rows, entries, list(by), stops), list(by))


def tag_ad_slot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-slot type and name tags."""
    return family_counts(spark, base_dir, ["ad_slot"])


def tag_app_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """App tags: dictionary name, else the logged app name."""
    return family_counts(spark, base_dir, ["app"], app_fallback="appname")


def tag_app_by_id_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """App tags: dictionary name, else the app id."""
    return family_counts(spark, base_dir, ["app"], app_fallback="appid")


def tag_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(spark, base_dir, ["channel"])


def tag_os_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(spark, base_dir, ["os"])


def tag_network_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(spark, base_dir, ["network"])


def tag_carrier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(spark, base_dir, ["carrier"])


def tag_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags of 3-8 UTF-16 units that are not stop words."""
    return family_counts(spark, base_dir, ["keyword"])


def tag_location_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(spark, base_dir, ["location"])


def tag_business_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area tags of in-box rows whose cell has areas in the cache."""
    return family_counts(spark, base_dir, ["business_area"])


def all_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine families together, every emission kept."""
    return family_counts(spark, base_dir, tags.FAMILIES)


def keyword_tag_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tag weight and rows per request day (first 10 characters of the request time).

    Shows how audience interests move from day to day; the same words and
    stop-word rule as ``tag_keyword_counts``, so the days add up to it.
    """
    return family_counts(spark, base_dir, ["keyword"],
                         by={"request_day": F.substring("requestdate", 1, 10)})


def top_keyword_tags(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most emitted keyword tags, ties by tag text, ranked 1..k.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by one merge
    of k rows per task; the rank is numbered over those k rows only.
    """
    counts = tag_keyword_counts(spark, base_dir).select("tag", "weight")
    top = counts.orderBy(F.col("weight").desc(), F.col("tag").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("weight").desc(), F.col("tag").asc()))
    return top.select("tag", "weight", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.  Each family is a list of tags per log row; the
# counts unnest them.

_L = "l"
_NB = duck.not_blank

_APP_DICT = """(SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT string_split(value, chr(9)) AS f, line_no FROM app_dict_lines) WHERE len(f) >= 5 GROUP BY f[5])"""

_CELLS = duck.CELLS

FAMILY_SQL = {
    "ad_slot": f"""list_filter([CASE WHEN adspacetype > 9 THEN 'LC' || adspacetype
        WHEN adspacetype >= 1 THEN 'LC0' || adspacetype END,
        CASE WHEN {_NB('adspacetypename')} THEN 'LN ' || adspacetypename END], lambda x: x IS NOT NULL)""",
    "app": "['APP ' || coalesce(dict_name, appname)]",
    "app_by_id": "['APP ' || coalesce(dict_name, appid)]",
    "channel": "['CN ' || adplatformproviderid]",
    "os": """[CASE client WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002'
        WHEN 3 THEN '3 WinPhone D00010003' ELSE '_ 其 他 D00010004' END]""",
    "network": "[networkmannername || ' D0002000' || networkmannerid]",
    "carrier": "[ispname || ' D0003000' || ispid]",
    "keyword": """list_transform(list_filter(string_split(keywords, '|'),
        lambda w: length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) BETWEEN 3 AND 8
             AND NOT list_contains(sw, w)), lambda w: 'K' || w)""",
    "location": "['ZP' || provincename, 'ZC' || cityname]",
    "business_area": "coalesce(list_filter(areas, lambda x: x IS NOT NULL), CAST([] AS VARCHAR[]))",
    "os_version": f"list_filter([CASE WHEN {_NB('osversion')} THEN 'OV ' || osversion END], lambda x: x IS NOT NULL)",
}

def tagged_log_sql(cache: str = "geo_cache") -> str:
    """Log rows with the lookups every family needs, and a row number."""
    return f"""SELECT l.*, d.dict_name, c.areas, s.sw, row_number() OVER () AS rid
FROM {_CELLS} l
CROSS JOIN (SELECT list(word) AS sw FROM stop_words) s
LEFT JOIN {_APP_DICT} d ON l.appid = d.appid
LEFT JOIN (SELECT geohash, areas FROM ({cache}) WHERE len(areas) > 0) c ON l.geohash = c.geohash"""


TAGGED_LOG = tagged_log_sql()


def counts_sql(families: list[str], by: dict[str, str] | None = None) -> str:
    """Counts per tag (and per ``by`` column, name -> SQL over the log row)."""
    tag_list = " || ".join(f"({FAMILY_SQL[f]})" for f in families)
    keys = "".join(f"{expr} AS {name}, " for name, expr in (by or {}).items())
    names = "".join(f"{name}, " for name in (by or {}))
    return f"""
WITH t AS (SELECT {keys}rid, unnest({tag_list}) AS tag FROM ({TAGGED_LOG}) l)
SELECT {names}tag, CAST(count(*) AS BIGINT) AS weight, CAST(count(DISTINCT rid) AS BIGINT) AS rows
FROM t GROUP BY {names}tag"""


AD_SLOT_TAG_COUNTS_SQL = counts_sql(["ad_slot"])
APP_TAG_COUNTS_SQL = counts_sql(["app"])
APP_BY_ID_TAG_COUNTS_SQL = counts_sql(["app_by_id"])
CHANNEL_TAG_COUNTS_SQL = counts_sql(["channel"])
OS_TAG_COUNTS_SQL = counts_sql(["os"])
NETWORK_TAG_COUNTS_SQL = counts_sql(["network"])
CARRIER_TAG_COUNTS_SQL = counts_sql(["carrier"])
KEYWORD_TAG_COUNTS_SQL = counts_sql(["keyword"])
LOCATION_TAG_COUNTS_SQL = counts_sql(["location"])
BUSINESS_AREA_TAG_COUNTS_SQL = counts_sql(["business_area"])
ALL_TAG_COUNTS_SQL = counts_sql(["ad_slot", "app", "channel", "os", "network", "carrier",
                                 "keyword", "location", "business_area"])
KEYWORD_TAG_TREND_SQL = counts_sql(["keyword"], {"request_day": "substr(requestdate, 1, 10)"})
TOP_KEYWORD_TAGS_SQL = f"""
SELECT tag, weight, CAST(row_number() OVER (ORDER BY weight DESC, tag) AS INTEGER) AS rank
FROM ({KEYWORD_TAG_COUNTS_SQL}) ORDER BY weight DESC, tag LIMIT 100"""
