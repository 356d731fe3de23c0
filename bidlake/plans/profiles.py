"""Audience profiles over the ad log, and the dated profile store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions import not_blank
from bidlake.operators import profiles as pr
from bidlake.operators import tags as tg
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.plans import duck
from bidlake.plans import identity as identity_plans
from bidlake.plans import tags as tag_plans
from bidlake.plans.geo import GEO_CACHE_REFRESH_SQL, write_refreshed_cache
from bidlake.session import path_exists, path_join, run_dir
from bidlake.sources import sinks
from bidlake.sources.tables import ad_log, read_table

STORE_DAY = "2026-11-02"


def business_area_profiles(spark: SparkSession, base_dir: str,
                           geo_cache: DataFrame | None = None) -> DataFrame:
    """Business-area tag weights per exact device-id list."""
    cache = geo_cache if geo_cache is not None else read_table(spark, base_dir, "geo_cache")
    rows = pr.with_families(ad_log(spark, base_dir), ["business_area"], geo_cache=cache)
    return pr.id_list_profiles(rows, None)


def business_area_profiles_refreshed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area profiles after filling missing cache cells from stored answers.

    The refreshed cache is written as a new snapshot first and the profiles
    read that snapshot.
    """
    cache = write_refreshed_cache(spark, base_dir)
    return business_area_profiles(spark, base_dir, geo_cache=cache)


def id_list_profiles(spark: SparkSession, base_dir: str, extra: tuple[Column, ...] = ()) -> DataFrame:
    """All nine tag families (plus ``extra`` caller families) per exact id list."""
    rows = pr.with_families(
        ad_log(spark, base_dir), tg.FAMILIES,
        app_dict=load_app_dict(read_table(spark, base_dir, "app_dict_lines")),
        geo_cache=read_table(spark, base_dir, "geo_cache"), extra=extra)
    stops = load_stopwords(read_table(spark, base_dir, "stop_words"))
    return pr.id_list_profiles(rows, stops, always_tagged=True)


def tag_profiles_by_id_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full audience profile per exact id list."""
    return id_list_profiles(spark, base_dir)


def os_version_family() -> Column:
    """An example caller family: 'OV ' + the OS version, unless blank."""
    return F.array(F.when(not_blank("osversion"), F.concat(F.lit("OV "), F.col("osversion"))))


def custom_tagger_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per id list with a caller-supplied family (here the OS version) added."""
    return id_list_profiles(spark, base_dir, extra=(os_version_family(),))


def click_weighted_channel() -> Column:
    """An example weighted family: the channel tag, up for a click, unchanged by an impression, down for a request."""
    weight = F.when(F.col("requestmode") == 3, 1).when(F.col("requestmode") == 2, 0).otherwise(-1)
    return F.array(F.struct(tg.channel()[0].alias("tag"), weight.alias("weight")))


def weighted_tagger_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per id list with a caller's weighted tags added; a tag of both counts with both weights."""
    return id_list_profiles(spark, base_dir, extra=(click_weighted_channel(),))


def profile_by_primary_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-slot tag weights per device id, each row's tags credited to its first id."""
    return pr.primary_id_profiles(ad_log(spark, base_dir))


def _primary_id_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same for storing: one aggregation, in which every id leaves a row."""
    return pr.sum_entries(pr.primary_id_entries(ad_log(spark, base_dir), tg.ad_slot()), "user_id")


def profile_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each primary-id profile rendered as 'tag,weight,...' text."""
    entries = pr.profile_entries(_primary_id_sums(spark, base_dir), "user_id")
    return entries.select(F.col("user_key").alias("user_id"), "tags_text")


def profile_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rendered profiles by user id (a top-n, not a full sort)."""
    return profile_text(spark, base_dir).orderBy("user_id").limit(n)


def merged_identity_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-slot tag weights per resolved user (connected component of device ids)."""
    log = ad_log(spark, base_dir)
    components = identity_plans.components_of_log(log)
    return pr.component_profiles(log, components)


def open_store(spark: SparkSession, base_dir: str, store_path: str | None) -> str:
    """The path of the day-partitioned store at ``store_path``, which is made if need be.

    A store that does not exist yet (and, without ``store_path``, a new one in
    the job's folder) starts with the table folder's ``profile_store`` table.
    """
    path = store_path or path_join(run_dir(spark, "profile_store"), "store")
    if not path_exists(spark, path):
        sinks.import_profile_store(read_table(spark, base_dir, "profile_store"), path)
    return path


def _store_with(spark: SparkSession, base_dir: str, profiles: DataFrame, user: str,
                day: str, store_path: str | None) -> DataFrame:
    """The store after replacing ``day``'s version of every profile; other days stay."""
    path = open_store(spark, base_dir, store_path)
    sinks.write_profile_day(pr.profile_entries(profiles, user), path, day)
    return sinks.read_profile_store(spark, path)


def primary_id_profile_store(spark: SparkSession, base_dir: str, day: str = STORE_DAY,
                             store_path: str | None = None) -> DataFrame:
    """The profile store after storing ``day``'s primary-id profiles."""
    return _store_with(spark, base_dir, _primary_id_sums(spark, base_dir), "user_id", day,
                       store_path)


def component_profile_store(spark: SparkSession, base_dir: str, day: str = STORE_DAY,
                            store_path: str | None = None) -> DataFrame:
    """The profile store after storing ``day``'s merged per-component profiles."""
    return _store_with(spark, base_dir, merged_identity_profiles(spark, base_dir), "component",
                       day, store_path)


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

def rows_sql(cache: str = "geo_cache") -> str:
    return f"SELECT l.*, {duck.id_list('l')} AS ids FROM ({tag_plans.tagged_log_sql(cache)}) l"


_ROWS = rows_sql()


def _finish(entries: str, user: str) -> str:
    return f"""
SELECT {user}, tag, CAST(sum(weight) AS BIGINT) AS weight FROM ({entries}) e
GROUP BY {user}, tag
QUALIFY tag IS NOT NULL OR max(CASE WHEN tag IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY {user}) = 0"""


def tag_list_sql(families: Sequence[str]) -> str:
    return " || ".join(f"({tag_plans.FAMILY_SQL[f]})" for f in families)


def _id_list_sql(families: list[str], cache: str = "geo_cache") -> str:
    tag_list = tag_list_sql(families)
    rows = rows_sql(cache)
    entries = f"""
SELECT ids AS user_ids, unnest({tag_list}) AS tag, 1 AS weight FROM ({rows}) WHERE len(ids) > 0
UNION ALL SELECT ids, NULL, 0 FROM ({rows}) WHERE len(ids) > 0"""
    return _finish(entries, "user_ids")


BUSINESS_AREA_PROFILES_SQL = _id_list_sql(["business_area"])
BUSINESS_AREA_PROFILES_REFRESHED_SQL = _id_list_sql(["business_area"], GEO_CACHE_REFRESH_SQL)
CUSTOM_TAGGER_PROFILES_SQL = _id_list_sql(
    ["ad_slot", "app", "channel", "os", "network", "carrier", "keyword", "location", "business_area",
     "os_version"])
TAG_PROFILES_BY_ID_LIST_SQL = _id_list_sql(
    ["ad_slot", "app", "channel", "os", "network", "carrier", "keyword", "location", "business_area"])

WEIGHTED_TAGGER_PROFILES_SQL = f"""
SELECT user_ids, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
  SELECT user_ids, tag, weight FROM ({TAG_PROFILES_BY_ID_LIST_SQL})
  UNION ALL SELECT ids, 'CN ' || adplatformproviderid, CASE requestmode WHEN 3 THEN 1 WHEN 2 THEN 0 ELSE -1 END
  FROM ({_ROWS}) WHERE len(ids) > 0)
GROUP BY user_ids, tag"""

_PRIMARY_ENTRIES = f"""
SELECT ids[1] AS user_id, unnest({tag_plans.FAMILY_SQL['ad_slot']}) AS tag, 1 AS weight
FROM ({_ROWS}) WHERE len(ids) > 0
UNION ALL SELECT unnest(ids), NULL, 0 FROM ({_ROWS}) WHERE len(ids) > 0"""

PROFILE_BY_PRIMARY_ID_SQL = _finish(_PRIMARY_ENTRIES, "user_id")

PROFILE_TEXT_SQL = f"""
SELECT user_id, coalesce(string_agg(tag || ',' || weight, ',' ORDER BY tag)
                         FILTER (WHERE tag IS NOT NULL), '') AS tags_text
FROM ({PROFILE_BY_PRIMARY_ID_SQL}) GROUP BY user_id"""

PROFILE_PREVIEW_SQL = f"SELECT * FROM ({PROFILE_TEXT_SQL}) ORDER BY user_id LIMIT 10"

MERGED_IDENTITY_PROFILES_SQL = _finish(f"""
SELECT c.component, e.tag, e.weight FROM ({_PRIMARY_ENTRIES}) e
JOIN ({identity_plans.IDENTITY_COMPONENTS_SQL}) c ON c.id = e.user_id""", "component")


def store_sql(profiles: str, user: str, day: str = STORE_DAY) -> str:
    return f"""
SELECT DISTINCT user_key, day, tags, tags_text FROM profile_store WHERE day <> DATE '{day}'
UNION ALL
SELECT {user} AS user_key, DATE '{day}' AS day,
  coalesce(list({{'tag': tag, 'weight': weight}} ORDER BY tag) FILTER (WHERE tag IS NOT NULL),
           CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[])) AS tags,
  coalesce(string_agg(tag || ',' || weight, ',' ORDER BY tag) FILTER (WHERE tag IS NOT NULL), '') AS tags_text
FROM ({profiles}) GROUP BY {user}"""


PRIMARY_ID_PROFILE_STORE_SQL = store_sql(PROFILE_BY_PRIMARY_ID_SQL, "user_id")
COMPONENT_PROFILE_STORE_SQL = store_sql(MERGED_IDENTITY_PROFILES_SQL, "component")
