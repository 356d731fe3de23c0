"""People and their long-lived profiles: the nightly run, backfills, reach and history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.functions import log_day
from bidlake.operators import funnel, geo, geocode, lookalike
from bidlake.operators import identity as ids
from bidlake.operators import profiles as pr
from bidlake.operators import tags as tg
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.plans import duck
from bidlake.plans.geo import GEO_CACHE_REFRESH_SQL
from bidlake.plans.identity import IDENTITY_COMPONENTS_SQL, components_of_log
from bidlake.plans.ingest import INGEST_LOG_SQL
from bidlake.plans.profiles import open_store, rows_sql, store_sql, tag_list_sql
from bidlake.schema import AD_LOG_COLUMNS
from bidlake.session import ResumableRun, materialize, path_join, run_dir
from bidlake.sources import ingest, sinks
from bidlake.sources.tables import ad_log, read_table

AUDIENCE_DAY = "2026-11-09"


def _tagged(spark: SparkSession, base_dir: str, log: DataFrame, cache: DataFrame) -> DataFrame:
    """Rows of ``log`` with ids, with their tags of all nine families."""
    app_dict = load_app_dict(read_table(spark, base_dir, "app_dict_lines"))
    return pr.with_families(log, tg.FAMILIES, app_dict=app_dict, geo_cache=cache)


def _stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_stopwords(read_table(spark, base_dir, "stop_words"))


def _merged(spark: SparkSession, base_dir: str, log: DataFrame, cache: DataFrame, people: DataFrame) -> DataFrame:
    """``(component, tag, weight)`` of every person, all nine families summed.

    Every row has tags, so every person appears without a marker.
    """
    entries = pr.credited_entries(_tagged(spark, base_dir, log, cache), _stop_words(spark, base_dir), markers=False)
    return pr.sum_entries(pr.component_entries(entries, people), "component")


def daily_audience_build(spark: SparkSession, base_dir: str, day: str = AUDIENCE_DAY, store_path: str | None = None,
                         run_path: str | None = None) -> DataFrame:
    """The nightly run: raw log lines to one profile per person, stored as ``day``'s version.

    Its stages are written to ``run_path``: the typed log (with the rejected
    lines beside it), the business-area cache refreshed for its positions, the
    people that its device ids resolve to, and their profiles.  A run that
    failed goes on after its last finished stage when started again with the
    same ``run_path``.  Only then is the day replaced in the store, all at
    once; other days stay, and a rerun gives the same store.
    """
    run = ResumableRun(spark, run_path or run_dir(spark, "daily_audience"))
    routed = run.stage("lines", lambda: ingest.routed_lines(read_table(spark, base_dir, "ad_log_lines")), ["part"])
    log = routed.where(F.col("part") == ingest.PART_LOG).select(*AD_LOG_COLUMNS)
    cache = run.stage("geo_cache", lambda: geo.refresh_cache(
        log, read_table(spark, base_dir, "geo_cache"), geocode.response_areas(read_table(spark, base_dir, "geocode_responses"))))
    people = run.stage("people", lambda: components_of_log(log))

    made = run.stage("profiles", lambda: pr.profile_entries(_merged(spark, base_dir, log, cache, people), "component"))
    store = open_store(spark, base_dir, store_path)
    sinks.write_profile_day(made, store, day)
    return sinks.read_profile_store(spark, store)


def profile_store_backfill(spark: SparkSession, base_dir: str, days: Iterable[str] | None = None, store_path: str | None = None,
                           run_path: str | None = None) -> DataFrame:
    """The store after giving every day of the log (or each of ``days`` that it covers) its own version.

    A row belongs to the day its request time starts with; rows without a
    date take no part.  Every id of a day's rows is a user, and a row's tags,
    all nine families, go to its first id.  One pass over the log makes the
    profiles of all days; then each day is replaced on its own, also by
    nothing, where no row of a day has an id.  A run that failed goes on with
    the same ``run_path``; running it again changes nothing.
    """
    log = ad_log(spark, base_dir).withColumn("day", log_day("requestdate")).where(F.col("day").isNotNull())
    if days is not None:
        log = log.where(F.col("day").isin([F.lit(day).cast("date") for day in days]))
    run = ResumableRun(spark, run_path or run_dir(spark, "profile_backfill"))

    def profiles() -> DataFrame:
        rows = _tagged(spark, base_dir, log, read_table(spark, base_dir, "geo_cache"))
        entries = pr.credited_entries(rows, _stop_words(spark, base_dir), keep=["day"])
        return pr.profile_entries(pr.sum_entries(entries, "day", "user_id"), "user_id", "day")

    covered = run.stage("days", lambda: log.select("day").distinct())
    made = run.stage("profiles", profiles, ["day"])
    store = open_store(spark, base_dir, store_path)
    for row in covered.orderBy("day").collect():  # a row for each day that the log covers
        sinks.write_profile_day(made.where(F.col("day") == F.lit(row.day)), store, row.day.isoformat())
    return sinks.read_profile_store(spark, store)


# Example segments: people on Android who saw video slots, and on iOS who saw interstitials but no splash screen.
SEGMENTS = [
    ("android_video", {"1 Android D00010001": 2, "LN 视频": 2}, []),
    ("ios_no_splash", {"2 IOS D00010002": 1, "LN 插屏": 1}, ["LN 开屏"]),
]
SEGMENT_SCHEMA = "segment string, needed map<string,bigint>, barred array<string>"


def audience_export(spark: SparkSession, base_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """The devices to target: ``(segment, user_id, person)`` of everyone whose merged profile meets a segment's rules.

    ``segments`` holds ``(segment, needed, barred)``, see ``profiles.in_segments``.
    """
    segments = segments if segments is not None else spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)
    log = ad_log(spark, base_dir)
    people = materialize(components_of_log(log), path_join(run_dir(spark, "audience_export"), "people"))
    merged = _merged(spark, base_dir, log, read_table(spark, base_dir, "geo_cache"), people)
    found = pr.in_segments(merged, segments, "component")
    return found.join(people, "component").select("segment", F.col("id").alias("user_id"), F.col("component").alias("person"))


def lookalike_audience(spark: SparkSession, base_dir: str, run_path: str | None = None) -> DataFrame:
    """Every person with ``score``, how much they resemble the people who clicked (``seed``), to find new customers.

    Profiles leave out the rows of clicks, which would give the seeds away.
    The stages are written to ``run_path``; among them is ``ranking``, the
    share of pairs ranked right among people left out of learning (null where
    too few people are left out to tell).  A run that failed goes on with the
    same ``run_path``.
    """
    log = ad_log(spark, base_dir)
    run = ResumableRun(spark, run_path or run_dir(spark, "lookalike_audience"))
    people = run.stage("people", lambda: components_of_log(log))

    def profiles() -> DataFrame:
        shown = _merged(spark, base_dir, log.where(F.col("requestmode") != 3), read_table(spark, base_dir, "geo_cache"), people)
        clicked = log.where(funnel.exposure_flags()["clicks"]).select(ids.primary_user_id().alias("id")).distinct()
        seeds = people.join(clicked, "id", "left_semi").select("component").distinct().withColumn("seed", F.lit(True))
        made = pr.profile_entries(shown, "component").withColumnRenamed("user_key", "component").join(seeds, "component", "left")
        return lookalike.with_terms(made.select("component", "tags", F.coalesce("seed", F.lit(False)).alias("seed"))).drop("tags")

    made = run.stage("profiles", profiles)
    run.stage("ranking", lambda: spark.createDataFrame([(lookalike.held_out_ranking(made, "component"),)], "ranked_right double"))
    return lookalike.with_scores(made, lookalike.learn(made)).select(F.col("component").alias("person"), "seed", "score")


def channel_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad platform: impressions, the people who saw them, and those who saw ads nowhere else.

    People are resolved over the whole log.  Impressions are counted per
    platform and id, then per platform and person, so neither a busy device
    nor a large person gathers log rows in one task.
    """
    log = ad_log(spark, base_dir)
    platform = "adplatformproviderid"
    seen = log.where(funnel.exposure_flags()["impressions"]).groupBy(platform, ids.primary_user_id().alias("id")).agg(F.count(F.lit(1)).alias("n"))
    persons = seen.join(components_of_log(log), "id", "left").groupBy(platform, "component").agg(F.sum("n").alias("n"))
    persons = persons.withColumn("platforms", F.count(F.lit(1)).over(Window.partitionBy("component")))
    known = F.col("component").isNotNull()
    reach = persons.groupBy(platform).agg(
        F.sum("n").alias("impressions"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("identified"),
        F.count_if(known).alias("people"), F.count_if(known & (F.col("platforms") == 1)).alias("exclusive_people"))
    frequency = F.when(F.col("people") > 0, F.col("identified") / F.col("people")).otherwise(0.0)
    return reach.withColumn("frequency", frequency)


def long_term_profiles(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Every stored day of a user as one profile: per tag its weight, days, and when it was first and last seen.

    A user without tags on any day has one row without a tag.  Reads the store
    at ``store_path``, else the table folder's.
    """
    store = sinks.read_profile_store(spark, store_path) if store_path else read_table(spark, base_dir, "profile_store")
    named = F.filter("tags", lambda t: t.isNotNull() & t["tag"].isNotNull())
    # A list without tags leaves one entry, without a tag.
    entries = store.select("user_key", "day", F.inline_outer(named))
    day = F.when(F.col("tag").isNotNull(), F.col("day"))
    found = entries.groupBy("user_key", "tag").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"), F.count_distinct(day).alias("days"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    tagged = F.max(F.col("tag").isNotNull()).over(Window.partitionBy("user_key"))
    return found.withColumn("tagged", tagged).where(F.col("tag").isNotNull() | ~F.col("tagged")).drop("tagged")


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_ALL_TAGS = tag_list_sql(tg.FAMILIES)

DAILY_AUDIENCE_SQL = f"""
WITH ad_log AS MATERIALIZED ({INGEST_LOG_SQL}), people AS MATERIALIZED ({IDENTITY_COMPONENTS_SQL}),
entries AS (SELECT ids[1] AS id, unnest({_ALL_TAGS}) AS tag FROM ({rows_sql(GEO_CACHE_REFRESH_SQL)}) WHERE len(ids) > 0),
sums AS (SELECT component, tag, CAST(count(*) AS BIGINT) AS weight FROM entries JOIN people USING (id) GROUP BY ALL)
{store_sql("SELECT * FROM sums", "component", AUDIENCE_DAY)}"""

PROFILE_STORE_BACKFILL_SQL = f"""
WITH dated AS MATERIALIZED (SELECT *, {duck.log_day()} AS log_day FROM ({rows_sql()})),
entries AS (
  SELECT log_day, ids[1] AS user_id, unnest({_ALL_TAGS}) AS tag FROM dated WHERE log_day IS NOT NULL AND len(ids) > 0
  UNION ALL SELECT log_day, unnest(ids), NULL FROM dated WHERE log_day IS NOT NULL),
sums AS (SELECT log_day, user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM entries GROUP BY ALL)
SELECT user_key, day, tags, tags_text FROM profile_store WHERE day NOT IN (SELECT log_day FROM dated WHERE log_day IS NOT NULL)
UNION ALL
SELECT user_id, log_day, coalesce(list({{'tag': tag, 'weight': weight}} ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []),
  coalesce(string_agg(tag || ',' || weight, ',' ORDER BY tag) FILTER (WHERE tag IS NOT NULL), '')
FROM sums GROUP BY user_id, log_day"""

AUDIENCE_EXPORT_SQL = f"""
WITH people AS MATERIALIZED ({IDENTITY_COMPONENTS_SQL}),
entries AS (SELECT ids[1] AS id, unnest({_ALL_TAGS}) AS tag FROM ({rows_sql()}) WHERE len(ids) > 0),
has AS (SELECT component, count_if(tag = '1 Android D00010001') AS android, count_if(tag = 'LN 视频') AS video,
               count_if(tag = '2 IOS D00010002') AS ios, count_if(tag = 'LN 插屏') AS interstitial, count_if(tag = 'LN 开屏') AS splash
        FROM entries JOIN people USING (id) GROUP BY component)
SELECT 'android_video' AS segment, id AS user_id, component AS person FROM has JOIN people USING (component) WHERE android >= 2 AND video >= 2
UNION ALL SELECT 'ios_no_splash', id, component FROM has JOIN people USING (component) WHERE ios >= 1 AND interstitial >= 1 AND splash = 0"""

CHANNEL_REACH_SQL = f"""
WITH seen AS (
  SELECT adplatformproviderid, component FROM (
    SELECT adplatformproviderid, {duck.id_list('l')}[1] AS id FROM ({duck.CLEAN_LOG}) l WHERE iseffective = 1 AND requestmode = 2)
  LEFT JOIN ({IDENTITY_COMPONENTS_SQL}) USING (id)),
single AS (SELECT component FROM seen GROUP BY component HAVING count(DISTINCT adplatformproviderid) = 1)
SELECT adplatformproviderid, CAST(count(*) AS BIGINT) AS impressions, CAST(count(component) AS BIGINT) AS identified,
       CAST(count(DISTINCT component) AS BIGINT) AS people,
       CAST(count(DISTINCT component) FILTER (WHERE component IN (SELECT component FROM single)) AS BIGINT) AS exclusive_people,
       coalesce(count(component) / nullif(count(DISTINCT component), 0), 0.0) AS frequency
FROM seen GROUP BY adplatformproviderid"""

LONG_TERM_PROFILES_SQL = """
WITH entries AS (
  SELECT user_key, day, t.tag AS tag, coalesce(t.weight, 0) AS weight
  FROM (SELECT user_key, day, unnest(tags) AS t FROM profile_store) WHERE t IS NOT NULL AND t.tag IS NOT NULL)
SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight, CAST(count(DISTINCT day) AS BIGINT) AS days,
       min(day) AS first_day, max(day) AS last_day
FROM entries GROUP BY user_key, tag
UNION ALL
SELECT DISTINCT user_key, NULL, 0, 0, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM profile_store
WHERE user_key NOT IN (SELECT user_key FROM entries)"""
