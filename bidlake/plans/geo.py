"""Positions and business areas: box and cell counts, geocoder answers, the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions import java_split
from bidlake.operators import geo, geocode
from bidlake.plans import duck
from bidlake.session import run_dir
from bidlake.sources import sinks, text
from bidlake.sources.tables import ad_log, read_table


def geo_box_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inside and outside the service box per province and city."""
    return geo.box_counts(ad_log(spark, base_dir), ["provincename", "cityname"])


def geohash_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box rows per 8-character geohash cell."""
    return geo.cell_counts(ad_log(spark, base_dir))


def geocode_response_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable stored geocoder answers."""
    responses = read_table(spark, base_dir, "geocode_responses")
    return geocode.usable_responses(responses).select("response_id", "location", "fetched_at")


def response_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area names of every stored answer ([] when unusable or none)."""
    responses = read_table(spark, base_dir, "geocode_responses")
    return geocode.response_areas(responses).select("response_id", "areas")


def response_pois(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points of interest of usable answers, one row per POI."""
    return geocode.pois(read_table(spark, base_dir, "geocode_responses"))


def poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """POIs per business area within each answer."""
    pois = response_pois(spark, base_dir)
    return pois.groupBy("response_id", "businessarea").agg(F.count(F.lit(1)).alias("count"))


def poi_area_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """POIs per business area over all answers."""
    pois = response_pois(spark, base_dir)
    return pois.groupBy("businessarea").agg(F.count(F.lit(1)).alias("count"))


def poi_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts of each POI's ';'-separated category path, counted within each answer."""
    pois = response_pois(spark, base_dir).where(F.col("type").isNotNull())
    parts = pois.select("response_id", F.explode(java_split("type", ";")).alias("type"))
    return parts.groupBy("response_id", "type").agg(F.count(F.lit(1)).alias("count"))


def refreshed_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed business-area cache (not yet written)."""
    answers = geocode.response_areas(read_table(spark, base_dir, "geocode_responses"))
    return geo.refresh_cache(ad_log(spark, base_dir), read_table(spark, base_dir, "geo_cache"),
                             answers)


def write_refreshed_cache(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the refreshed cache as a new snapshot and return it, read back."""
    path = out_path or run_dir(spark, "geo_cache")
    return sinks.write_snapshot(refreshed_cache(spark, base_dir), path)


def geo_cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing or empty cache cells from stored answers; the new cache as written."""
    return write_refreshed_cache(spark, base_dir).select("geohash", "areas", "refreshed")


def geocode_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The positions to ask the geocoder for next: cells with traffic that stored answers leave without areas."""
    return geo.unanswered_cells(geo.with_cell(ad_log(spark, base_dir)), write_refreshed_cache(spark, base_dir))


def rebuild_geo_cache(spark: SparkSession, answers_path: str, out_path: str | None = None) -> DataFrame:
    """Rebuild a lost business-area cache from archived answer files, as a new snapshot."""
    answers = geocode.response_areas(text.read_geocode_answers(spark, answers_path))
    return sinks.write_snapshot(geo.rebuild_cache(answers), out_path or run_dir(spark, "geo_cache"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

GEO_BOX_COUNTS_SQL = f"""
SELECT provincename, cityname, CAST(count_if(in_box) AS BIGINT) AS in_box,
       CAST(count_if(NOT in_box) AS BIGINT) AS out_box
FROM {duck.CELLS} GROUP BY provincename, cityname"""

GEOHASH_CELL_COUNTS_SQL = f"""
SELECT geohash, CAST(count(*) AS BIGINT) AS rows FROM {duck.CELLS} WHERE in_box GROUP BY geohash"""

# Every response with its usability and parsed parts.
_PARSED = """
SELECT response_id, location, fetched_at, j AS body, j IS NOT NULL AS valid,
  coalesce(TRY_CAST(j->>'status' AS INTEGER) <> 0
    AND json_type(j->'regeocode') = 'OBJECT' AND len(json_keys(j->'regeocode')) > 0, false) AS usable
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM geocode_responses)"""

RESPONSE_AREAS_SQL = f"""
SELECT response_id, location, fetched_at, valid, usable, CASE WHEN usable THEN coalesce(list_transform(
    list_filter(TRY_CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]),
      lambda e: json_type(e) = 'OBJECT' AND (e->>'name') IS NOT NULL),
    lambda e: e->>'name'), CAST([] AS VARCHAR[])) ELSE CAST([] AS VARCHAR[]) END AS areas
FROM ({_PARSED})"""

GEOCODE_RESPONSE_SCAN_SQL = f"SELECT response_id, location, fetched_at FROM ({_PARSED}) WHERE usable"

RESPONSE_BUSINESS_AREAS_SQL = f"SELECT response_id, areas FROM ({RESPONSE_AREAS_SQL})"

RESPONSE_POIS_SQL = f"""
SELECT response_id, CAST(pos - 1 AS INTEGER) AS pos, e->>'id' AS poi_id,
       e->>'businessarea' AS businessarea, e->>'type' AS type
FROM (SELECT response_id, unnest(p) AS e, generate_subscripts(p, 1) AS pos FROM (
  SELECT response_id, TRY_CAST(json_extract(body, '$.regeocode.pois') AS JSON[]) AS p
  FROM ({_PARSED}) WHERE usable))
WHERE json_type(e) = 'OBJECT'"""

POI_AREA_COUNTS_SQL = f"""
SELECT response_id, businessarea, CAST(count(*) AS BIGINT) AS count
FROM ({RESPONSE_POIS_SQL}) GROUP BY response_id, businessarea"""

POI_AREA_TOTALS_SQL = f"""
SELECT businessarea, CAST(count(*) AS BIGINT) AS count FROM ({RESPONSE_POIS_SQL}) GROUP BY businessarea"""

POI_TYPE_COUNTS_SQL = f"""
SELECT response_id, type, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT response_id, unnest(CASE WHEN type = '' THEN [''] WHEN regexp_replace(type, ';+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(type, ';+$', ''), ';') END) AS type
  FROM ({RESPONSE_POIS_SQL}) WHERE type IS NOT NULL)
GROUP BY response_id, type"""

GEO_CACHE_REFRESH_SQL = f"""
WITH needed AS (
  SELECT DISTINCT geohash FROM {duck.CELLS} l WHERE in_box
    AND geohash NOT IN (SELECT geohash FROM geo_cache WHERE areas IS NULL OR len(areas) > 0)),
answers AS (
  SELECT *, {duck.geohash_text('code')} AS geohash FROM (
    SELECT a.*, {duck.geohash_code(duck.java_double("split_part(location, ',', 1)"),
                                   duck.java_double("split_part(location, ',', 2)"))} AS code
    FROM ({RESPONSE_AREAS_SQL}) a WHERE valid)),
resolved AS (
  SELECT geohash, arg_max(areas, (fetched_at, response_id)) AS areas
  FROM answers WHERE geohash IN (SELECT geohash FROM needed) GROUP BY geohash)
SELECT coalesce(r.geohash, c.geohash) AS geohash,
       CASE WHEN r.geohash IS NOT NULL THEN r.areas ELSE c.areas END AS areas,
       r.geohash IS NOT NULL AS refreshed
FROM geo_cache c FULL OUTER JOIN resolved r ON c.geohash = r.geohash"""


# Any position in the cell will do; this takes the smallest text, as the job does.
GEOCODE_WORKLIST_SQL = f"""
SELECT geohash, min("long" || ',' || lat) AS location, CAST(count(*) AS BIGINT) AS rows FROM {duck.CELLS}
WHERE in_box AND geohash NOT IN (SELECT geohash FROM ({GEO_CACHE_REFRESH_SQL}) WHERE len(areas) > 0)
GROUP BY geohash"""
