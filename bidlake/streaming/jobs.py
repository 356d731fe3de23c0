"""The streaming jobs and readers of their current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators import funnel as fn
from bidlake.operators import geo, geocode
from bidlake.operators.joins import sized_broadcast
from bidlake.operators import profiles as pr
from bidlake.operators import tags as tg
from bidlake.plans.ingest import read_ingested_log, read_rejected
from bidlake.schema import AD_LOG_SCHEMA, GEOCODE_RESPONSES_SCHEMA, LOG_LINES_SCHEMA
from bidlake.session import path_join, run_dir
from bidlake.sources import ingest, sinks
from bidlake.sources.tables import clean_log, read_table, table_path
from bidlake.streaming.common import latest_rows, paths, run_append_stream, run_update_stream, stream_parquet

LOCATION_KEYS = ["provincename", "cityname"]


# --- log ingest -------------------------------------------------------------

def run_log_ingest(lines: DataFrame, base: str) -> None:
    """Type a stream of raw log lines as they arrive; rejected lines go beside the log, with their reason.

    ``lines`` has a column ``value``, as from ``readStream.text``.  Each run
    takes the lines that are new since the last one and then stops.
    """
    log, checkpoint = paths(base)
    run_append_stream(ingest.routed_lines(lines), log, checkpoint, ["part"])


def ingested_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed log as of the last completed batch."""
    return read_ingested_log(spark, paths(base)[0])


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines rejected so far: ``value``, ``field_count``, ``reason``."""
    return read_rejected(spark, paths(base)[0])


def stream_log_ingest(spark: SparkSession, base_dir: str, base: str | None = None) -> DataFrame:
    """Ingest the raw log lines read as a stream; run again with the same ``base``, it takes new lines only."""
    base = base or run_dir(spark, "stream_log_ingest")
    run_log_ingest(stream_parquet(spark, table_path(base_dir, "ad_log_lines"), LOG_LINES_SCHEMA), base)
    return ingested_log(spark, base)


# --- location funnel --------------------------------------------------------

def location_funnel_stream(log_stream: DataFrame) -> DataFrame:
    """The streaming aggregate behind the live location funnel (measures only)."""
    return fn.funnel_measures(clean_log(log_stream), LOCATION_KEYS)


def run_location_funnel(spark: SparkSession, log_path: str, base: str,
                        max_files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, log_path, AD_LOG_SCHEMA, max_files_per_trigger)
    updates, checkpoint = paths(base)
    run_update_stream(location_funnel_stream(stream), updates, checkpoint)


def current_location_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The location funnel as of the last completed batch, with rates."""
    updates, _ = paths(base)
    schema = _measure_schema(LOCATION_KEYS)
    return fn.with_rates(latest_rows(spark, updates, schema, LOCATION_KEYS), LOCATION_KEYS)


def _measure_schema(keys: list[str]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField(m, T.LongType()) for m in fn.MEASURES[:7]]
    fields += [T.StructField(m, T.DoubleType()) for m in fn.MEASURES[7:]]
    fields.append(T.StructField("batch_id", T.LongType()))
    return T.StructType(fields)


def stream_location_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the province and city funnel current over the log read as a stream."""
    base = run_dir(spark, "stream_location_funnel")
    run_location_funnel(spark, table_path(base_dir, "ad_log"), base)
    return current_location_funnel(spark, base)


# --- primary-id profiles ----------------------------------------------------

def primary_id_profile_stream(log_stream: DataFrame) -> DataFrame:
    """Streaming sums per (user_id, tag); marker rows carry users without tags."""
    entries = pr.primary_id_entries(clean_log(log_stream), tg.ad_slot())
    return entries.groupBy("user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def run_primary_id_profiles(spark: SparkSession, log_path: str, base: str,
                            max_files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, log_path, AD_LOG_SCHEMA, max_files_per_trigger)
    updates, checkpoint = paths(base)
    run_update_stream(primary_id_profile_stream(stream), updates, checkpoint)


def current_primary_id_profiles(spark: SparkSession, base: str) -> DataFrame:
    updates, _ = paths(base)
    schema = "user_id string, tag string, weight bigint, batch_id bigint"
    latest = latest_rows(spark, updates, schema, ["user_id", "tag"])
    return pr.finish_profiles(latest, "user_id")


def stream_primary_id_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain primary-id ad-slot profiles over the log read as a stream."""
    base = run_dir(spark, "stream_primary_id_profiles")
    run_primary_id_profiles(spark, table_path(base_dir, "ad_log"), base)
    return current_primary_id_profiles(spark, base)


# --- geo cache --------------------------------------------------------------

def cache_update_stream(responses: DataFrame, needed: DataFrame) -> DataFrame:
    """Per needed cell, the winning answer so far (latest fetch, then larger id)."""
    answers = geocode.response_areas(responses).where("valid")
    located = geo.response_cells(answers).join(sized_broadcast(needed), "geohash", "left_semi")
    order = F.struct("fetched_at", "response_id")
    return located.groupBy("geohash").agg(
        F.max_by("areas", order).alias("areas"), F.max(order).alias("winner"))


def run_geo_cache_refresh(spark: SparkSession, responses_path: str, needed: DataFrame, base: str,
                          max_files_per_trigger: int | None = None) -> None:
    stream = stream_parquet(spark, responses_path, GEOCODE_RESPONSES_SCHEMA, max_files_per_trigger)
    updates, checkpoint = paths(base)
    run_update_stream(cache_update_stream(stream, needed), updates, checkpoint)


def current_geo_cache(spark: SparkSession, base: str, cache: DataFrame) -> DataFrame:
    """The base cache with every cell upserted so far."""
    updates, _ = paths(base)
    schema = ("geohash string, areas array<string>, "
              "winner struct<fetched_at:timestamp,response_id:bigint>, batch_id bigint")
    latest = latest_rows(spark, updates, schema, ["geohash"]).select(
        "geohash", "areas", F.col("winner.fetched_at").alias("updated_at"))
    return geo.merge_cache(cache.select("geohash", "areas", "updated_at"), latest)


def stream_geo_cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert geocoder answers arriving as a stream into the business-area cache.

    The needed cells come from the static log and cache; they are written
    once to the job's folder so every batch joins a stored table.
    """
    base = run_dir(spark, "stream_geo_cache_refresh")
    cache = read_table(spark, base_dir, "geo_cache")
    log = clean_log(read_table(spark, base_dir, "ad_log"))
    needed = sinks.write_snapshot(geo.needed_cells(geo.with_cell(log), cache),
                                  path_join(base, "needed_cells"))
    run_geo_cache_refresh(spark, table_path(base_dir, "geocode_responses"), needed, base)
    return current_geo_cache(spark, base, cache).select("geohash", "areas", "refreshed")
