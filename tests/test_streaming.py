"""Streaming jobs give the batch result, also across a stop and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.operators import funnel as fn
from bidlake.plans import geo as geo_plans
from bidlake.plans import ingest, profiles, reports
from bidlake.schema import AD_LOG_SCHEMA, GEOCODE_RESPONSES_SCHEMA
from bidlake.sources.tables import clean_log, read_table
from bidlake.streaming import jobs
from tests.oracle import spark_rows


def _split_into_files(spark, df, folder, parts):
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _same(a, b):
    key = repr
    return sorted(spark_rows(a), key=key) == sorted(spark_rows(b), key=key)


def test_location_funnel_survives_restart(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "ad_log")
    incoming = str(tmp_path / "incoming")
    _split_into_files(spark, log, incoming, 3)
    base = str(tmp_path / "job")
    # First run sees two of the three files, the restart the third as well.
    first_dir = str(tmp_path / "incoming_first")
    for i in range(2):
        spark.read.parquet(f"{incoming}/part{i}").write.mode("append").parquet(first_dir)
    jobs.run_location_funnel(spark, first_dir, base, max_files_per_trigger=1)
    spark.read.parquet(f"{incoming}/part2").write.mode("append").parquet(first_dir)
    jobs.run_location_funnel(spark, first_dir, base, max_files_per_trigger=1)
    jobs.run_location_funnel(spark, first_dir, base, max_files_per_trigger=1)  # nothing new
    got = jobs.current_location_funnel(spark, base)
    want = reports.location_report(spark, sf001)
    assert _same(got.select(*want.columns), want)


def test_primary_id_profiles_stream(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "ad_log")
    folder = str(tmp_path / "incoming")
    log.repartition(4).write.parquet(folder)
    base = str(tmp_path / "job")
    jobs.run_primary_id_profiles(spark, folder, base, max_files_per_trigger=2)
    got = jobs.current_primary_id_profiles(spark, base)
    assert _same(got, profiles.profile_by_primary_id(spark, sf001))


def test_geo_cache_stream_in_any_order(spark, sf001, tmp_path):
    from bidlake.operators import geo
    from bidlake.sources import sinks
    from bidlake.sources.tables import clean_log

    responses = read_table(spark, sf001, "geocode_responses")
    folder = str(tmp_path / "responses")
    # Answers arrive in three batches, newest third first: the result must
    # not depend on arrival order.
    ranked = responses.withColumn("_t", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("fetched_at").desc())))
    for t in (1, 2, 3):
        ranked.where(F.col("_t") == t).drop("_t").coalesce(1).write.mode("append").parquet(folder)
    cache = read_table(spark, sf001, "geo_cache")
    needed = sinks.write_snapshot(
        geo.needed_cells(geo.with_cell(clean_log(read_table(spark, sf001, "ad_log"))), cache),
        str(tmp_path / "needed"))
    base = str(tmp_path / "job")
    jobs.run_geo_cache_refresh(spark, folder, needed, base, max_files_per_trigger=1)
    got = jobs.current_geo_cache(spark, base, cache).select("geohash", "areas", "refreshed")
    want = geo_plans.refreshed_cache(spark, sf001).select("geohash", "areas", "refreshed")
    assert _same(got, want)


def test_schemas_are_declared():
    assert len(AD_LOG_SCHEMA.fields) == 85
    assert GEOCODE_RESPONSES_SCHEMA.startswith("response_id")


def test_compacted_log_reads_the_same(spark, sf001, tmp_path):
    from bidlake.streaming.common import compact, paths

    log = read_table(spark, sf001, "ad_log")
    folder = str(tmp_path / "incoming")
    log.repartition(3).write.parquet(folder)
    base = str(tmp_path / "job")
    jobs.run_location_funnel(spark, folder, base, max_files_per_trigger=1)
    before = jobs.current_location_funnel(spark, base)
    updates, _ = paths(base)
    assert compact(spark, updates, jobs._measure_schema(jobs.LOCATION_KEYS), jobs.LOCATION_KEYS) is not None
    extra = log.orderBy("sessionid").limit(50)
    extra.write.mode("append").parquet(folder)  # a later file arrives after compaction
    jobs.run_location_funnel(spark, folder, base, max_files_per_trigger=1)
    after = jobs.current_location_funnel(spark, base)
    want_after = fn.funnel_report(clean_log(log.unionByName(extra)), jobs.LOCATION_KEYS)
    assert _same(after.select(*want_after.columns), want_after)


def test_lines_are_ingested_once_across_a_stop_a_replay_and_a_restart(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "ad_log_lines")
    folder, base = tmp_path / "incoming", str(tmp_path / "job")
    halves = lines.randomSplit([0.5, 0.5], seed=3)

    def run():
        jobs.run_log_ingest(spark.readStream.text(str(folder)), base)

    halves[0].write.text(str(folder))
    run()
    run()  # nothing new
    halves[1].write.mode("append").text(str(folder))
    run()
    # A stop between writing a batch and noting it as done: the batch is written again.
    last = max((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    run()
    assert _same(jobs.ingested_log(spark, base), ingest.ingest_log(spark, sf001))
    assert _same(jobs.rejected_lines(spark, base), ingest.ingest_rejected_lines(spark, sf001))
