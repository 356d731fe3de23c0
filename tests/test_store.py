"""The dated profile store: one day replaced, other days kept, reruns idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.plans import profiles
from bidlake.sources import sinks
from bidlake.sources.tables import read_table


def test_store_replaces_only_its_day(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    before = read_table(spark, sf001, "profile_store")
    after = profiles.primary_id_profile_store(spark, sf001, store_path=path)
    other_days = before.where(F.col("day") != F.lit(profiles.STORE_DAY).cast("date"))
    kept = after.where(F.col("day") != F.lit(profiles.STORE_DAY).cast("date"))
    assert kept.exceptAll(other_days.select(*kept.columns)).count() == 0
    assert other_days.select(*kept.columns).exceptAll(kept).count() == 0
    day_rows = after.where(F.col("day") == F.lit(profiles.STORE_DAY).cast("date"))
    assert day_rows.count() == day_rows.select("user_key").distinct().count()

    snapshot = sorted(map(tuple, after.collect()))
    entries = profiles.pr.profile_entries(profiles.profile_by_primary_id(spark, sf001), "user_id")
    sinks.write_profile_day(entries, path, profiles.STORE_DAY)
    assert sorted(map(tuple, sinks.read_profile_store(spark, path).collect())) == snapshot


def test_an_existing_store_gets_days_added(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    first = profiles.primary_id_profile_store(spark, sf001, store_path=path)
    first_rows = sorted(map(tuple, first.collect()))
    after = profiles.primary_id_profile_store(spark, sf001, day="2026-11-03", store_path=path)
    after_rows = sorted(map(tuple, after.collect()))
    added = [r for r in after_rows if str(r[1]) == "2026-11-03"]
    assert added
    assert [r for r in after_rows if str(r[1]) != "2026-11-03"] == first_rows
    again = profiles.primary_id_profile_store(spark, sf001, day="2026-11-03", store_path=path)
    assert sorted(map(tuple, again.collect())) == after_rows


def test_a_rerun_without_profiles_empties_only_its_day(spark, tmp_path):
    path = str(tmp_path / "store")
    entries = spark.createDataFrame([("IM: 1", [("LN t", 1)], "LN t,1")], "user_key string, tags array<struct<tag:string,weight:bigint>>, tags_text string")
    for day in ("2026-11-02", "2026-11-03"):
        sinks.write_profile_day(entries, path, day)
    sinks.write_profile_day(entries.limit(0), path, "2026-11-03")
    assert [str(r.day) for r in sinks.read_profile_store(spark, path).collect()] == ["2026-11-02"]


def test_stored_profiles_are_not_shuffled_again(spark, tmp_path):
    rows = [("IM: 1", [("LN t", 1)], "LN t,1"), ("IM: 2", [], ""), (None, None, None), ("IM: 1", [("LN t", 1)], "LN t,1")]
    made = str(tmp_path / "made")
    spark.createDataFrame(rows, "user_key string, tags array<struct<tag:string,weight:bigint>>, tags_text string").write.parquet(made)
    entries, path = spark.read.parquet(made), str(tmp_path / "store")
    context = spark.sparkContext
    context.setJobGroup("store", "one day's profiles")
    sinks.write_profile_day(entries, path, "2026-11-02")
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup("store")]
    assert [len(job.stageIds) for job in jobs] == [1]
    stored = sinks.read_profile_store(spark, path)
    assert {str(r.day) for r in stored.collect()} == {"2026-11-02"}
    assert stored.drop("day").exceptAll(entries).count() == 0 and stored.count() == 4
