"""The nightly run, backfills, reach and people kept up to date."""

from __future__ import annotations

import datetime

import pytest

from bidlake.__main__ import main
from bidlake.operators import graph
from bidlake.plans import audience, identity, reports
from bidlake.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from bidlake.sources import sinks


def write_log(spark, path, rows: list[dict]) -> str:
    """A table folder at ``path`` with a log of made-up ``rows`` and empty lookup tables."""
    data = [tuple(row.get(c) for c in AD_LOG_COLUMNS) for row in rows]
    tables = {"ad_log": (data, AD_LOG_SCHEMA), "app_dict_lines": ([], "line_no bigint, value string"), "stop_words": ([], "word string, file string"),
              "geo_cache": ([], "geohash string, areas array<string>, updated_at timestamp"),
              "profile_store": ([("IM: old", datetime.date(2026, 1, day), [("t", 1)], "t,1") for day in (1, 2, 3)],
                                "user_key string, day date, tags array<struct<tag:string,weight:bigint>>, tags_text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_a_failed_nightly_run_goes_on_where_it_stopped(spark, sf001, tmp_path, monkeypatch):
    store, run = str(tmp_path / "store"), str(tmp_path / "run")
    build = lambda: audience.daily_audience_build(spark, sf001, day="2026-11-03", store_path=store, run_path=run)

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(audience.pr, "profile_entries", fail)
        with pytest.raises(RuntimeError):
            build()
    # The stages before the failure are not made again.
    with monkeypatch.context() as rest:
        rest.setattr(audience, "components_of_log", fail)
        rest.setattr(audience.geo, "refresh_cache", fail)
        rest.setattr(audience.ingest, "routed_lines", fail)
        first = sorted(map(tuple, build().collect()))
    # A finished run, and another run from the start, leave the same store.
    assert sorted(map(tuple, build().collect())) == first
    assert sorted(map(tuple, audience.daily_audience_build(spark, sf001, day="2026-11-03", store_path=store).collect())) == first
    assert {str(row[1]) for row in first} > {"2026-11-02", "2026-11-03"}


def test_backfill_replaces_the_days_of_the_log_each_on_its_own(spark, tmp_path):
    base = write_log(spark, tmp_path / "tables", [
        {"requestdate": "2026-01-01 10:00:00", "imei": "1", "mac": "m", "adspacetypename": "b"},
        {"requestdate": "2026/01/01 11:00:00", "imei": "1"},
        {"requestdate": "2026-01-02 10:00:00"},  # no id: the day is covered, but has no user
        {"requestdate": "2026-01/03", "imei": "9"}, {"requestdate": "2026-02-30", "imei": "9"}, {"requestdate": None, "imei": "9"},
    ])
    store = str(tmp_path / "store")
    after = audience.profile_store_backfill(spark, base, store_path=store)
    found = {(r.user_key, str(r.day)): {t.tag: t.weight for t in r.tags} for r in after.collect()}
    assert found.keys() == {("IM: 1", "2026-01-01"), ("MC: m", "2026-01-01"), ("IM: old", "2026-01-03")}
    assert found["MC: m", "2026-01-01"] == {}
    assert found["IM: 1", "2026-01-01"]["LN b"] == 1 and found["IM: 1", "2026-01-01"]["CN 0"] == 2
    again = audience.profile_store_backfill(spark, base, days=["2026-01-01", "2026-01-03"], store_path=store)
    assert {(r.user_key, str(r.day)) for r in again.collect()} == found.keys()


def test_reach_counts_people_not_devices(spark, tmp_path):
    shown = {"iseffective": 1, "requestmode": 2}
    base = write_log(spark, tmp_path / "tables", [
        {"imei": "1", "mac": "m"},  # links two devices, without an impression
        {"imei": "1", "adplatformproviderid": 7, **shown}, {"mac": "m", "adplatformproviderid": 7, **shown},
        {"imei": "2", "adplatformproviderid": 7, **shown}, {"imei": "2", "adplatformproviderid": 8, **shown},
        {"adplatformproviderid": 7, **shown}, {"adplatformproviderid": 9, **shown}, {"imei": "3", "adplatformproviderid": 9},
    ])
    found = {r[0]: tuple(r)[1:] for r in audience.channel_reach(spark, base).collect()}
    assert found == {7: (4, 3, 2, 1, 1.5), 8: (1, 1, 1, 0, 1.0), 9: (1, 0, 0, 0, 0.0)}


def test_segments_take_any_rules(spark):
    profiles = spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 1), ("b", "x", 2), ("c", "x", 5), ("c", "z", 1), ("d", None, 0)], "person string, tag string, weight bigint")
    segments = spark.createDataFrame(
        [("x3", {"x": 3}, None), ("no z", {"x": 2}, ["z", "z"]), ("both", {"x": 1, "y": 1}, []), ("nobody", {"w": 1}, []), ("no rule", {}, ["z"])],
        audience.SEGMENT_SCHEMA)
    found = {tuple(row) for row in audience.pr.in_segments(profiles, segments, "person").collect()}
    assert found == {("x3", "a"), ("x3", "c"), ("no z", "a"), ("no z", "b"), ("both", "a")}


def test_daily_reports_replace_only_the_days_run(spark, tmp_path):
    day = lambda n: {"requestdate": f"2026-01-0{n} 10:00:00", "requestmode": 1, "processnode": 1}
    first = write_log(spark, tmp_path / "first", [day(1), day(2), day(2), {"requestdate": "soon"}])
    second = write_log(spark, tmp_path / "second", [day(1), day(2), day(2), day(2)])
    path = str(tmp_path / "reports")
    reports.daily_reports_build(spark, first, table_path=path)
    after = reports.daily_reports_build(spark, second, days=["2026-01-02"], table_path=path)
    found = {(str(r.day), r.report): r.raw_requests for r in after.collect()}
    assert len(found) == 18
    assert {day: found[day, "os"] for day, _ in found} == {"2026-01-01": 1, "2026-01-02": 3, "None": 0}


def test_people_after_each_day_are_those_of_a_full_run(spark, odd, tmp_path, monkeypatch):
    changes = identity.identity_daily_update(spark, odd, run_path=str(tmp_path / "run"))
    found = changes.collect()
    rows = [(r.day, r.ids) for r in identity.ad_log(spark, odd).select(
        identity.log_day("requestdate").alias("day"), identity.ids.user_ids().alias("ids")).collect() if r.ids]
    group: dict[str, set[str]] = {}
    labels: dict[str, str] = {}
    expected = set()
    for day in sorted({day for day, _ in rows}, key=lambda d: (d is not None, d)):
        for own in (own for d, own in rows if d == day):
            joined = set(own).union(*(group.get(i, ()) for i in own))
            group |= dict.fromkeys(joined, joined)
        now = {i: min(members) for i, members in group.items()}
        expected |= {(day, i, labels.get(i), label) for i, label in now.items() if labels.get(i) != label}
        labels = now
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    # With the same folder nothing is made again.
    monkeypatch.setattr(graph, "extend_components", None)
    assert identity.identity_daily_update(spark, odd, run_path=str(tmp_path / "run")).count() == len(found)


def test_command_line_takes_the_day_and_the_store(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    main(["profiles.primary_id_profile_store", sf001, str(tmp_path / "out"), "--day", "2026-12-24", "--store", store])
    assert "2026-12-24" in {str(r.day) for r in sinks.read_profile_store(spark, store).select("day").distinct().collect()}
    with pytest.raises(SystemExit):
        main(["tags.all_tag_counts", sf001, str(tmp_path / "other"), "--day", "2026-12-24"])
