"""Geocoder answers of every shape, the service box, and the cache refresh."""

from __future__ import annotations

import datetime

import pytest

from bidlake.operators import geo, geocode
from tests.builders import log_rows

T0 = datetime.datetime(2026, 11, 1)

# Made-up geocoder answers covering the irregular shapes.
BODIES = {
    1: '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}',
    2: '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]}}}',
    3: '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"},{"id":"x"}]}}}',
    4: '{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
    5: '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}',
    6: '{"status":"1","regeocode":{}}',
    7: '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"',
    8: '{"status":"1","regeocode":[]}',
    9: ('{"status":"1","regeocode":{"pois":[{"id":"p1","businessarea":"A","type":"x;y"},'
        '{"id":"p2","businessarea":"A","type":"x"},[],{"id":"p3","businessarea":[],"type":"z;"},'
        '{"id":"p4","type":""}]}}'),
}


def _responses(spark):
    rows = [(k, "121.507412,31.240955", T0, v) for k, v in BODIES.items()]
    return spark.createDataFrame(rows, "response_id bigint, location string, fetched_at timestamp, body string")


def test_usable_and_areas(spark):
    got = {r.response_id: (r.usable, r.areas) for r in
           geocode.response_areas(_responses(spark)).select("response_id", "usable", "areas").collect()}
    assert got[1] == (True, ["A", "B"])
    assert got[2] == (True, [])
    assert got[3] == (True, ["A"])
    for unusable in (4, 5, 6, 7, 8):
        assert got[unusable] == (False, [])


def test_pois(spark):
    got = [(r.pos, r.poi_id, r.businessarea, r.type) for r in
           geocode.pois(_responses(spark)).where("response_id = 9").orderBy("pos").collect()]
    assert got == [(0, "p1", "A", "x;y"), (1, "p2", "A", "x"), (3, "p3", "[]", "z;"), (4, "p4", None, "")]


def test_box_edges_and_bad_coordinates(spark):
    rows = [{"long": "73", "lat": "3"}, {"long": "135.0", "lat": "54"}, {"long": " 116.3", "lat": "39.9"},
            {"long": "n/a", "lat": "39"}, {"long": "", "lat": ""}, {"long": "NaN", "lat": "40"},
            {"long": "10.4", "lat": "57.6"}, {"long": "inf", "lat": "40"}]
    got = [r.in_box for r in geo.with_cell(log_rows(spark, rows)).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_refresh_fills_missing_and_empty_cells_once(spark):
    log = log_rows(spark, [{"long": "121.507412", "lat": "31.240955"}, {"long": "73", "lat": "3"},
                           {"long": "135", "lat": "54"}])
    cache = spark.createDataFrame(
        [("wtw3sznz", [], T0), ("z1850n2h", ["Kept"], T0), ("elsewher", ["Far"], T0)],
        "geohash string, areas array<string>, updated_at timestamp")
    later = T0 + datetime.timedelta(days=1)
    answers = spark.createDataFrame(
        [(1, "121.507412,31.240955", T0, BODIES[1]), (2, "121.507412, 31.240955", later, BODIES[3]),
         (3, "135,54", later, BODIES[1])],
        "response_id bigint, location string, fetched_at timestamp, body string")
    parsed = geocode.response_areas(answers)
    first = geo.refresh_cache(log, cache, parsed)
    got = {r.geohash: (r.areas, r.refreshed) for r in first.collect()}
    assert got == {"wtw3sznz": (["A"], True), "z1850n2h": (["Kept"], False), "elsewher": (["Far"], False)}
    second = geo.refresh_cache(log, first.select("geohash", "areas", "updated_at"), parsed)
    assert {r.geohash: r.areas for r in second.collect()} == {k: v[0] for k, v in got.items()}


def test_cache_is_broadcast_in_the_tag_join(spark, sf01):
    from bidlake.plans.tags import tag_business_area_counts

    plan = tag_business_area_counts(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("body,valid,areas,pois", [
    # Made-up answers with a value of another type than usual.
    ('{"status":1,"regeocode":"{\\"pois\\":[{\\"id\\":\\"p\\"}]}"}', True, [], []),
    ('{"status":1,"regeocode":{"pois":["{\\"id\\":\\"p\\"}",{"id":"q"}]}}', True, [], ["q"]),
    ('{"status":1,"regeocode":{"addressComponent":{"businessAreas":["{\\"name\\":\\"A\\"}",{"name":"B"}]}}}', True, ["B"], []),
    ('{"status":1,"regeocode":{"pois":[{"id":"p"}]}} trailing', False, [], []),
    ('{"status":1,"regeocode":{"pois":[{"id":"p"}]}}]', False, [], []),
    ('{"status":1,"regeocode":{"pois":[{"id":"p"}]}}}', False, [], []),
    ('{"status":1},{"status":1}', False, [], []),
    ('{"status":1,"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]},"pois":[{"id":"p"}]}}', True, ["A"], ["p"]),
    ('{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},[]]},"pois":[{"id":"o","id":"p"},[],"x"]}}', True, ["A"], ["p"]),
    ('[{"status":1,"regeocode":{"pois":[{"id":"p"}]}}]', True, [], []),
    ('"OVER_LIMIT"', True, [], []),
    ("123", True, [], []),
    ("", False, [], []),
    (None, False, [], []),
])
def test_json_types_are_told_apart(spark, body, valid, areas, pois):
    responses = spark.createDataFrame([(1, body)], "response_id bigint, body string")
    row = geocode.response_areas(responses).first()
    assert (row.valid, row.areas) == (valid, areas)
    assert [r.poi_id for r in geocode.pois(responses).collect()] == pois
