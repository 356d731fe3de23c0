"""Device ids, identity merging and connected components."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidlake.operators import graph, joins
from bidlake.operators import identity as ids
from bidlake.operators import profiles as pr
from bidlake.operators import tags as tg
from tests.builders import log_rows

# Five made-up rows, each with the single ad-slot tag 'LN t'.
ROWS = [{"imei": "1"}, {"imei": "1", "mac": "2"}, {"mac": "2", "idfa": "3"}, {"imei": "Aa"}, {"imei": "BB"}]


def _log(spark):
    return log_rows(spark, [{**r, "adspacetypename": "t"} for r in ROWS])


def test_id_order_and_blanks(spark):
    log = log_rows(spark, [{"idfa": "f", "imei": " ", "mac": "m\t", "imeimd5": "x", "androidid": "　"}])
    assert log.select(ids.user_ids()).first()[0] == ["MC: m\t", "ID: f", "IMM: x"]


def test_profiles_per_id_list(spark):
    rows = pr.with_families(_log(spark), ["ad_slot"])
    got = {tuple(r.user_ids): r.weight for r in pr.id_list_profiles(rows, None).collect()}
    assert got == {("IM: 1",): 1, ("IM: 1", "MC: 2"): 1, ("MC: 2", "ID: 3"): 1, ("IM: Aa",): 1, ("IM: BB",): 1}


def test_profiles_per_primary_id(spark):
    got = {r.user_id: (r.tag, r.weight) for r in pr.primary_id_profiles(_log(spark)).collect()}
    assert got == {"IM: 1": ("LN t", 2), "MC: 2": ("LN t", 1), "IM: Aa": ("LN t", 1),
                   "IM: BB": ("LN t", 1), "ID: 3": (None, 0)}


def test_profiles_per_component(spark):
    log = _log(spark)
    components = graph.connected_components(ids.identity_edges(log))
    got = {r.component: (r.tag, r.weight) for r in pr.component_profiles(log, components).collect()}
    assert got == {"ID: 3": ("LN t", 3), "IM: Aa": ("LN t", 1), "IM: BB": ("LN t", 1)}


def test_profile_text(spark):
    log = log_rows(spark, [{"imei": "1", "adspacetype": 3, "adspacetypename": "横幅"},
                           {"imei": "1", "adspacetype": 3, "adspacetypename": "横幅", "mac": "2"}])
    entries = {r.user_key: r.tags_text for r in pr.profile_entries(pr.primary_id_profiles(log), "user_id").collect()}
    assert entries == {"IM: 1": "LC03,2,LN 横幅,2", "MC: 2": ""}


def test_components_and_members_of_a_small_graph(spark):
    # Made up: a ring with a tail, a pair joined twice, a vertex with a loop, and an end without a row.
    vertices = spark.createDataFrame(
        [(i, f"user {i}", 20 + i) for i in (10, 11, 12, 13, 14, 30, 31, 50, 70)], "id bigint, name string, age int")
    edges = spark.createDataFrame(
        [(12, 10), (10, 11), (11, 12), (13, 12), (13, 14), (31, 30), (30, 31), (50, 50), (70, 71)], "src bigint, dst bigint")
    components = graph.connected_components(edges, vertices)
    assert {r.id: r.component for r in components.collect()} == {
        10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 30: 30, 31: 30, 50: 50, 70: 70, 71: 70}
    members = {r.component: [m.id for m in r.members] for r in graph.component_members(components, vertices).collect()}
    assert members == {10: [10, 11, 12, 13, 14], 30: [30, 31], 50: [50], 70: [70]}


def _union_find(n_edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in n_edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    expected = _union_find(edges)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in graph.connected_components(df).collect()}
    assert got == expected


def test_long_chain_and_hub(spark):
    chain = [(i + 1, i) for i in range(1, 1000)]  # reversed direction on purpose
    hub = [(5000, 5001 + i) for i in range(200)]
    df = spark.createDataFrame(chain + hub, "src bigint, dst bigint")
    star, rounds = graph.component_edges(df)
    labels = {r.u: r.v for r in star.collect()}
    assert set(labels.values()) == {1, 5000}
    assert len(labels) == 998 + 1 + 200
    assert rounds < 20


def test_string_ids_compare_in_code_point_order(spark):
    df = spark.createDataFrame([("IM: b", "ID: z"), ("ID: z", "AD: 中")], "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(df).collect()}
    assert set(got.values()) == {"AD: 中"}


def test_empty_graph(spark):
    df = spark.createDataFrame([], "src bigint, dst bigint")
    assert graph.connected_components(df).count() == 0


def test_device_id_counts_keep_case(spark):
    log = log_rows(spark, [{"mac": "aa"}, {"mac": "AA"}, {"mac": "aa", "macmd5": "aa"}])
    got = {r.user_id: (r.id_type, r.rows) for r in ids.device_id_counts(log).collect()}
    assert got == {"MC: aa": ("MC", 2), "MC: AA": ("MC", 1), "MCM: aa": ("MCM", 1)}


def test_tag_weight_is_preserved_by_merging(spark, sf01):
    from bidlake.sources.tables import ad_log
    from bidlake.plans.identity import components_of_log

    log = ad_log(spark, sf01)
    per_id = pr.primary_id_profiles(log).agg(F.sum("weight")).first()[0]
    merged = pr.component_profiles(log, components_of_log(log)).agg(F.sum("weight")).first()[0]
    emitted = log.where(F.size(ids.user_ids()) > 0).select(F.explode(tg.ad_slot())).count()
    assert per_id == merged == emitted


def test_every_round_splits_the_hubs_it_meets(spark, monkeypatch):
    # A made-up hub whose id is the largest: after a round, the smallest leaf is the hub.
    df = spark.createDataFrame([(1000, i) for i in range(1, 300)] + [(2000 + i, 2001 + i) for i in range(5)], "src bigint, dst bigint")
    found, hot_keys = [], joins.hot_keys

    def recorded(*args):
        hot = hot_keys(*args)
        found.append([row[0] for row in hot.collect()])
        return hot

    monkeypatch.setattr(joins, "hot_keys", recorded)
    star, _ = graph.component_edges(df, max_broadcast_rows=0, hot_degree=10)
    labels = {r.u: r.v for r in star.collect()}
    assert set(labels.values()) == {1, 2000} and len(labels) == 299 + 5
    assert found[:3] == [[], [1000], [1]]


def test_people_of_a_large_day_are_not_sent_through_the_driver(spark, monkeypatch):
    # 30,000 made-up people of two ids; on the second day each is joined to a smaller id.
    plans, materialize = [], graph.materialize

    def recorded(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, path)

    monkeypatch.setattr(graph, "materialize", recorded)
    first_day = spark.range(30_000).select((F.col("id") * 3 + 1).alias("src"), (F.col("id") * 3 + 2).alias("dst"))
    labels = graph.extend_components(None, first_day).select("id", "component")
    people = graph.extend_components(labels, first_day.select("src", (F.col("src") - 1).alias("dst")))
    right = (F.col("component") == F.col("id") - F.col("id") % 3).cast("int")
    assert tuple(people.agg(F.count("id"), F.sum(right), F.count("previous")).first()) == (90_000, 90_000, 60_000)
    plans.append(people._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 4
    assert not [plan for plan in plans if "Broadcast" in plan]


@pytest.mark.parametrize("edges,expected", [
    ([], True),
    ([(2, 1), (3, 1), (9, 7)], True),          # two stars around their roots
    ([(3, 1), (3, 2)], False),                 # vertex 3 has two parents
    ([(2, 1), (3, 2)], False),                 # parent 2 has a parent itself
    ([(5, 4), (6, 4), (4, 1)], False),         # root of one star hangs below another vertex
])
def test_star_forest_check(spark, edges, expected):
    e = spark.createDataFrame(edges, "u long, v long")
    assert graph.is_star_forest(e) is expected
