"""Randomised properties: components and skew-safe joins against simple references."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bidlake.operators import graph
from bidlake.operators.joins import lookup_join
from tests.oracle import spark_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.text(alphabet="ab中😀 :", min_size=1, max_size=3)


def _reference_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@SETTINGS
@given(st.lists(st.tuples(ids, ids), min_size=1, max_size=40))
def test_string_components_match_union_find(spark, edges):
    # Python compares str by code point, as Spark compares strings in UTF-8 byte order.
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(df).collect()}
    assert got == _reference_components(edges)


@SETTINGS
@given(st.lists(st.sampled_from(["h", "h", "h", "a", "b", None, "x"]), min_size=1, max_size=60),
       st.sampled_from(["left", "inner", "left_semi", "left_anti"]))
def test_split_join_matches_plain_join(spark, keys, how):
    fact = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    dim = spark.createDataFrame([("h", 1), ("a", 2), ("c", 3)], "k string, v int")
    want = fact.join(dim, "k", how)
    got = lookup_join(fact, dim, "k", how, max_broadcast_rows=0, hot_key_rows=2)
    assert sorted(spark_rows(got.select(*want.columns)), key=repr) == sorted(spark_rows(want), key=repr)
