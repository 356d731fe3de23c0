"""lookup_join gives the plain join's rows on every path: broadcast, hot-key split, shuffle."""

from __future__ import annotations

import pytest

from bidlake.operators.joins import fits_broadcast, lookup_join
from tests.oracle import spark_rows


def _fact(spark):
    # A made-up fact table: key 'hot' holds most rows, some keys are null or missing.
    rows = [("hot", i) for i in range(60)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4), (None, 5)]
    return spark.createDataFrame(rows, "k string, x int")


def _dim(spark):
    return spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B"), ("c", "C")], "k string, name string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows,hot_rows", [(1_000_000, 1_000_000), (0, 10), (0, 1_000_000)])
def test_paths_agree(spark, how, broadcast_rows, hot_rows):
    fact, dim = _fact(spark), _dim(spark)
    want = fact.join(dim, "k", how)
    got = lookup_join(fact, dim, "k", how, max_broadcast_rows=broadcast_rows, hot_key_rows=hot_rows)
    assert sorted(spark_rows(got.select(*want.columns)), key=repr) == sorted(spark_rows(want), key=repr)


def test_byte_bound_stops_a_broadcast(spark):
    fact = _fact(spark)
    # Four rows, but one of them carries a long made-up name.
    dim = spark.createDataFrame([("hot", "H" * 5000), ("a", "A"), ("b", "B"), ("c", "C")],
                                "k string, name string")
    assert fits_broadcast(dim, max_rows=10, max_bytes=100_000)
    assert not fits_broadcast(dim, max_rows=10, max_bytes=1_000)
    assert not fits_broadcast(dim, max_rows=3, max_bytes=100_000)
    assert fits_broadcast(dim.limit(0), max_rows=0, max_bytes=0)
    got = lookup_join(fact, dim, "k", "left", max_broadcast_bytes=1_000)
    assert "Broadcast" not in got._jdf.queryExecution().optimizedPlan().toString()
    want = fact.join(dim, "k", "left")
    assert sorted(spark_rows(got.select(*want.columns)), key=repr) == sorted(spark_rows(want), key=repr)
