"""Largest inner products against brute force, with ties, repeated rows and vectors that take no part."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlake.llm import exact_search, shards


def brute_force(rows: list[tuple], k: int) -> dict[int, list[tuple[int, int]]]:
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {i: sorted(((j, product(a, b)) for j, b in usable if j != i and len(a) == len(b)), key=lambda p: (-p[1], p[0]))[:k]
            for i, a in usable}


@pytest.mark.parametrize("components", [10**6, 700])
def test_search_is_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(shards, "SHARD_COMPONENTS", components)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-900, 900, 6).tolist()) for i in range(250)]
    rows += [(1000 + i, [700, 700, 0, 0, 0, 0]) for i in range(80)]  # one very common vector
    rows += [(2000, [10**6] * 6), (2001, [-(10**6)] * 6), (2002, [0] * 6), (2003, None), (None, [1] * 6), (2004, [1, 2]), (2005, [3, 4]), (2006, [])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, vector array<long>, score string")
    found: dict[int, list] = {}
    for r in exact_search.largest_products(table, table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert found == {i: best for i, best in brute_force(rows, 5).items() if best}


def test_only_promising_vectors_are_read():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(5000, 16)) * 64).astype(np.int64)
    shard = exact_search.Approximations(np.arange(5000), vectors)
    middle, radius = shard.bounds(vectors[:20])
    exact = vectors[:20] @ vectors.T
    assert (np.abs(exact - middle) <= radius[:, None]).all()
    kept = [(middle[i] + radius[i] >= np.sort(middle[i])[-5] - radius[i]).sum() for i in range(20)]
    assert max(kept) < 500


def test_repeated_rows_and_tables_without_rows(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [5, 0]), (2, [5, 0]), (3, [4, 9])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_search.largest_products(table, table.where("vec_id = 1"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 5), (2, 5), (3, 4)]
    assert exact_search.largest_products(table.limit(0), table.limit(0)).count() == 0


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([math.inf],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(shards.whole_numbers(F.col("v"), 256)).collect()] == [[128, -1], None, None, None, None, []]
