"""Nearest vectors against brute force, with ties, repeated rows and vectors that take no part."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bidlake.llm import neighbours


def brute_force(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: float((a * b).sum() / (math.sqrt((a * a).sum()) * math.sqrt((b * b).sum())))
    return {i: sorted(((j, cosine(a, b)) for j, b in usable if j != i and len(a) == len(b)), key=lambda p: (-round(p[1], 12), p[0]))[:k]
            for i, a in usable}


@pytest.mark.parametrize("sizes", [(10**6, 10**6, 512), (60, 50, 8)])
def test_exact_search_is_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("SHARD_ROWS", "QUERY_ROWS", "LEAF_ROWS"), sizes, strict=True):
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.4]) for i in range(300)]
    rows += [(1000 + i, [1.0] + [0.0] * 7) for i in range(60)]  # one very common vector
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [1.0, None] + [0.0] * 6), (2003, [math.nan] * 8), (2004, [math.inf] + [0.0] * 7),
             (None, [1.0] * 8), (2005, [1.0, 2.0]), (2006, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    expected = {i: near for i, near in brute_force(rows, 5).items() if near}
    assert found.keys() == expected.keys()
    for i, near in expected.items():
        assert [j for j, _ in found[i]] == [j for j, _ in near]
        assert np.allclose([s for _, s in found[i]], [s for _, s in near], atol=1e-12)


def test_relaxed_search_and_tables_without_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 8))
    exact, near = neighbours.Shard(np.arange(4000), vectors), 0
    for i in range(50):
        want, got = exact.search(i, vectors[i], 5, 1.0)[0], exact.search(i, vectors[i], 5, 1.1)[0]
        near += len(set(want) & set(got))
    assert near >= 0.9 * 250
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, empty).count() == 0


def test_a_search_reads_leaves_where_they_lie():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5000, 8))
    vectors[100:1100] = vectors[0]  # told apart by their ids only
    shard = neighbours.Shard(np.arange(5000) // 2, vectors)
    leaves, waiting = [], [shard.tree]
    while waiting:
        node = waiting.pop()
        if node.rows is None:
            waiting += [node.outside, node.inside]
        else:
            leaves.append(node.rows)
            assert np.shares_memory(shard.units[node.rows], shard.units)
    assert [leaf.start for leaf in leaves] == [0, *(leaf.stop for leaf in leaves[:-1])] and leaves[-1].stop == 5000
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for i in (0, 600, 3000):
        own = i // 2
        expected = sorted((-round(float(c), 12), j // 2) for j, c in enumerate(units @ units[i]) if j // 2 != own)[:5]
        ids, scores = shard.search(own, vectors[i], 5, 1.0)
        assert [(-round(float(c), 12), j) for j, c in zip(ids.tolist(), scores)] == expected
