"""Hard negatives against brute force, with ties, repeated rows, negative scores and rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from bidlake.llm import hard_negatives, shards


def brute_force(rows: list[tuple], n_positives: int = 5, n_negatives: int = 10) -> dict[tuple[int, int], list[tuple]]:
    usable = [row for row in rows if None not in row]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    made = {}
    for own, label, vector in usable:
        scored = sorted((-product(vector, v), i, other) for i, other, v in usable if i != own and len(v) == len(vector))
        for negated, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [(i, -negated, -s) for s, i, other in scored if other != label and 30 * -negated <= 100 * -s <= 90 * -negated]
            if fits:
                made[own, positive] = fits[:n_negatives]
    return made


@pytest.mark.parametrize("components", [10**6, 700])
def test_negatives_are_those_of_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(shards, "SHARD_COMPONENTS", components)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 4)
    rng = np.random.default_rng(6)
    rows = [(i, i % 4, (rng.integers(-90, 90, 6) + 60 * (i % 3)).tolist()) for i in range(240)]
    rows += [(1000 + i, i % 2, [70, 70, 0, 0, 0, 0]) for i in range(60)]  # one very common vector
    rows += [(2000, 1, [0] * 6), (2001, 0, [-100] * 6), (2002, 1, None), (None, 1, [1] * 6), (2003, None, [1] * 6),
             (2004, 5, [1, 2]), (2005, 5, [3, 4]), (2006, 6, [2, 1]), (2007, 9, [1]), (2008, 9, [5]), (2009, 8, [4]), (2010, 7, [])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, label int, vector array<long>, rank int")
    found: dict[tuple[int, int], list] = {}
    for r in hard_negatives.hard_negatives(table, table).orderBy("anchor_id", "positive_id", "rank").collect():
        found.setdefault((r.anchor_id, r.positive_id), []).append((r.negative_id, r.positive_score, r.negative_score))
        assert r["rank"] == len(found[r.anchor_id, r.positive_id])
    assert found == brute_force(rows)


def test_search_ends_before_all_cells_are_seen():
    rng = np.random.default_rng(7)
    vectors = np.floor((rng.normal(size=(20, 16))[rng.integers(0, 20, 20_000)] + 0.1 * rng.normal(size=(20_000, 16))) * 100).astype(np.int64)
    index = hard_negatives.MultiIndex(np.arange(20_000), np.arange(20_000) % 3, vectors)
    seen = 0
    plain = index.cells

    def counted(query):
        nonlocal seen
        for most, part in plain(query):
            seen += part.stop - part.start
            yield most, part

    index.cells = counted
    ids, scores = index.search(-1, 0, vectors[0], True, [(hard_negatives.LEAST, hard_negatives.MOST)], 5)[0]
    exact = vectors @ vectors[0]
    assert scores.tolist() == np.sort(exact[::3])[::-1][:5].tolist()
    assert seen < 10_000


@pytest.mark.parametrize("scale", [1, 2**24, 2**28, 2**60])
def test_products_are_exact_whatever_their_size(scale):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (900, 4)) * scale + rng.integers(-1, 2, (900, 4))
    query = vectors[0] if scale < 2**60 else np.array([1, 0, -1, 0])
    ids, labels = rng.permutation(900) // 2, np.arange(900) % 3
    index = hard_negatives.MultiIndex(ids, labels, vectors)
    scored = sorted((-int(sum(int(x) * int(y) for x, y in zip(v, query))), int(i)) for i, label, v in zip(ids, labels, vectors) if label != 1 and i != 7)
    top = -scored[0][0]
    windows = [(hard_negatives.LEAST, hard_negatives.MOST), (top // 4, top // 2), (top // 3, top // 2), (5, 4), (-top // 2, 0)]
    found = index.search(7, 1, query, False, windows, 10)
    for (least, most), (near, scores) in zip(windows, found, strict=True):
        assert list(zip((-scores).tolist(), near.tolist())) == [s for s in scored if least <= -s[0] <= most][:10]


def test_a_search_sorts_once_for_all_windows(monkeypatch):
    rng = np.random.default_rng(9)
    index = hard_negatives.MultiIndex(np.arange(4000), np.arange(4000) % 3, rng.integers(-90, 90, (4000, 16)))
    sorts, plain = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorts.append(len(keys[0])) or plain(keys))
    windows = [(least, hard_negatives.MOST) for least in range(0, 50_000, 1000)]
    index.search(-1, 0, rng.integers(-90, 90, 16), False, windows, 10)
    assert len(sorts) <= 4  # 512, 1024 and 2048 rows, and the rest


def test_tables_without_rows_or_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1]), (2, 1, [2])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(table, table).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
