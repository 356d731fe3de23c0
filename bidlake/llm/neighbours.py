"""Nearest vectors by cosine, with a vantage-point tree in every shard.

Vectors are dealt into shards of about ``SHARD_ROWS`` by a hash of their id,
and the queries into blocks; every pair of a shard and a block is a task of
its own, so its size is bounded at any scale.  In a task the shard's unit
vectors go into a vantage-point tree: each node splits its vectors by their
distance from one of them, half inside a ball and half outside.  A search
goes down the nearer half first and enters the other only if the triangle
inequality leaves room for a vector nearer than the best ones so far.  The
shard's rows are sorted by leaf, so a search reads a leaf where it lies.
``relax`` scales that room: at 1 the search is exact, below 1 it skips halves
that hardly reach into the ball.

Nearness is the cosine of the original vectors in double precision; of equal
ones the smaller id comes first.  Vectors that are null, zero, or hold null or
non-finite components take no part, nor do rows without an id.  Only vectors
with the same number of components are compared.  Repeated ids are separate
candidates, but a query never meets candidates with its own id; a repeated
query is searched once for each distinct vector.  Fewer candidates than
``k`` are all returned, and a table without rows gives none.  Columns other
than the id and the vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlake.llm.texts import read_table

SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 512
# Distances are rounded; this keeps rounding from hiding a vector that is just as near.
SLACK = 1e-9


class Node(NamedTuple):
    """Rows of the shard: a leaf's, or the two sides of a ball around a vantage point (by its number)."""

    rows: slice | None
    centre: int = -1
    inner: tuple[float, float] = (0.0, 0.0)  # nearest and farthest row inside, from the centre
    outer: tuple[float, float] = (0.0, 0.0)
    inside: Node | None = None
    outside: Node | None = None


def build(units: np.ndarray, order: np.ndarray, part: slice, centres: list[np.ndarray]) -> Node:
    """The tree over ``units[order[part]]``, whose rows are sorted by leaf in ``order``; vantage points join ``centres``.

    Vectors that cannot be told apart share a leaf.
    """
    rows = order[part]
    if len(rows) <= LEAF_ROWS:
        return Node(part)
    # The row farthest from the first one lies at the rim, where balls cut best.
    first = np.linalg.norm(units[rows] - units[rows[0]], axis=1)
    centre = units[rows[first.argmax()]].copy()
    away = np.linalg.norm(units[rows] - centre, axis=1)
    near = away <= np.median(away)
    if near.all():
        near = away < away.max()
        if not near.any():
            return Node(part)
    span = lambda some: (float(some.min()), float(some.max()))
    order[part] = np.concatenate([rows[near], rows[~near]])
    middle, number = part.start + int(near.sum()), len(centres)
    centres.append(centre)
    return Node(None, number, span(away[near]), span(away[~near]), build(units, order, slice(part.start, middle), centres),
                build(units, order, slice(middle, part.stop), centres))


class Shard:
    """The vectors of a shard with their ids, searchable."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / lengths[:, None]
        order, centres = np.arange(len(ids)), []
        self.tree = build(units, order, slice(0, len(ids)), centres)
        self.centres = np.array(centres).reshape(-1, vectors.shape[1])
        self.ids, self.vectors, self.lengths, self.units = ids[order], vectors[order], lengths[order], units[order]

    def search(self, own: int, query: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest rows with other ids than ``own``, nearest first."""
        length = np.sqrt((query * query).sum())
        unit = query / length
        centres = np.linalg.norm(self.centres - unit, axis=1).tolist()
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        reach = math.inf  # distance of the k-th best so far
        waiting = [(0.0, self.tree)]
        while waiting:
            least, node = waiting.pop()
            if least * relax > reach:
                continue
            if node.rows is None:
                away = centres[node.centre]
                sides = [(max(0.0, low - away, away - high, least), side)
                         for (low, high), side in ((node.inner, node.inside), (node.outer, node.outside))]
                waiting += sorted(sides, key=lambda side: -side[0])
                continue
            rows = node.rows.start + np.flatnonzero(self.units[node.rows] @ unit >= 1 - reach * reach / 2 - SLACK)
            rows = rows[self.ids[rows] != own]
            if not len(rows):
                continue
            # Summed row by row, so that equal vectors get equal scores wherever they lie.
            found = (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * length)
            best, scores = np.concatenate([best, self.ids[rows]]), np.concatenate([scores, found])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            if len(best) == k:
                reach = math.sqrt(max(0.0, 2 - 2 * scores[-1])) + SLACK
        return best, scores


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors nearest to each query, ranks from 1."""
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    held, asked = pick(vectors), pick(queries).distinct()
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("vector").alias("size")
    held = held.select("*", size, part(shards).alias("shard"), every(query_blocks).alias("block"))
    asked = asked.select("*", size, every(shards).alias("shard"), part(query_blocks).alias("block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if shard.num_rows and block.num_rows:
            index = Shard(shard["id"].to_numpy(), _matrix(shard["vector"]))
            found = [(own, *index.search(own, query, k, relax))
                     for own, query in zip(block["id"].to_pylist(), _matrix(block["vector"]), strict=True)]
        return pa.table({
            "query_id": pa.array(np.repeat([own for own, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)])),
            "score": pa.array(np.concatenate([np.zeros(0), *(scores for _, _, scores in found)])),
        })

    keys = ("size", "shard", "block")
    local = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, found exactly."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
