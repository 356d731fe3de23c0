"""The largest inner products with each query, found exactly with vector approximations.

In every shard (see ``shards``) each component is cut into at most 256 cells,
so a vector's approximation takes a byte for each.  The cells bound its inner
product with a query from both sides.  A search first scans all approximations;
vectors whose upper bound stays below the k-th largest lower bound are out.
The others are read in the order of their upper bounds, until the k-th best
product found is larger than every bound left.

Components are whole numbers, and products are exact within 64 bits; of equal
ones the smaller id comes first.  Rows without an id or with a null vector
take no part.  Only vectors with the same number of components are compared.
Rows that repeat an id are candidates of their own, but a query never meets
candidates with its own id; a repeated query is answered once for each
distinct vector.  Fewer candidates than ``k`` are all returned, and a table
without rows gives none.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlake.llm.shards import matrix, search_shards, whole_numbers
from bidlake.llm.texts import read_table

CELLS = 256
# Approximations and queries that are multiplied at a time, and exact vectors read at a time.
SCAN_ROWS = 8192
SCAN_QUERIES = 64
READ_ROWS = 64
# Room for rounding, as a share of the largest possible product.
ROUNDING = 1e-12


class Approximations:
    """A shard's vectors, and beside them the cells that they lie in."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.width = (vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)
        self.reach = np.abs(vectors).max(axis=0).astype(np.float64)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the middle of every vector's bounds, and how far they lie from it."""
        steps, half = (queries * self.width).astype(np.float64), (self.width - 1) / 2
        middle = np.empty((len(queries), len(self.ids)))
        for start in range(0, len(self.ids), SCAN_ROWS):
            middle[:, start:start + SCAN_ROWS] = steps @ self.cells[start:start + SCAN_ROWS].T.astype(np.float64)
        middle += (queries @ (self.low + half))[:, None]
        return middle, np.abs(queries) @ (half + ROUNDING * self.reach)

    def largest(self, own: int, query: np.ndarray, middle: np.ndarray, radius: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best vectors with other ids than ``own``, best first."""
        rows = np.flatnonzero(self.ids != own)
        if len(rows) > k:
            least = np.partition(middle[rows], -k)[-k] - radius
            rows = rows[middle[rows] + radius >= least]
        rows = rows[np.argsort(-middle[rows])]
        best, products = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(rows), READ_ROWS):
            if len(best) == k and middle[rows[start]] + radius < products[-1]:
                break
            read = rows[start:start + READ_ROWS]
            best = np.concatenate([best, self.ids[read]])
            products = np.concatenate([products, (self.vectors[read] * query).sum(axis=1)])
            order = np.lexsort((best, -products))[:k]
            best, products = best[order], products[order]
        return best, products


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products with each query, ranks from 1."""
    pick = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull())
    asked = pick(queries).distinct().withColumn("query", F.xxhash64("vector"))

    def build(rows: pa.Table) -> Approximations:
        return Approximations(rows["id"].to_numpy(), matrix(rows["vector"]))

    def answer(shard: Approximations, batch: pa.RecordBatch) -> pa.RecordBatch:
        own, query, wanted = batch.column("id").to_numpy(), batch.column("query").to_numpy(), matrix(batch.column("vector"))
        found = []
        for start in range(0, len(own), SCAN_QUERIES):
            middle, radius = shard.bounds(wanted[start:start + SCAN_QUERIES])
            found += [shard.largest(own[start + i], wanted[start + i], middle[i], radius[i], k) for i in range(len(middle))]
        each = [len(ids) for ids, _ in found]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(own, each)), pa.array(np.repeat(query, each)), pa.array(np.concatenate([ids for ids, _ in found])),
            pa.array(np.concatenate([products for _, products in found]))], names=["query_id", "query", "vec_id", "score"])

    local = search_shards(pick(vectors), asked, build, answer, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the 5 others with the largest inner products, components in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    vectors = vectors.select("vec_id", whole_numbers(F.col("embedding"), 256).alias("vector"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
