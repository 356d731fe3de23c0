"""Vectors of whole numbers in shards, each indexed once and searched by every query.

A shard holds a bounded number of components, whatever the table's size.  Its
rows reach a task sorted, vectors before queries: the task builds the shard's
index from the first and answers the second batch by batch, so each vector is
shuffled once and queries are never held.  A lost task is run again from its
own shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components of the vectors in a shard; a table with fewer is still dealt to all cores, by so many vectors at least.
SHARD_COMPONENTS = 8_000_000
LEAST_ROWS = 1000


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null if the vector or any component is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """``batch`` in stretches of one shard's vectors or of queries to one shard."""
    size, shard, asked = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("size", "shard", "asked"))
    new = (size[1:] != size[:-1]) | (shard[1:] != shard[:-1]) | (asked[1:] != asked[:-1])
    edges = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield (int(size[start]), int(shard[start])), bool(asked[start]), batch.slice(start, end - start)


def search_shards(vectors: DataFrame, queries: DataFrame, build: Callable[[pa.Table], object],
                  answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``answer`` returns for every query and every shard of vectors with as many components.

    Both tables hold a column ``vector`` of whole numbers; a column that only
    one of them has is null in the other's rows.  ``build`` makes a shard's
    index of its rows, ``answer`` takes it with a batch of queries.
    """
    total, rows = vectors.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(total / SHARD_COMPONENTS), min(4 * cores, rows // LEAST_ROWS))
    size = F.size("vector").alias("size")
    # By a hash of the whole row, so that rows with one id do not fill a shard.
    dealt = F.pmod(F.xxhash64(*vectors.columns), F.lit(shards)).cast("int").alias("shard")
    held = vectors.select("*", size, dealt, F.lit(False).alias("asked"))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = queries.select("*", size, every, F.lit(True).alias("asked"))
    order = ["size", "shard", "asked"]
    meeting = held.unionByName(asked, allowMissingColumns=True).repartition(shards, "size", "shard").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, own, index = None, [], None
        for batch in batches:
            for place, is_query, part in _runs(batch):
                if place != here:
                    here, own, index = place, [], None
                if not is_query:
                    own.append(part)
                elif own or index is not None:
                    if index is None:
                        index, own = build(pa.Table.from_batches(own)), []
                    yield answer(index, part)

    return meeting.mapInArrow(run, schema)
