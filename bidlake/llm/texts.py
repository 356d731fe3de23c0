"""Shared plumbing: text columns as bytes, and columns computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.session import path_join

# Bytes of text for which arrays of one number per byte are held at a time.
BLOCK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The columns of the table ``name`` in ``folder``; a missing column is an error."""
    df = spark.read.parquet(path_join(folder, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def parts(batch: pa.RecordBatch, size: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes, so that what is made of a slice stays small."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def strings(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, null as empty."""
    return pc.fill_null(column, "").to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array, and where each begins and ends.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null is empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` bytes each; a longer text is a range of its own."""
    start, count = 0, len(offsets) - 1
    while start < count:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), count)
        yield start, end
        start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case and every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def with_columns_in_batches(df: DataFrame, inputs: list[str], fields: list[T.StructField],
                            setup: Callable[[], Callable[..., list[pa.Array]]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns ``fields`` computed from the columns ``inputs`` in Arrow batches.

    ``setup`` runs once in each task and returns the function that takes the
    input arrays of a batch and returns an array for each field.  A field
    replaces a column of the same name (upper and lower case count as the
    same, as in Spark); every other column passes through unchanged, except
    those in ``drop``.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new and c not in drop]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in (part for whole in batches for part in parts(whole)):
            made = compute(*[batch.column(batch.schema.get_field_index(c)) for c in inputs])
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, *made], names=schema.names)

    return df.mapInArrow(run, schema)


def text_column(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``name`` as text (a table without rows may have it untyped)."""
    return df.withColumn(name, F.col(name).cast("string"))
