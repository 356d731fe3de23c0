"""Data-quality checks over the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hash_input(df: DataFrame, name: str) -> Column:
    """A column as hashed: NaN and -0.0 normalised like grouping does."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c


def duplicate_rows(df: DataFrame, shown: list[str]) -> DataFrame:
    """Rows occurring more than once with every column equal, with their number of copies.

    Nulls equal nulls and NaN equals NaN.  Rows are counted by the columns
    ``shown`` and a SHA-256 digest of the whole row as JSON text, which names
    its columns and leaves out nulls, so different rows differ in it.  The
    table is read once, and only these narrow keys are shuffled.
    """
    row = F.to_json(F.struct(*[_hash_input(df, c).alias(c) for c in df.columns]))
    counts = df.select(*shown, F.unhex(F.sha2(row, 256)).alias("_row")).groupBy(*shown, "_row").agg(
        F.count(F.lit(1)).alias("copies"))
    return counts.where("copies > 1").select(*shown, "copies")
