"""Ingest: comma-separated bid-log lines to the typed 85-column log.

A line is split at every comma; quotes are ordinary characters and empty
fields count (so ``a,,b`` has three fields and an empty line has one).  A
line is kept when it has at least 85 fields and at least 85 characters;
fields after the 85th are ignored.  Fields are typed as the log producer's
JVM reads them: an int that ``Integer.parseInt`` rejects and a double that
``Double.parseDouble`` rejects become 0.

Everything is a narrow transformation of the text scan: no shuffle happens
between reading lines and writing the typed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions import java_double, java_int
from bidlake.schema import AD_LOG_ARITY, AD_LOG_FIELDS

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_TOO_SHORT = "too_short"


def split_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (every comma splits) and ``field_count``."""
    fields = F.split(F.col(value), ",", -1)
    return lines.withColumn("fields", fields).withColumn("field_count", F.size("fields"))


def kept() -> Column:
    """The condition under which a split line is ingested."""
    return (F.col("field_count") >= AD_LOG_ARITY) & (F.length("value") >= AD_LOG_ARITY)


def _typed_values() -> list[tuple[str, Column]]:
    parse = {"string": lambda c: c, "int": java_int, "double": java_double}
    return [(name, parse[kind](F.col("fields")[i])) for i, (name, kind) in enumerate(AD_LOG_FIELDS)]


def typed_fields() -> list[Column]:
    """The 85 typed columns from a ``fields`` array."""
    return [value.alias(name) for name, value in _typed_values()]


def typed_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """The typed log of the kept lines."""
    split = split_lines(lines.select(F.col(value).alias("value")))
    return split.where(kept()).select(*typed_fields())


def _reason() -> Column:
    return F.when(F.col("field_count") < AD_LOG_ARITY, F.lit(REASON_TOO_FEW_FIELDS)).otherwise(
        F.lit(REASON_TOO_SHORT))


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Dropped lines exactly as read, with their field count and the reason."""
    split = split_lines(lines.select(F.col(value).alias("value")))
    return split.where(~kept()).select("value", F.col("field_count").cast("int"),
                                       _reason().alias("reason"))


PART_LOG, PART_REJECTED = "log", "rejected"
REJECTED_COLUMNS = {"line": "value", "line_field_count": "field_count", "line_reason": "reason"}


def routed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line once, with ``part`` naming its output: ``log`` or ``rejected``.

    A kept line fills the 85 typed columns; a dropped one fills ``line``,
    ``line_field_count`` and ``line_reason``.  Written partitioned by
    ``part``, one pass over the text gives both the typed log and the
    quarantine, where separate jobs would read and split the text twice.
    """
    split = split_lines(lines.select(F.col(value).alias("value")))
    keep = kept()
    typed = [F.when(keep, typed_value).alias(name) for name, typed_value in _typed_values()]
    dropped = [F.when(~keep, F.col("value")).alias("line"),
               F.when(~keep, F.col("field_count").cast("int")).alias("line_field_count"),
               F.when(~keep, _reason()).alias("line_reason")]
    part = F.when(keep, F.lit(PART_LOG)).otherwise(F.lit(PART_REJECTED))
    return split.select(*typed, *dropped, part.alias("part"))


def line_region_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Kept lines per province (field 24) and city (field 25), without typing the rest."""
    split = split_lines(lines.select(F.col(value).alias("value")))
    names = [F.col("fields")[24].alias("provincename"), F.col("fields")[25].alias("cityname")]
    return split.where(kept()).groupBy(*names).agg(F.count(F.lit(1)).alias("count"))
