"""Small hand-made inputs for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from bidlake.sources.tables import clean_log


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A cleaned ad log holding ``rows``; unnamed columns are null (read as 0 or '')."""
    data = [tuple(r.get(c) for c in AD_LOG_COLUMNS) for r in rows]
    return clean_log(spark.createDataFrame(data, AD_LOG_SCHEMA))
