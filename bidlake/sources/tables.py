"""Scans of the input tables, each with an explicit schema (no inference).

A "table folder" holds one Parquet dataset per table, named
``<table>.parquet``.  Reading with a declared schema keeps types stable
across writers and lets Catalyst prune columns and push filters into the
scan before any data is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake import schema as S
from bidlake.session import path_join

_SCHEMAS = {
    "ad_log": S.AD_LOG_SCHEMA,
    "ad_log_lines": S.LOG_LINES_SCHEMA,
    "app_dict_lines": S.APP_DICT_LINES_SCHEMA,
    "stop_words": S.STOP_WORDS_SCHEMA,
    "geo_cache": S.GEO_CACHE_SCHEMA,
    "geocode_responses": S.GEOCODE_RESPONSES_SCHEMA,
    "profile_store": S.PROFILE_STORE_SCHEMA,
    "graph_vertices": S.GRAPH_VERTICES_SCHEMA,
    "graph_edges": S.GRAPH_EDGES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return path_join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a typed ad log (85 columns) as stored, nulls included."""
    return spark.read.schema(S.AD_LOG_SCHEMA).parquet(path)


def clean_log(log: DataFrame) -> DataFrame:
    """View a stored log as ingest would have written it: null numbers are 0, null text ''.

    Logs written by other producers may hold nulls; the reports and taggers
    treat them like ingest's defaults.  The projection is lazy, so columns a
    job does not use are never read.
    """
    kinds = dict(S.AD_LOG_FIELDS)
    defaults = {"string": F.lit(""), "int": F.lit(0), "double": F.lit(0.0)}
    return log.select(
        *[F.coalesce(F.col(name), defaults[kinds[name]]).alias(name) for name in S.AD_LOG_COLUMNS]
    )


def ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned ad log of a table folder."""
    return clean_log(read_table(spark, base_dir, "ad_log"))
