"""Lookup jobs: the app dictionary and the stop-word set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.operators import lookups
from bidlake.session import path_join, run_dir
from bidlake.sources import sinks
from bidlake.sources.tables import read_table


def app_dict_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current name per app id from the dictionary file."""
    return lookups.load_app_dict(read_table(spark, base_dir, "app_dict_lines"))


def stopword_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct stop words of all files."""
    return lookups.load_stopwords(read_table(spark, base_dir, "stop_words"))


def publish_app_dict_snapshot(stored: DataFrame, new: DataFrame, out_path: str | None = None) -> DataFrame:
    """Upsert ``new`` into ``stored`` (both ``appid, dict_name``) and write a new snapshot."""
    spark = stored.sparkSession
    path = out_path or path_join(run_dir(spark, "app_dict"), "snapshot")
    return sinks.write_snapshot(lookups.publish_app_dict(stored, new), path)


def publish_stopword_snapshot(stored: DataFrame, new: DataFrame, out_path: str | None = None) -> DataFrame:
    """Add ``new`` ``(word, file)`` rows to the ``stored`` set and write a new snapshot."""
    spark = stored.sparkSession
    path = out_path or path_join(run_dir(spark, "stop_words"), "snapshot")
    return sinks.write_snapshot(lookups.publish_stopwords(stored, new), path)


APP_DICT_LOAD_SQL = """
SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
FROM (SELECT string_split(value, chr(9)) AS f, line_no FROM app_dict_lines) WHERE len(f) >= 5 GROUP BY f[5]"""

STOPWORD_LOAD_SQL = "SELECT DISTINCT word FROM stop_words"
