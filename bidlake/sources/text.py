"""Readers of the raw text files the tables come from.

Producers deliver the bid log as comma-separated lines, the app dictionary
as a tab-separated file, stop words as one word per line and geocoder
answers as one JSON document per line.  These readers turn such files into
the tables the jobs take (``ad_log_lines``, ``app_dict_lines``,
``stop_words``, ``geocode_responses``), with the text scan only: no shuffle,
nothing collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines (files or folders of text) as the ``ad_log_lines`` table: ``value``."""
    return spark.read.text(path).select("value")


def read_app_dict_lines(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated app dictionary file as the ``app_dict_lines`` table.

    ``line_no`` grows with the position of the line in the file (the text
    scan's partitions of one file follow its byte order), so the dictionary
    loader's rule "the last line of an id wins" holds.  Newer dictionary
    files are merged into a stored dictionary with the publish job rather
    than read together with older ones.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), "value")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word files, one word per line, untrimmed, as the ``stop_words`` table.

    ``file`` is the name of the file the word came from.
    """
    return spark.read.text(path).select(F.col("value").alias("word"),
                                        F.col("_metadata.file_name").alias("file"))


def read_geocode_responses(spark: SparkSession, path: str) -> DataFrame:
    """Geocoder answers, one JSON document per line, as the ``geocode_responses`` table.

    ``response_id`` is unique and grows with the position in a file;
    ``fetched_at`` is the modification time of the answer's file.  A bare
    answer does not say which position it was asked for, so ``location`` is
    null: such answers serve the POI and business-area scans, while filling
    cache cells needs answers stored with their location.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("response_id"),
        F.lit(None).cast("string").alias("location"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))


ANSWER_SCHEMA = "response_id bigint, location string, fetched_micros bigint, body string"


def write_geocode_answers(responses: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Archive geocoder answers as text: one JSON object per line, with the position and time of each answer.

    The answer itself is kept as a text, whatever it holds, and the time in
    whole microseconds, so that nothing is lost.
    """
    micros = F.unix_micros("fetched_at").alias("fetched_micros")
    responses.select("response_id", "location", micros, "body").write.mode(mode).option("compression", "gzip").json(path)


def read_geocode_answers(spark: SparkSession, path: str) -> DataFrame:
    """Archived answers as the ``geocode_responses`` table; the order of files and lines does not matter."""
    return spark.read.schema(ANSWER_SCHEMA).json(path).select(
        "response_id", "location", F.timestamp_micros("fetched_micros").alias("fetched_at"), "body")
