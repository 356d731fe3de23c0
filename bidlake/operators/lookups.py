"""Lookup tables: the app dictionary and the stop-word set.

Both are small dimensions kept as DataFrames and joined to the log, replacing
per-row key-value lookups with one hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import lookup_join

# Field positions (0-based) in a tab-separated dictionary line.
DICT_NAME_FIELD = 1
DICT_APPID_FIELD = 4
DICT_MIN_FIELDS = 5


def parse_app_dict(lines: DataFrame, value: str = "value", order: str = "line_no") -> DataFrame:
    """Dictionary entries ``(appid, dict_name, line_no)`` from tab-separated lines.

    Lines are split at every tab, empty fields counting; lines with fewer than
    five fields are ignored.  Field 4 is the app id and field 1 the name, both
    exactly as written.
    """
    fields = F.split(F.col(value), "\t", -1)
    return (
        lines.select(fields.alias("f"), F.col(order).alias("line_no"))
        .where(F.size("f") >= DICT_MIN_FIELDS)
        .select(
            F.col("f")[DICT_APPID_FIELD].alias("appid"),
            F.col("f")[DICT_NAME_FIELD].alias("dict_name"),
            "line_no",
        )
    )


def latest_per_appid(entries: DataFrame) -> DataFrame:
    """One ``(appid, dict_name)`` per app id: the entry with the largest line number wins."""
    return entries.groupBy("appid").agg(
        F.max_by("dict_name", "line_no").alias("dict_name")
    )


def load_app_dict(lines: DataFrame, value: str = "value", order: str = "line_no") -> DataFrame:
    """The current name of every app id in a dictionary file.

    ``order`` is the line's position in the file, so a later line renames an
    app.  ``max_by`` aggregates partially on each task, so a file with many
    repeats of one id does not funnel into one task.
    """
    return latest_per_appid(parse_app_dict(lines, value, order))


def publish_app_dict(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` ``(appid, dict_name)`` entries into the ``stored`` dictionary.

    New names overwrite; ids only in the stored dictionary stay.  ``from_new``
    says where each row's name came from.  Callers write the result as a new
    snapshot rather than over the dictionary they read.
    """
    s = stored.select("appid", F.col("dict_name").alias("stored_name"))
    n = new.select("appid", F.col("dict_name").alias("new_name"), F.lit(True).alias("in_new"))
    merged = s.join(n, "appid", "full_outer")
    from_new = F.coalesce(F.col("in_new"), F.lit(False))
    return merged.select(
        "appid",
        F.when(from_new, F.col("new_name")).otherwise(F.col("stored_name")).alias("dict_name"),
        from_new.alias("from_new"),
    )


def load_stopwords(words: DataFrame, word: str = "word") -> DataFrame:
    """The distinct stop words, untrimmed and case-sensitive."""
    return words.select(F.col(word).alias("word")).distinct()


def publish_stopwords(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union of stored and new ``(word, file)`` rows: one row per word and the first file naming it.

    ``first_file`` is the smallest file name in binary order.  Callers write
    the result as a new snapshot rather than over the set they read.
    """
    both = stored.select("word", "file").unionByName(new.select("word", "file"))
    return both.groupBy("word").agg(F.min("file").alias("first_file"))


def repair_app_name(log: DataFrame, app_dict: DataFrame, unknown: str = "其他") -> DataFrame:
    """Replace ``appname`` from the dictionary where it is exactly the unknown marker.

    A row logged as '其他' ("other") takes the dictionary name of its app id,
    or stays '其他' if the id is not in the dictionary.  Other names, even
    empty ones, are kept.  ``app_dict`` must hold one row per app id.
    """
    # Only these rows look up a name: the others have no key, and join nothing.
    key = F.when(F.col("appname") == unknown, F.col("appid"))
    names = app_dict.select(F.col("appid").alias("_unknown_id"), "dict_name")
    joined = lookup_join(log.withColumn("_unknown_id", key), names, "_unknown_id", "left")
    name: Column = F.when(F.col("appname") == unknown, F.coalesce("dict_name", "appname")).otherwise(F.col("appname"))
    return joined.withColumn("appname", name).select(*log.columns)
