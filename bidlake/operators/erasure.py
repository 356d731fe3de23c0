"""Erasing devices that opted out: which rows carry a requested id, and the tables without them.

A log row has no key of its own, so rows are judged by their list of device
ids: the lists are counted (a partial aggregate over the id columns alone),
only the counted lists are compared with the requests, and the wide rows are
then dropped by list.  Ids are exact text, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.identity import identified, with_user_ids
from bidlake.operators.joins import lookup_join


def carried_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """``(user_ids, user_id, rows)``: every id list of ``log`` with each requested id in it, and its number of rows."""
    lists = identified(log).groupBy("user_ids").agg(F.count(F.lit(1)).alias("rows"))
    carried = lists.select("user_ids", "rows", F.explode(F.array_distinct("user_ids")).alias("user_id"))
    return lookup_join(carried, requests, "user_id", "left_semi").select("user_ids", "user_id", "rows")


def log_without(log: DataFrame, carried: DataFrame) -> DataFrame:
    """The rows of ``log`` whose id list is not in ``carried``, as they are; rows without ids stay."""
    kept = lookup_join(with_user_ids(log), carried.select("user_ids").distinct(), "user_ids", "left_anti")
    return kept.select(*log.columns)


def profiles_without(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of ``store``, of any day, whose user is not in ``requests``, as they are."""
    named = requests.select(F.col("user_id").alias("user_key"))
    return lookup_join(store, named, "user_key", "left_anti").select(*store.columns)


def erasure_record(requests: DataFrame, carried: DataFrame, store: DataFrame) -> DataFrame:
    """Per requested id, the rows it is erased from: ``log_rows`` and ``profile_days``.

    A log row with two requested ids counts for both.  An id that is in
    neither table has a row with zeros.
    """
    none = F.lit(0).cast("long")
    named = requests.select(F.col("user_id").alias("user_key"))
    stored = lookup_join(store.groupBy("user_key").agg(F.count(F.lit(1)).alias("profile_days")), named, "user_key", "left_semi")
    parts = (requests.select("user_id", none.alias("log_rows"), none.alias("profile_days"))
             .unionByName(carried.select("user_id", F.col("rows").alias("log_rows"), none.alias("profile_days")))
             .unionByName(stored.select(F.col("user_key").alias("user_id"), none.alias("log_rows"), "profile_days")))
    return parts.groupBy("user_id").agg(F.sum("log_rows").alias("log_rows"), F.sum("profile_days").alias("profile_days"))
