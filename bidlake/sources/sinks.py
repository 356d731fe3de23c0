"""Writers at the end of jobs.

Every writer takes its destination as an argument.  Writers that replace
data never write over the input they read: snapshots go to a new folder,
and the profile store replaces one day's partition only.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.schema import PROFILE_STORE_SCHEMA
from bidlake.session import path_join


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Snappy-compressed Parquet."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small result as exactly one Parquet file.

    The rows are moved to one task with a shuffle after they are computed,
    so the work before the write keeps its parallelism.  Only for results
    whose size is bounded (reports, counts per city).
    """
    df.repartition(1).write.mode(mode).option("compression", "snappy").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str],
                      mode: str = "errorifexists", spread: Sequence[str] = (),
                      shuffle: bool = True) -> None:
    """Write Parquet partitioned by ``columns`` (for example province, then city).

    Rows are range-partitioned on the partition columns plus ``spread``
    columns first: each task then writes few partition folders (few files),
    and a partition value holding a third of all rows is split over several
    tasks instead of landing in one.  With ``shuffle=False`` each task writes
    its own rows directly, for columns with a handful of values (each task
    then writes at most that many files, and nothing is shuffled).
    """
    keys = [*columns, *spread]
    rows = df.repartitionByRange(*keys) if shuffle else df
    rows.write.mode(mode).partitionBy(*columns).option("compression", "snappy").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "error") -> None:
    """Write ``df`` to a JDBC table; by default fail if the table already exists."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new snapshot folder and return the snapshot, read back.

    ``path`` must not exist: a snapshot never replaces the data it was
    computed from.
    """
    write_parquet(df, path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_days(df: DataFrame, path: str) -> None:
    """Write ``df`` to a table partitioned by ``day``, replacing the days it has rows of; other days stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy("day").parquet(path))


PROFILE_STORE_COLUMNS = ["user_key", "day", "tags", "tags_text"]


def write_profile_day(entries: DataFrame, store_path: str, day: str) -> None:
    """Store one day's version of every profile, replacing only that day.

    ``entries`` holds ``(user_key, tags, tags_text)``.  The store is Parquet
    partitioned by ``day``; the given day's partition is overwritten (creating
    the store if needed), also by no profiles at all, and every other day
    stays as it was, so rerunning a day gives the same store.  Every task
    writes the profiles it holds: they were dealt out by user when they were
    made, so nothing is shuffled for the write.
    """
    date = datetime.date.fromisoformat(day)
    (entries.select("user_key", "tags", "tags_text").write.mode("overwrite")
     .option("compression", "snappy").parquet(path_join(store_path, f"day={date}")))


def import_profile_store(store: DataFrame, store_path: str) -> None:
    """Create a partitioned profile store at ``store_path`` from an existing store table.

    Rows equal in ``(user_key, day)`` are copies of one version and are
    stored once.
    """
    rows = store.select(*PROFILE_STORE_COLUMNS).dropDuplicates(["user_key", "day"])
    (rows.repartition("day", "user_key").write.mode("errorifexists")
     .option("compression", "snappy").partitionBy("day").parquet(store_path))


def read_profile_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(PROFILE_STORE_SCHEMA).parquet(store_path).select(*PROFILE_STORE_COLUMNS)
