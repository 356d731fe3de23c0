"""The erasure job: tables without the devices that opted out, and the record of what was erased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators import erasure
from bidlake.session import materialize, path_join, run_dir
from bidlake.sources import sinks
from bidlake.sources.tables import read_table, table_path


def erase_devices(spark: SparkSession, base_dir: str, requests: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the log and the profile store without every row that carries a requested id; returns the record.

    ``requests`` holds the ids to erase as ``user_id`` (``IM: 8600...``);
    repeats and nulls are ignored, and a device's other ids need requests of
    their own.  The folder ``output_dir`` (a new one in the shared folder, if
    not given) gets ``ad_log.parquet``, ``profile_store.parquet`` (by day, a
    day left without profiles has no folder) and the record,
    ``erased_devices.parquet``: ``user_id``, ``log_rows``, ``profile_days``.

    The tables read are left as they are, so a run that failed is started
    again with a new folder, and the old tables are removed by their owner
    once the new ones are in use.
    """
    output = output_dir or path_join(run_dir(spark, "erasure"), "tables")
    work = run_dir(spark, "erasure")
    asked = requests.select(F.col("user_id").cast("string").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    asked = materialize(asked, path_join(work, "requests"))
    log, store = read_table(spark, base_dir, "ad_log"), read_table(spark, base_dir, "profile_store")
    carried = materialize(erasure.carried_requests(log, asked), path_join(work, "carried"))
    sinks.write_parquet(erasure.log_without(log, carried), table_path(output, "ad_log"))
    sinks.write_partitioned(erasure.profiles_without(store, asked), table_path(output, "profile_store"), ["day"], spread=["user_key"])
    # The record comes last: where it stands, both tables are complete.
    return sinks.write_snapshot(erasure.erasure_record(asked, carried, store), table_path(output, "erased_devices"))
