"""Sources, idempotent sinks and readers shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidlake.session import list_folders, path_join


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files appended under ``path``.

    ``path`` may be a folder that receives new files, or a single file, in
    which case its folder is watched for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_writer(out_path: str, *partition_by: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out_path/batch_id=<id>``, split by the columns ``partition_by``.

    Dynamic partition overwrite makes a replayed batch replace its own
    partition instead of adding a second copy.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *partition_by).parquet(out_path))
    return write


def run_update_stream(aggregated: DataFrame, out_path: str, checkpoint: str,
                      until_done: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into an upsert log."""
    return _run(aggregated.writeStream.outputMode("update").foreachBatch(batch_writer(out_path)), checkpoint, until_done)


def run_append_stream(rows: DataFrame, out_path: str, checkpoint: str, partition_by: Sequence[str] = (),
                      until_done: bool = True) -> StreamingQuery:
    """Run a stream of finished rows into a table; a row is there once, also after a restart."""
    return _run(rows.writeStream.outputMode("append").foreachBatch(batch_writer(out_path, *partition_by)), checkpoint, until_done)


def _run(writer: DataStreamWriter, checkpoint: str, until_done: bool) -> StreamingQuery:
    """Start the stream ``writer``.

    With ``until_done`` the query processes everything available (in as many
    batches as the source allows) and stops, which suits scheduled runs;
    otherwise it keeps running and the caller manages it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _newest_snapshot(spark: SparkSession, out_path: str) -> int | None:
    """The batch id covered by the newest compacted snapshot of an upsert log, if any."""
    covered = [int(name.split("=", 1)[1]) for name in list_folders(spark, out_path + "_compacted")
               if name.startswith("upto=")]
    return max(covered) if covered else None


def _versions(spark: SparkSession, out_path: str, schema, upto: int | None = None) -> DataFrame:
    """The newest snapshot (if any) and the batches after it, up to ``upto`` if given.

    The batch filter prunes partitions, so a read stays proportional to the
    state plus the recent batches, not to the stream's whole history.
    """
    log = spark.read.schema(schema).parquet(out_path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    covered = _newest_snapshot(spark, out_path)
    if covered is None:
        return log
    snapshot = spark.read.schema(schema).parquet(f"{out_path}_compacted/upto={covered}")
    return snapshot.unionByName(log.where(F.col("batch_id") > covered))


def _newest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[f"_row.{v}" for v in values])


def latest_rows(spark: SparkSession, out_path: str, schema, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in an upsert log."""
    return _newest(_versions(spark, out_path, schema), keys)


def compact(spark: SparkSession, out_path: str, schema, keys: Sequence[str]) -> int | None:
    """Write the newest row of each key as a snapshot covering every batch so far.

    The snapshot goes to a new folder named after the last batch it covers;
    batches are left in place (a running stream may still be writing), and
    readers skip the ones the snapshot covers.  Returns that batch id.
    """
    batches = [int(name.split("=", 1)[1]) for name in list_folders(spark, out_path)
               if name.startswith("batch_id=")]
    if not batches:
        return None
    upto = max(batches)
    if upto == _newest_snapshot(spark, out_path):
        return upto
    newest = _newest(_versions(spark, out_path, schema, upto), keys)
    (newest.withColumn("batch_id", F.lit(upto).cast("long")).write.mode("errorifexists")
     .parquet(f"{out_path}_compacted/upto={upto}"))
    return upto


def paths(base: str) -> tuple[str, str]:
    """The upsert-log folder and the checkpoint folder of a job rooted at ``base``."""
    return path_join(base, "updates"), path_join(base, "checkpoint")
