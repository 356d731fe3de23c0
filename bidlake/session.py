"""Session helpers: where jobs keep state, and how they cut lineage.

Jobs that write intermediate tables, snapshots or streaming checkpoints put
them in the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; only a local session without one (a test
or a laptop run) gets a fresh folder of its own.  A cluster session without
the setting is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that checkpoints and intermediate tables survive executor loss"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="bidlake-checkpoints-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/bidlake/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back.

    Cuts lineage with a single job, where an eager ``checkpoint()`` computes
    the data once to count it and again to save it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (intermediate rounds of a job)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]


class ResumableRun:
    """A run of several written stages, which goes on after the last finished one.

    A run that failed is started again with the same folder: ``stage`` then
    returns the stages that were finished, read back, and makes only the
    others.  Every attempt at a stage writes to a folder of its own and counts
    once Spark has marked it as complete, so a half-written attempt is never
    read and nothing needs to be deleted.  Another run, or one with other
    input, takes another folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """The rows of ``build()``, made and written now unless an earlier attempt has done so."""
        stage = path_join(self.path, name)
        for attempt in sorted(list_folders(self.spark, stage)):
            if path_exists(self.spark, path_join(stage, attempt, "_SUCCESS")):
                return self.spark.read.parquet(path_join(stage, attempt))
        made = path_join(stage, f"attempt-{uuid.uuid4().hex}")
        df = build()
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(made)
        return self.spark.read.schema(df.schema).parquet(made)


def path_join(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``hdfs://`` intact."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
