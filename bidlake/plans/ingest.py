"""Ingest jobs: typed log, rejected lines, region counts, partitioned and duplicate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators import quality
from bidlake.plans import duck
from bidlake.schema import AD_LOG_COLUMNS, AD_LOG_FIELDS, AD_LOG_SCHEMA
from bidlake.session import path_join, run_dir
from bidlake.sources import ingest, sinks
from bidlake.sources.tables import ad_log, read_table


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest log lines into ``out_dir``: ``lines`` (typed log and quarantine) and ``region_counts``.

    One narrow pass over the text writes Snappy Parquet partitioned by
    ``part``: ``part=log`` holds the typed log, ``part=rejected`` the dropped
    lines (read them with ``read_ingested_log`` and ``read_rejected``).  The
    region counts are then read from the typed log, which only needs two
    Parquet columns, and written as one file.
    """
    paths = {name: path_join(out_dir, name) for name in ("lines", "region_counts")}
    sinks.write_partitioned(ingest.routed_lines(lines), paths["lines"], ["part"], shuffle=False)
    typed = read_ingested_log(spark, paths["lines"])
    sinks.write_single_file(typed.groupBy("provincename", "cityname").count(), paths["region_counts"])
    return paths


_ROUTED_SCHEMA = T.StructType(
    [*AD_LOG_SCHEMA.fields,
     T.StructField("line", T.StringType()), T.StructField("line_field_count", T.IntegerType()),
     T.StructField("line_reason", T.StringType()), T.StructField("part", T.StringType())])


def read_ingested_log(spark: SparkSession, lines_path: str) -> DataFrame:
    """The typed log written by ``ingest_lines`` (only the ``part=log`` files are read)."""
    routed = spark.read.schema(_ROUTED_SCHEMA).parquet(lines_path)
    return routed.where(F.col("part") == ingest.PART_LOG).select(*AD_LOG_COLUMNS)


def read_rejected(spark: SparkSession, lines_path: str) -> DataFrame:
    """The dropped lines written by ``ingest_lines``: ``value``, ``field_count``, ``reason``."""
    routed = spark.read.schema(_ROUTED_SCHEMA).parquet(lines_path)
    return routed.where(F.col("part") == ingest.PART_REJECTED).select(
        *[F.col(stored).alias(name) for stored, name in ingest.REJECTED_COLUMNS.items()])


def ingest_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed log ingested from the raw lines, as written."""
    paths = ingest_lines(spark, read_table(spark, base_dir, "ad_log_lines"), run_dir(spark, "ingest"))
    return read_ingested_log(spark, paths["lines"])


def ingest_typed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session id and every number field of each kept line, to see how malformed numbers are read."""
    typed = ingest.typed_log(read_table(spark, base_dir, "ad_log_lines"))
    return typed.select("sessionid", *[name for name, kind in AD_LOG_FIELDS if kind != "string"])


def ingest_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested lines per province and city, written as one Parquet file and read back."""
    counts = ingest.line_region_counts(read_table(spark, base_dir, "ad_log_lines"))
    path = path_join(run_dir(spark, "ingest_region_counts"), "region_counts")
    sinks.write_single_file(counts, path)
    return spark.read.schema(counts.schema).parquet(path)


def ingest_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw lines ingest drops, with the reason, written apart from the typed log."""
    rejected = ingest.rejected_lines(read_table(spark, base_dir, "ad_log_lines"))
    path = path_join(run_dir(spark, "ingest_rejected"), "rejected")
    sinks.write_parquet(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def log_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log partitioned by province and city; rows per partition as read back.

    An empty province or city reads back as null from a partition folder
    and is reported as '' again, its stored value.
    """
    path = path_join(run_dir(spark, "log_by_region"), "log")
    sinks.write_partitioned(ad_log(spark, base_dir), path, ["provincename", "cityname"],
                            spread=["sessionid"])
    written = read_partitioned_log(spark, path)
    return written.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("rows"))


def read_partitioned_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by province and city, restoring '' for empty partition values."""
    written = spark.read.schema(AD_LOG_SCHEMA).parquet(path)
    return written.withColumn("provincename", F.coalesce("provincename", F.lit(""))).withColumn(
        "cityname", F.coalesce("cityname", F.lit("")))


def duplicate_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows occurring more than once with all 85 values equal."""
    log = read_table(spark, base_dir, "ad_log")
    return quality.duplicate_rows(log, ["sessionid", "requestdate", "appid", "requestmode"])


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_SPLIT = "SELECT value, string_split(value, ',') AS f, len(string_split(value, ',')) AS n FROM ad_log_lines"

INGEST_REGION_COUNTS_SQL = f"""
SELECT f[25] AS provincename, f[26] AS cityname, CAST(count(*) AS BIGINT) AS count
FROM ({_SPLIT}) WHERE n >= 85 AND length(value) >= 85 GROUP BY ALL"""

INGEST_REJECTED_LINES_SQL = f"""
SELECT value, CAST(n AS INTEGER) AS field_count,
       CASE WHEN n < 85 THEN 'too_few_fields' ELSE 'too_short' END AS reason
FROM ({_SPLIT}) WHERE NOT (n >= 85 AND length(value) >= 85)"""

def _typed_field(index: int, kind: str) -> str:
    raw = f"f[{index + 1}]"
    if kind == "int":
        return duck.java_int(raw)
    if kind == "double":
        return duck.java_double(raw)
    return raw


INGEST_LOG_SQL = "SELECT " + ", ".join(
    f'{_typed_field(i, kind)} AS "{name}"' for i, (name, kind) in enumerate(AD_LOG_FIELDS)
) + f" FROM ({_SPLIT}) WHERE n >= 85 AND length(value) >= 85"

INGEST_TYPED_VALUES_SQL = "SELECT f[1] AS sessionid, " + ", ".join(
    f'{_typed_field(i, kind)} AS "{name}"' for i, (name, kind) in enumerate(AD_LOG_FIELDS) if kind != "string"
) + f" FROM ({_SPLIT}) WHERE n >= 85 AND length(value) >= 85"

LOG_PARTITIONED_WRITE_SQL = f"""
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS rows FROM ({duck.CLEAN_LOG}) GROUP BY ALL"""

DUPLICATE_LOG_ROWS_SQL = f"""
SELECT sessionid, requestdate, appid, requestmode, CAST(count(*) AS BIGINT) AS copies
FROM ad_log GROUP BY {", ".join(f'"{c}"' for c in AD_LOG_COLUMNS)} HAVING count(*) > 1"""
