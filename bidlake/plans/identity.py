"""Device ids and identity resolution over the ad log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.functions import log_day
from bidlake.operators import graph
from bidlake.operators import identity as ids
from bidlake.plans import duck
from bidlake.session import ResumableRun, run_dir
from bidlake.sources.tables import ad_log


def device_id_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device id with its kind and the number of rows carrying it."""
    return ids.device_id_counts(ad_log(spark, base_dir))


def primary_id_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per primary id (first usable id); rows without ids under null."""
    return ids.primary_id_counts(ad_log(spark, base_dir))


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links from each row's first id to each of its ids."""
    return ids.identity_edges(ad_log(spark, base_dir))


def components_of_log(log: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of a row with ids, labelled by the smallest id."""
    return graph.connected_components(ids.id_links(log), src="src", dst="dst")


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device id with the label of the user (component) it resolves to."""
    return components_of_log(ad_log(spark, base_dir))


def extend_people(labels: DataFrame | None, log: DataFrame) -> DataFrame:
    """``(id, previous, component)`` of every id after the rows of ``log`` joined the people in ``labels``."""
    return graph.extend_components(labels, ids.id_links(log))


def identity_daily_update(spark: SparkSession, base_dir: str, run_path: str | None = None) -> DataFrame:
    """The ids whose person changed with each day's log: ``day``, ``id``, ``previous`` and new ``component``.

    Rows without a request date come first, as a batch without a day.  Each
    batch goes on from the labels stored after the one before it and reads
    only its own links, which one pass over the log has written by day.  With
    the same ``run_path`` a run that failed goes on after its last batch.
    """
    run = ResumableRun(spark, run_path or run_dir(spark, "identity_daily_update"))
    dated = ad_log(spark, base_dir).withColumn("day", log_day("requestdate"))
    links = run.stage("links", lambda: ids.id_links(dated, "day").distinct(), ["day"])
    days = [row.day for row in links.select("day").distinct().orderBy(F.asc_nulls_first("day")).collect()]  # one row a day
    labels, changes = None, []
    for day in days:
        own = links.where(F.col("day").eqNullSafe(F.lit(day).cast("date")))
        people = run.stage(f"people-{day or 'undated'}", lambda: graph.extend_components(labels, own))
        changes.append(people.where(~F.col("component").eqNullSafe(F.col("previous"))).select(
            F.lit(day).cast("date").alias("day"), "id", "previous", "component"))
        labels = people.select("id", "component")
    if not changes:
        return spark.createDataFrame([], "day date, id string, previous string, component string")
    return reduce(DataFrame.unionByName, changes)


def identity_component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many resolved users have each number of ids."""
    return graph.component_sizes(identity_components(spark, base_dir))


def largest_identity_components(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest users by id count, with the rows their primary ids carry.

    Rows are counted per primary id first (a partial aggregate), then added
    up per component, so a placeholder id on millions of rows costs one row
    per task before the shuffle.
    """
    log = ad_log(spark, base_dir)
    components = components_of_log(log)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    per_primary = (ids.identified(log, "ids").groupBy(F.col("ids")[0].alias("id"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    rows = (per_primary.join(components, "id").groupBy("component")
            .agg(F.sum("rows").alias("rows")))
    order = [F.col("size").desc(), F.col("component").asc()]
    top = sizes.join(rows, "component", "left").orderBy(*order).limit(k)
    return top.select(
        "component", "size", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.  Components use a recursive walk over the links.

_IDS = f"SELECT {duck.id_list('l')} AS ids FROM ({duck.CLEAN_LOG}) l"

DEVICE_ID_COUNTS_SQL = f"""
SELECT user_id, split_part(user_id, ': ', 1) AS id_type, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT unnest(ids) AS user_id FROM ({_IDS})) GROUP BY user_id"""

PRIMARY_ID_COUNTS_SQL = f"""
SELECT ids[1] AS user_id, CAST(count(*) AS BIGINT) AS rows FROM ({_IDS}) GROUP BY ids[1]"""

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({_IDS}) WHERE len(ids) > 0"""

IDENTITY_COMPONENTS_SQL = duck.components_sql(IDENTITY_EDGES_SQL)

IDENTITY_COMPONENT_SIZES_SQL = f"""
SELECT size, CAST(count(*) AS BIGINT) AS components FROM (
  SELECT component, CAST(count(*) AS BIGINT) AS size FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY component)
GROUP BY size"""

LARGEST_IDENTITY_COMPONENTS_SQL = f"""
WITH c AS ({IDENTITY_COMPONENTS_SQL}),
s AS (SELECT component, CAST(count(*) AS BIGINT) AS size FROM c GROUP BY component),
r AS (SELECT c.component, CAST(count(*) AS BIGINT) AS rows
      FROM ({_IDS}) l JOIN c ON c.id = l.ids[1] GROUP BY c.component)
SELECT s.component, s.size, coalesce(r.rows, 0) AS rows,
       CAST(row_number() OVER (ORDER BY s.size DESC, s.component) AS INTEGER) AS rank
FROM s LEFT JOIN r USING (component) ORDER BY s.size DESC, s.component LIMIT 10"""
