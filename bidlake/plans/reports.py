"""Funnel reports over the ad log, one job per reporting dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions import log_day
from bidlake.operators import funnel as fn
from bidlake.operators.lookups import load_app_dict, repair_app_name
from bidlake.plans import duck
from bidlake.session import path_join, run_dir
from bidlake.sources import sinks
from bidlake.sources.tables import ad_log, read_table


# Session settings naming the database that receives the location report.
REPORT_JDBC_URL = "spark.bidlake.report.jdbc.url"
REPORT_JDBC_TABLE = "spark.bidlake.report.jdbc.table"
REPORT_JDBC_PREFIX = "spark.bidlake.report.jdbc.property."


def location_report(spark: SparkSession, base_dir: str, jdbc_url: str | None = None,
                    jdbc_table: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Funnel per province and city, ordered by province.

    When a database is named (``jdbc_url``, or the session setting
    ``spark.bidlake.report.jdbc.url``) the report is also written to its
    table (``jdbc_table``, ``spark.bidlake.report.jdbc.table``, default
    ``location_report``), failing if that table already exists.  Connection
    properties come from ``jdbc_properties`` or the session settings
    ``spark.bidlake.report.jdbc.property.<name>``.
    """
    keys = ["provincename", "cityname"]
    report = fn.funnel_report(ad_log(spark, base_dir), keys).orderBy(*keys)
    url = jdbc_url or spark.conf.get(REPORT_JDBC_URL, None)
    if url:
        table = jdbc_table or spark.conf.get(REPORT_JDBC_TABLE, "location_report")
        properties = jdbc_properties
        if properties is None:
            properties = {k[len(REPORT_JDBC_PREFIX):]: v for k, v in spark.sparkContext.getConf().getAll()
                          if k.startswith(REPORT_JDBC_PREFIX)}
        sinks.write_jdbc(report, url, table, properties, mode="error")
    return report


def carrier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per mobile carrier, ordered by carrier id."""
    keys = ["ispid", "ispname"]
    return fn.funnel_report(ad_log(spark, base_dir), keys).orderBy(*keys)


def network_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per network type, ordered by network id."""
    keys = ["networkmannerid", "networkmannername"]
    return fn.funnel_report(ad_log(spark, base_dir), keys).orderBy(*keys)


def device_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per device type, labelled phone or tablet after grouping.

    Grouping is by the raw ``devicetype``, so several rows may share the
    tablet label; rows are ordered by label.
    """
    report = fn.funnel_report(ad_log(spark, base_dir), ["devicetype"])
    return (report.select(fn.device_label().alias("device_label"), *fn.FUNNEL_COLUMNS, "devicetype")
            .orderBy("device_label", "devicetype").drop("devicetype"))


def os_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per client OS code, labelled android, ios or other; ordered by label."""
    report = fn.funnel_report(ad_log(spark, base_dir), ["client"])
    return (report.select(fn.os_label().alias("os_label"), "client", *fn.FUNNEL_COLUMNS)
            .orderBy("os_label", "client"))


def funnel_by_app_and_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per app id and ad platform (channel)."""
    return fn.funnel_report(ad_log(spark, base_dir), ["appid", "adplatformproviderid"])


def funnel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per request day: the first 10 characters of the request time text."""
    log = ad_log(spark, base_dir).withColumn("request_day", F.substring("requestdate", 1, 10))
    return fn.funnel_report(log, ["request_day"])


def funnel_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per request hour: the first 13 characters of the request time text.

    For intraday pacing: how requests, wins and spend move through the day.
    The hour is cut from the text as logged, like the day in ``funnel_by_day``.
    """
    log = ad_log(spark, base_dir).withColumn("request_hour", F.substring("requestdate", 1, 13))
    return fn.funnel_report(log, ["request_hour"])


def funnel_by_city_and_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per province, city and app id."""
    return fn.funnel_report(ad_log(spark, base_dir), ["provincename", "cityname", "appid"])


def funnel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row funnel over the whole log: the total every report adds up to."""
    return fn.funnel_report(ad_log(spark, base_dir), [])


# The province and city funnel without rates, as one SQL statement over the
# cleaned log (bound as a DataFrame parameter, so no view is registered).
LOCATION_FUNNEL_SPARK_SQL = """
SELECT provincename, cityname,
  count_if(requestmode = 1 AND processnode >= 1) AS raw_requests,
  count_if(requestmode = 1 AND processnode >= 2) AS valid_requests,
  count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
  count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid != 0) AS wins,
  count_if(iseffective = 1 AND requestmode = 2) AS impressions,
  count_if(iseffective = 1 AND requestmode = 3) AS clicks,
  (CAST(coalesce(sum(try_cast(winprice AS DECIMAL(28,6)))
       FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
              AND abs(winprice) < 1e15 AND try_cast(winprice AS DECIMAL(28,6)) = winprice), 0) AS DOUBLE)
   + coalesce(sum(winprice)
       FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(winprice)
              AND NOT (abs(winprice) < 1e15 AND try_cast(winprice AS DECIMAL(28,6)) = winprice)), 0)
  ) / 1000 AS ad_cost,
  (CAST(coalesce(sum(try_cast(adpayment AS DECIMAL(28,6)))
       FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
              AND abs(adpayment) < 1e15 AND try_cast(adpayment AS DECIMAL(28,6)) = adpayment), 0) AS DOUBLE)
   + coalesce(sum(adpayment)
       FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(adpayment)
              AND NOT (abs(adpayment) < 1e15 AND try_cast(adpayment AS DECIMAL(28,6)) = adpayment)), 0)
  ) / 1000 AS ad_spend
FROM {log}
GROUP BY provincename, cityname
"""


def location_report_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province and city funnel without rates, stated as SQL."""
    return spark.sql(LOCATION_FUNNEL_SPARK_SQL, log=ad_log(spark, base_dir))


def app_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel measures (no rates) per app name, unknown names repaired from the dictionary."""
    app_dict = load_app_dict(read_table(spark, base_dir, "app_dict_lines"))
    log = repair_app_name(ad_log(spark, base_dir), app_dict)
    return fn.funnel_measures(log, ["appname"])


def _daily_groups() -> dict[str, list[Column]]:
    """The groups of each nightly report, by the report's name."""
    return {
        "location": [F.col("provincename"), F.col("cityname")],
        "carrier": [F.col("ispid"), F.col("ispname")],
        "network": [F.col("networkmannerid"), F.col("networkmannername")],
        "device": [fn.device_label(), F.col("devicetype")],
        "os": [fn.os_label(), F.col("client")],
        "app": [F.col("appname")],
    }


def daily_reports_build(spark: SparkSession, base_dir: str, days: Iterable[str] | None = None,
                        table_path: str | None = None) -> DataFrame:
    """All six funnel reports for every day of the log, in one table kept by day for dashboards.

    One pass over the log gives each row to every report; they are then
    aggregated together, so on each day all reports add up to the same totals.
    Rows without a request date are reported under a null day.  ``days``
    limits the run to these days.  Only days with rows are replaced in the
    table at ``table_path``; rerunning a day changes nothing.
    """
    log = ad_log(spark, base_dir).withColumn("day", log_day("requestdate"))
    if days is not None:
        log = log.where(F.col("day").isin([F.lit(day).cast("date") for day in days]))
    log = repair_app_name(log, load_app_dict(read_table(spark, base_dir, "app_dict_lines")))
    reports = F.array(*[F.struct(F.lit(name).alias("report"), F.array(*[g.cast("string") for g in groups]).alias("groups"))
                        for name, groups in _daily_groups().items()])
    made = fn.funnel_report(log.select("*", F.inline(reports)), ["day", "report", "groups"])
    path = table_path or path_join(run_dir(spark, "daily_reports"), "reports")
    sinks.replace_days(made, path)
    return spark.read.schema(made.schema).parquet(path).select(*made.columns)


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log rows per province and city."""
    return ad_log(spark, base_dir).groupBy("provincename", "cityname").count()


# ---------------------------------------------------------------------------
# DuckDB reference SQL over the raw tables.

LOCATION_FUNNEL_SQL = duck.funnel_sql(["provincename", "cityname"])
CARRIER_FUNNEL_SQL = duck.funnel_sql(["ispid", "ispname"])
NETWORK_FUNNEL_SQL = duck.funnel_sql(["networkmannerid", "networkmannername"])
DEVICE_FUNNEL_SQL = (
    "SELECT CASE WHEN devicetype = 1 THEN '手机' ELSE '平板' END AS device_label, "
    + ", ".join(fn.FUNNEL_COLUMNS)
    + " FROM (" + duck.funnel_sql(["devicetype"]) + ")"
)
OS_FUNNEL_SQL = (
    "SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os_label, client, "
    + ", ".join(fn.FUNNEL_COLUMNS)
    + " FROM (" + duck.funnel_sql(["client"]) + ")"
)
APP_CHANNEL_FUNNEL_SQL = duck.funnel_sql(["appid", "adplatformproviderid"])
DAY_FUNNEL_SQL = duck.funnel_sql(["request_day"], ["substr(requestdate, 1, 10)"])
HOUR_FUNNEL_SQL = duck.funnel_sql(["request_hour"], ["substr(requestdate, 1, 13)"])
CITY_APP_FUNNEL_SQL = duck.funnel_sql(["provincename", "cityname", "appid"])
TOTAL_FUNNEL_SQL = duck.funnel_sql([])
LOCATION_MEASURES_SQL = duck.funnel_sql(["provincename", "cityname"], rates=False)

APP_DICT_SQL = """
SELECT appid, arg_max(name, line_no) AS dict_name FROM (
  SELECT string_split(value, chr(9)) AS f, line_no FROM app_dict_lines
) d, LATERAL (SELECT f[5] AS appid, f[2] AS name)
WHERE len(f) >= 5
GROUP BY appid
"""

APP_NAME_MEASURES_SQL = duck.funnel_sql(
    ["appname"],
    ["CASE WHEN l.appname = '其他' THEN coalesce(l.dict_name, '其他') ELSE l.appname END"],
    rates=False,
    source=f"SELECT l.*, d.dict_name FROM ({duck.CLEAN_LOG}) l LEFT JOIN ({APP_DICT_SQL}) d ON l.appid = d.appid",
)

_REPAIRED_LOG = f"""
SELECT l.* REPLACE (CASE WHEN l.appname = '其他' THEN coalesce(d.dict_name, '其他') ELSE l.appname END AS appname), {duck.log_day()} AS day
FROM ({duck.CLEAN_LOG}) l LEFT JOIN ({APP_DICT_SQL}) d ON l.appid = d.appid"""

_DAILY_GROUPS_SQL = {
    "location": "[provincename, cityname]", "carrier": "[CAST(ispid AS VARCHAR), ispname]",
    "network": "[CAST(networkmannerid AS VARCHAR), networkmannername]",
    "device": "[CASE WHEN devicetype = 1 THEN '手机' ELSE '平板' END, CAST(devicetype AS VARCHAR)]",
    "os": "[CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END, CAST(client AS VARCHAR)]", "app": "[appname]",
}
DAILY_REPORTS_SQL = " UNION ALL ".join(
    duck.funnel_sql(["day", "report", "groups"], ["day", f"'{name}'", groups], source=_REPAIRED_LOG) for name, groups in _DAILY_GROUPS_SQL.items())

REGION_COUNTS_SQL = f"""
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS count
FROM ({duck.CLEAN_LOG}) GROUP BY provincename, cityname
"""
