"""Approximate audience and price statistics over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators import approx
from bidlake.operators import tags as tg
from bidlake.operators.identity import primary_user_id, user_ids, with_user_ids
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.sources.tables import ad_log, clean_log, read_table


def approx_distinct_ids_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users (primary ids) reached by each app."""
    rows = ad_log(spark, base_dir).select("appid", primary_user_id().alias("user_id"))
    rows = rows.where(F.col("user_id").isNotNull())
    return approx.distinct_estimate(rows, ["appid"], "user_id", "users_estimate")


def approx_distinct_ids_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct device ids (every id of a row) per province and city."""
    rows = ad_log(spark, base_dir).select("provincename", "cityname",
                                          F.explode(user_ids()).alias("id"))
    return approx.distinct_estimate(rows, ["provincename", "cityname"], "id", "ids_estimate")


def approx_tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users (primary ids) emitting each tag of the nine families."""
    log = with_user_ids(ad_log(spark, base_dir), "ids").where(F.size("ids") > 0)
    log = log.withColumn("user_id", F.col("ids")[0])
    rows = tg.row_tags(log, tg.FAMILIES,
                       app_dict=load_app_dict(read_table(spark, base_dir, "app_dict_lines")),
                       geo_cache=read_table(spark, base_dir, "geo_cache"))
    stops = load_stopwords(read_table(spark, base_dir, "stop_words"))
    entries = tg.tag_entries(F.col("plain"), F.col("words"), weights=False,
                             weighted=F.col("weighted"))
    emitted = tg.entry_weights(rows, entries, ["user_id"], stops)
    return approx.distinct_estimate(emitted, ["tag"], "user_id", "users_estimate",
                                    rsd=approx.MANY_GROUPS_RSD)


def approx_winprice_quantiles_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile winning price (in units) per province and city."""
    # Filtered as stored (a null flag is no 1), so that the scan skips other rows.
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    log = clean_log(read_table(spark, base_dir, "ad_log").where(won))
    finite = ~F.isnan("winprice") & (F.abs("winprice") != float("inf"))
    prices = log.where(finite).select("provincename", "cityname",
                                   (F.col("winprice") / 1000.0).alias("price"))
    q = approx.quantiles(prices, ["provincename", "cityname"], "price", [0.5, 0.9], ["p50", "p90"])
    return q.select("provincename", "cityname", F.col("n").alias("wins"), "p50", "p90")
