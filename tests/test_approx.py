"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math

import os

import pytest
from pyspark.sql import functions as F

from bidlake.operators import tags as tg
from bidlake.operators.identity import primary_user_id, user_ids, with_user_ids
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.plans import stats
from bidlake.sources.tables import ad_log, read_table


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _within(estimates: dict, exact: dict) -> None:
    assert set(estimates) == set(exact)
    bad = [k for k in exact if abs(estimates[k] - exact[k]) > max(0.05 * exact[k], 2)]
    assert len(bad) <= len(exact) // 100


def test_distinct_ids_by_app(spark, base):
    log = ad_log(spark, base)
    exact = {r.appid: r.n for r in log.select("appid", primary_user_id().alias("u")).where("u IS NOT NULL")
             .groupBy("appid").agg(F.countDistinct("u").alias("n")).collect()}
    got = {r.appid: r.users_estimate for r in stats.approx_distinct_ids_by_app(spark, base).collect()}
    _within(got, exact)


def test_distinct_ids_by_city(spark, base):
    log = ad_log(spark, base)
    exact = {(r.provincename, r.cityname): r.n for r in
             log.select("provincename", "cityname", F.explode(user_ids()).alias("i"))
             .groupBy("provincename", "cityname").agg(F.countDistinct("i").alias("n")).collect()}
    got = {(r.provincename, r.cityname): r.ids_estimate
           for r in stats.approx_distinct_ids_by_city(spark, base).collect()}
    _within(got, exact)


def test_tag_reach(spark, base):
    log = with_user_ids(ad_log(spark, base), "ids").where(F.size("ids") > 0).withColumn("user_id", F.col("ids")[0])
    rows = tg.row_tags(log, tg.FAMILIES, app_dict=load_app_dict(read_table(spark, base, "app_dict_lines")),
                       geo_cache=read_table(spark, base, "geo_cache"))
    weights = tg.entry_weights(rows, tg.tag_entries(F.col("plain"), F.col("words")), ["user_id"],
                               load_stopwords(read_table(spark, base, "stop_words")))
    exact = {r.tag: r.n for r in weights.groupBy("tag").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.tag: r.users_estimate for r in stats.approx_tag_reach(spark, base).collect()}
    _within(got, exact)


def test_winprice_quantiles(spark, base):
    log = ad_log(spark, base)
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(winprice)")
    prices = {}
    for r in won.select("provincename", "cityname", (F.col("winprice") / 1000).alias("p")).collect():
        prices.setdefault((r.provincename, r.cityname), []).append(r.p)
    got = {(r.provincename, r.cityname): r for r in stats.approx_winprice_quantiles_by_city(spark, base).collect()}
    assert set(got) == set(prices)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.wins == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo = min(max(math.floor(q * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(q * n + 0.01 * n), 1), n)
            assert values[lo - 1] <= value <= values[hi - 1]
