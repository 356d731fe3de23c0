"""The funnel: golden case, zero divisors, ordering and totals across reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidlake.operators import funnel as fn
from bidlake.plans import reports
from tests.builders import log_rows

COLUMNS = ["provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
           "isbid", "iswin", "adorderid", "winprice", "adpayment"]
ROWS = [
    ("A", "a", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("A", "a", 1, 3, 1, 1, 1, 1, 7, 2000.0, 3000.0),
    ("A", "a", 1, 4, 1, 1, 1, 1, 0, 500.0, 1000.0),
    ("A", "a", 2, 3, 1, 0, 1, 1, 7, 9000.0, 9000.0),
    ("A", "a", 2, 0, 1, 1, 0, 0, 7, 9000.0, 9000.0),
    ("A", "a", 3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    ("B", "b", 3, 0, 1, 1, 0, 1, 7, 1000.0, 1500.0),
    ("C", "c", 2, 3, 0, 1, 1, 1, 7, 9000.0, 9000.0),
]
EXPECTED = {
    ("A", "a"): (3, 2, 1, 2, 1, 0.5, 2, 1, 0.5, 2.5, 4.0),
    ("B", "b"): (0, 0, 0, 0, 1, 0.0, 0, 1, 0.0, 1.0, 1.5),
    ("C", "c"): (0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0.0, 0.0),
}


def _log(spark):
    return log_rows(spark, [dict(zip(COLUMNS, r)) for r in ROWS])


def test_funnel_golden(spark):
    got = fn.funnel_report(_log(spark), ["provincename", "cityname"]).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == EXPECTED


def test_ieee_rates(spark):
    got = {r.provincename: r for r in
           fn.funnel_report(_log(spark), ["provincename", "cityname"], on_zero="ieee").collect()}
    assert got["B"].win_rate == math.inf and got["B"].click_rate == math.inf
    assert math.isnan(got["C"].win_rate) and math.isnan(got["C"].click_rate)


def test_nan_price_adds_nothing(spark):
    rows = [dict(zip(COLUMNS, r)) for r in ROWS[:2]]
    rows.append({**rows[1], "winprice": float("nan")})
    got = fn.funnel_report(log_rows(spark, rows), []).first()
    assert got.ad_cost == 2.0 and got.wins == 2


def test_location_report_is_ordered_by_province(spark, sf01):
    rows = reports.location_report(spark, sf01).collect()
    provinces = [r.provincename for r in rows]
    assert provinces == sorted(provinces)


def test_reports_add_up_to_totals(spark, sf01):
    totals = reports.funnel_totals(spark, sf01).first()
    for report in (reports.location_report, reports.carrier_report, reports.network_report,
                   reports.device_report, reports.os_report, reports.funnel_by_day,
                   reports.funnel_by_hour):
        rows = report(spark, sf01).collect()
        for measure in ("raw_requests", "bids", "wins", "impressions", "clicks"):
            assert sum(r[measure] for r in rows) == totals[measure]
        assert math.isclose(sum(r.ad_cost for r in rows), totals.ad_cost, rel_tol=1e-9)


def test_report_scan_reads_only_needed_columns(spark, sf01):
    plan = reports.location_report(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "title" not in plan and "keywords" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_chinese_headers(spark):
    report = fn.with_chinese_headers(fn.funnel_report(_log(spark), ["provincename", "cityname"]))
    assert report.columns[2] == "原始请求" and report.columns[-1] == "广告消费"


def test_funnel_by_hour_cuts_the_logged_text(spark):
    rows = [{"requestdate": "2016-10-01 06:19:17", "requestmode": 1, "processnode": 3},
            {"requestdate": "2016-10-01 06:59:59", "requestmode": 1, "processnode": 1},
            {"requestdate": "2016-10-01 7:00:00", "requestmode": 1, "processnode": 1},
            {"requestdate": None, "requestmode": 1, "processnode": 2}]
    log = log_rows(spark, rows).withColumn("request_hour", F.substring("requestdate", 1, 13))
    got = {r.request_hour: r.raw_requests for r in fn.funnel_report(log, ["request_hour"]).collect()}
    assert got == {"2016-10-01 06": 2, "2016-10-01 7:": 1, "": 1}


@pytest.mark.parametrize("prices,cost", [
    ([float("inf"), 2000.0], float("inf")),
    ([1e23, 2000.0], 1e23 / 1000),
    ([float("nan"), 2000.0, 500.0], 2.5),
])
def test_large_and_infinite_prices_count(spark, prices, cost):
    won = {"iseffective": 1, "isbilling": 1, "iswin": 1}
    log = log_rows(spark, [{**won, "winprice": price} for price in prices])
    assert fn.funnel_measures(log, []).first().ad_cost == cost
    stated = spark.sql(reports.LOCATION_FUNNEL_SPARK_SQL, log=log).agg({"ad_cost": "sum"}).first()[0]
    assert stated == cost


def test_prices_keep_all_their_digits(spark):
    won = {"iseffective": 1, "isbilling": 1, "iswin": 1}
    log = log_rows(spark, [won | {"winprice": 0.0000004}] * 5 + [won | {"adpayment": price} for price in (1e17, 2.5, float("nan"))])
    totals = [fn.funnel_report(log, []), spark.sql(reports.LOCATION_FUNNEL_SPARK_SQL, log=log)]
    for row in (total.first() for total in totals):
        assert row.ad_cost == pytest.approx(2e-9) and row.ad_spend == pytest.approx(1e14 + 0.0025)
