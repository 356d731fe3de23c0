"""The request-to-spend funnel: nine measures and two rates per group.

Counts:

* ``raw_requests``, ``valid_requests``, ``ad_requests``: requests
  (``requestmode = 1``) that reached process node >= 1, >= 2 and exactly 3;
* ``bids``: effective, billed bids; ``wins``: effective, billed wins that carry
  an ad order (``adorderid != 0``), so ``win_rate`` may exceed 1;
* ``impressions``, ``clicks``: effective rows of request mode 2 and 3.

Money (``ad_cost`` from ``winprice``, ``ad_spend`` from ``adpayment``) is
summed over effective, billed wins and reported in units (stored values are
thousandths).  It is summed as ``decimal(28, 6)`` so that the total does not
depend on the order in which partitions are combined; prices too large for that
(infinite ones included) or with more digits are summed as doubles.  NaN prices
add nothing.

Flags are true only when equal to 1.  All measures are plain aggregates, so
Spark computes them with a partial (map-side) aggregation before the shuffle:
a hot group costs one row per task, never one task's worth of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "ad_cost", "ad_spend",
]
FUNNEL_COLUMNS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "win_rate",
    "impressions", "clicks", "click_rate", "ad_cost", "ad_spend",
]

MONEY_TYPE = "decimal(28,6)"
# Prices below this are summed as decimals; a sum of 10^17 of them still fits.
EXACT_BELOW = 1e15


def _is(c: str) -> Column:
    return F.col(c) == 1


def request_flags() -> dict[str, Column]:
    """Raw, valid and ad request conditions."""
    request = F.col("requestmode") == 1
    node = F.col("processnode")
    return {
        "raw_requests": request & (node >= 1),
        "valid_requests": request & (node >= 2),
        "ad_requests": request & (node == 3),
    }


def exposure_flags() -> dict[str, Column]:
    """Impression and click conditions."""
    effective = _is("iseffective")
    return {
        "impressions": effective & (F.col("requestmode") == 2),
        "clicks": effective & (F.col("requestmode") == 3),
    }


def auction_flags() -> dict[str, Column]:
    """Bid and win conditions, and the condition under which money counts."""
    billed = _is("iseffective") & _is("isbilling")
    won = billed & _is("iswin")
    return {
        "bids": billed & _is("isbid"),
        "wins": won & (F.col("adorderid") != 0),
        "money": won,
    }


def _money(price: str, condition: Column) -> Column:
    amount = F.col(price)
    exact = (F.abs(amount) < EXACT_BELOW) & (amount.try_cast(MONEY_TYPE).cast("double") == amount)
    total = F.sum(F.when(condition & exact, amount.try_cast(MONEY_TYPE)))
    large = F.sum(F.when(condition & ~exact & ~F.isnan(amount), amount))
    return (F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))) / F.lit(1000.0)


def measure_aggregates() -> list[Column]:
    """The nine measures as aggregate expressions, in report order."""
    flags = {**request_flags(), **exposure_flags(), **auction_flags()}
    counts = [
        F.count_if(flags[name]).alias(name)
        for name in ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                     "impressions", "clicks"]
    ]
    return counts + [
        _money("winprice", flags["money"]).alias("ad_cost"),
        _money("adpayment", flags["money"]).alias("ad_spend"),
    ]


def ratio(numerator: str, denominator: str, on_zero: str = "zero") -> Column:
    """``numerator / denominator``; a zero divisor gives 0.0, or IEEE NaN/Infinity."""
    n = F.col(numerator).cast("double")
    d = F.col(denominator).cast("double")
    if on_zero == "ieee":
        return F.when(d == 0, F.when(n == 0, F.lit(float("nan"))).otherwise(
            F.lit(float("inf")) * F.signum(n))).otherwise(n / d)
    if on_zero != "zero":
        raise ValueError("on_zero must be 'zero' or 'ieee'")
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def with_rates(measures: DataFrame, keys: Sequence[str], on_zero: str = "zero") -> DataFrame:
    """Add ``win_rate`` and ``click_rate`` and put the columns in report order."""
    return measures.select(
        *keys,
        "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
        ratio("wins", "bids", on_zero).alias("win_rate"),
        "impressions", "clicks",
        ratio("clicks", "impressions", on_zero).alias("click_rate"),
        "ad_cost", "ad_spend",
    )


def funnel_measures(log: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The nine measures per group of ``keys`` (no rates); no keys gives one row."""
    grouped = log.groupBy(*keys) if keys else log.groupBy()
    return grouped.agg(*measure_aggregates())


def funnel_report(log: DataFrame, keys: Sequence[str], on_zero: str = "zero") -> DataFrame:
    """Measures and rates per group of ``keys``."""
    return with_rates(funnel_measures(log, keys), keys, on_zero)


def device_label() -> Column:
    """Device type label: '手机' (phone) for 1, '平板' (tablet) otherwise."""
    return F.when(F.col("devicetype") == 1, F.lit("手机")).otherwise(F.lit("平板"))


def os_label() -> Column:
    """Client OS label: 'android' for 1, 'ios' for 2, '其他' (other) otherwise."""
    return (F.when(F.col("client") == 1, F.lit("android"))
            .when(F.col("client") == 2, F.lit("ios"))
            .otherwise(F.lit("其他")))


# Chinese report headers, in the order of FUNNEL_COLUMNS, for reports that
# are published with the original column names.
CHINESE_HEADERS = {
    "raw_requests": "原始请求", "valid_requests": "有效请求", "ad_requests": "广告请求",
    "bids": "参与竞价数", "wins": "竞价成功数", "win_rate": "竞价成功率",
    "impressions": "展示量", "clicks": "点击量", "click_rate": "点击率",
    "ad_cost": "广告成本", "ad_spend": "广告消费",
}


def with_chinese_headers(report: DataFrame) -> DataFrame:
    """Rename funnel columns to their Chinese headers; key columns keep their names."""
    return report.select(
        *[F.col(c).alias(CHINESE_HEADERS.get(c, c)) for c in report.columns]
    )
