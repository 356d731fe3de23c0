"""Approximate statistics: distinct counts (HyperLogLog++) and quantiles.

Both sketches merge partially on every task, so per-group state is a fixed
few kilobytes no matter how many rows or how skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.  1% keeps
# practically every estimate within 5% (five standard deviations); it costs
# 12 KB of registers per group and task, which suits few groups (cities,
# apps).  With many groups (every tag) 2% halves the state and still keeps
# all but about 0.2% of large groups within 5%; small groups are counted
# almost exactly either way.
DISTINCT_RSD = 0.01
MANY_GROUPS_RSD = 0.02
# Rank accuracy of the quantile sketch: an error of 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, name: str,
                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null ``value``s per group, as a double."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
              names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, plus the exact row count ``n``."""
    sketch = F.percentile_approx(value, list(probabilities), accuracy).alias("_q")
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch)
    return grouped.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
