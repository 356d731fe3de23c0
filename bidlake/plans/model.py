"""The click-propensity job: fit, evaluate on held-out sessions, score every impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators import model as cm
from bidlake.sources.tables import clean_log, read_table


def click_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every effective impression with its click probability, label and split.

    ``holdout_auc`` repeats the area under ROC measured on held-out sessions.
    """
    # Filtered as stored (a null flag is no 1), so that the scan skips other rows.
    shown = (F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)
    log = clean_log(read_table(spark, base_dir, "ad_log").where(shown))
    impressions = cm.with_split(cm.labelled_impressions(log).select(
        "sessionid", *cm.FEATURES, "clicked"))
    fitted = cm.fit(impressions)
    scored = cm.score(fitted.model, impressions)
    return scored.select("sessionid", *cm.FEATURES, "clicked", "holdout", "click_probability",
                         F.lit(fitted.holdout_auc).alias("holdout_auc"))
