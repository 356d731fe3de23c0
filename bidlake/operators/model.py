"""Click propensity: the chance that an effective impression is clicked.

An impression (effective, request mode 2) counts as clicked when its session
also has an effective click (request mode 3).  Features are the app, ad-slot
type, device type, client OS, network and place, hashed into a fixed-width
sparse vector: no vocabulary is collected to the driver, so the model's
size does not grow with the number of apps or cities.  A logistic regression
is fitted with Spark ML on a deterministic share of sessions and evaluated
on the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import lookup_join
from bidlake.session import materialize, path_join, run_dir

FEATURES = ["appid", "adspacetype", "devicetype", "client", "networkmannerid",
            "provincename", "cityname"]
CATEGORICAL = FEATURES  # every feature is a category, numbers included
HASH_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5  # one bucket of five (by session hash) is held out


def labelled_impressions(log: DataFrame) -> DataFrame:
    """Effective impressions with ``clicked`` (1.0 if the session has an effective click)."""
    impressions = log.where((F.col("iseffective") == 1) & (F.col("requestmode") == 2))
    clicks = (log.where((F.col("iseffective") == 1) & (F.col("requestmode") == 3))
              .select("sessionid").distinct().withColumn("_clicked", F.lit(1.0)))
    # Written once, so that sizing the join and building it do not each rescan the log.
    clicks = materialize(clicks, path_join(run_dir(log.sparkSession, "click_labels"), "clicked_sessions"))
    return (lookup_join(impressions, clicks, "sessionid", "left")
            .withColumn("clicked", F.coalesce("_clicked", F.lit(0.0))).drop("_clicked"))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``holdout``: a deterministic 1-in-5 share of sessions, stable across runs."""
    bucket = F.pmod(F.xxhash64("sessionid"), F.lit(HOLDOUT_BUCKETS))
    return df.withColumn("holdout", bucket == 0)


def pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASH_FEATURES,
                           categoricalCols=CATEGORICAL)
    lr = LogisticRegression(featuresCol="features", labelCol="clicked", regParam=reg_param,
                            maxIter=max_iter, probabilityCol="probability")
    return Pipeline(stages=[hasher, lr])


@dataclass
class ClickModel:
    model: PipelineModel
    holdout_auc: float


def fit(impressions: DataFrame) -> ClickModel:
    """Fit on the training share and measure the area under ROC on the held-out share."""
    split = with_split(impressions)
    # The optimiser passes over the training rows once per iteration: keep
    # them on the executors (memory, spilling to disk) while it runs.
    training = split.where(~F.col("holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline().fit(training)
    finally:
        training.unpersist()
    scored = model.transform(split.where("holdout"))
    auc = BinaryClassificationEvaluator(labelCol="clicked", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    return ClickModel(model, auc)


def score(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Impressions with ``click_probability`` from a fitted model."""
    scored = model.transform(impressions)
    return scored.withColumn("click_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")
