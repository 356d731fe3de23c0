"""How much people resemble a seed audience, learned from their tag profiles.

A profile becomes a sparse vector of hashed tags.  A tag counts by the
logarithm of its weight, so that one busy day does not outweigh every other
habit.  No vocabulary is collected, and the model's size does not grow with
the number of tags.  A logistic regression tells seeds from other people.

How well it ranks is measured on a fifth of the people whom the measured
model has not seen.  The scores come from a model learned from everyone.
Where there are no seeds, or nobody else, there is nothing to learn and every
score is 0.5.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5  # one bucket of five (by the hash of the person) is held out


def with_terms(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``terms``: each tag of ``tags`` once, and once more each time its weight doubles.

    The term of no tag stands for the size of the whole profile.
    """
    times = lambda weight: F.floor(F.log2(1 + F.greatest(weight, F.lit(0)))).cast("int")
    size = F.aggregate("tags", F.lit(0).cast("long"), lambda total, t: total + F.greatest(t["weight"], F.lit(0)))
    tags = F.transform("tags", lambda t: F.array_repeat(t["tag"], times(t["weight"])))
    return profiles.withColumn("terms", F.concat(F.flatten(tags), F.array_repeat(F.lit(""), times(size))))


def has_both(people: DataFrame) -> bool:
    """Whether there are both seeds and others among ``people``."""
    seeds, others = people.agg(F.count_if("seed"), F.count_if(~F.col("seed"))).first()
    return seeds > 0 and others > 0


def learn(people: DataFrame, reg_param: float = 0.01, max_iter: int = 30) -> PipelineModel | None:
    """A model that tells the seeds of ``people`` (``terms``, ``seed``) from the others; none without both."""
    if not has_both(people):
        return None
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_FEATURES)
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    # The optimiser passes over the people once per iteration.
    labelled = people.select("terms", F.col("seed").cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[hashed, regression]).fit(labelled)
    finally:
        labelled.unpersist()


def held_out_ranking(people: DataFrame, person: str) -> float | None:
    """The share of pairs of a seed and another person, both left out of learning, that are ranked right.

    None where no such pair is left out, or nothing can be learned from the rest.
    """
    left_out = F.pmod(F.xxhash64(person), F.lit(HOLDOUT_BUCKETS)) == 0
    judged = people.where(left_out)
    model = learn(people.where(~left_out)) if has_both(judged) else None
    if model is None:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        model.transform(judged.withColumn("label", F.col("seed").cast("double"))))


def with_scores(people: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``people`` with ``score``, from 0 to 1; equal profiles score the same."""
    if model is None:
        return people.withColumn("score", F.lit(0.5))
    scored = model.transform(people).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*people.columns, "score")
