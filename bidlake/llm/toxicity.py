"""A toxicity score for whole texts, learned from labelled ones.

The features of a text are the character n-grams (runs of 4, 6 and 8 bytes
of the lower-cased text, with every ASCII character that is no letter read as
a space) that occur in it, counted once each.  Every feature is
scaled by its naive Bayes log-count ratio: how much more often it occurs in
toxic than in clean training texts.  A logistic regression on the scaled
features gives the score.  N-grams are hashed into a fixed number of
buckets, and only the buckets whose ratio stands out clearly from chance
become features, so that a long clean text does not gather a score from
thousands of meaningless ones.

The model is fitted on at most ``max_training`` labelled texts, chosen by a
hash of their id; it is a table of fixed size that every task gets.  Every
text is scored whole.

A null or empty text has no features and gets the score of the bare
intercept.  Labels other than 0 and 1 and ids that are null are not learned
from; where one of the two labels is missing altogether, every text gets
the one label that there is (0 without any).  Repeated rows are scored
each; other columns pass through, and those named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.llm.texts import blocks, lower_ascii, read_table, text_column, utf8, with_columns_in_batches

SIZES = (4, 6, 8)
BUCKETS = 1 << 20
# Labelled texts that the model is fitted on at most.
MAX_TRAINING = 6_000
# A bucket becomes a feature if its ratio differs from 0 by so many standard errors.
MIN_DEVIATION = 4.0
RIDGE = 1e-3


@dataclass(frozen=True)
class Model:
    """``weights`` by feature (0 is no feature), ``feature`` by n-gram bucket, and the intercept."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, found: np.ndarray) -> float:
        """The chance that a text with the distinct features ``found`` is toxic."""
        return float(_chance(self.intercept + self.weights[found].sum()))


def _chance(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """A row for each n-gram size: the bucket of the n-gram that begins at each byte.

    The last places, where no n-gram of that size begins, hold bucket 0.
    """
    data = lower_ascii(data)
    data = np.where((data < 128) & ((data < 97) | (data > 122)), np.uint8(32), data).astype(np.uint32)
    made = np.zeros((len(SIZES), len(data)), np.uint32)
    name = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        count = len(data) - size + 1
        if count <= 0:
            break
        name = name[:count] * np.uint32(0x01000193) + data[size - 1:] + np.uint32(1)
        if size in SIZES:
            mixed = (name ^ (name >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            made[SIZES.index(size), :count] = (mixed >> np.uint32(12)) % np.uint32(BUCKETS - 1) + np.uint32(1)
    return made


def distinct_features(data: np.ndarray, offsets: np.ndarray, feature: np.ndarray) -> list[np.ndarray]:
    """The distinct features of each text; n-grams never reach into the next text."""
    found = []
    for start, end in blocks(offsets):
        some = feature[ngram_buckets(data[offsets[start]:offsets[end]])]
        for i in range(start, end):
            low, high = offsets[i] - offsets[start], offsets[i + 1] - offsets[start]
            own = [row[low:max(low, high - size + 1)] for row, size in zip(some, SIZES, strict=True)]
            found.append(np.unique(np.concatenate([row[row > 0] for row in own])))
    return found


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """The model for the labelled ``texts``."""
    toxic = toxic.astype(bool)
    nothing = np.zeros(BUCKETS, np.int32)
    if toxic.all() or not toxic.any():
        return Model(nothing, np.zeros(1), 500.0 if len(toxic) and toxic.all() else -500.0)
    data, offsets = utf8(texts)
    every = np.arange(BUCKETS, dtype=np.int32)
    counts = np.zeros((2, BUCKETS))
    for i, label in enumerate(toxic):
        part = data[offsets[i]:offsets[i + 1]]
        for own in distinct_features(part, np.array([0, len(part)]), every):
            counts[int(label), own] += 1
    texts_of = np.array([[(~toxic).sum()], [toxic.sum()]])
    shares = (counts + 0.5) / (texts_of + 1)
    ratio = np.log(shares[1] / (1 - shares[1])) - np.log(shares[0] / (1 - shares[0]))
    error = np.sqrt((1 / (counts + 0.5) + 1 / (texts_of - counts + 0.5)).sum(axis=0))
    chosen = np.flatnonzero(np.abs(ratio) / error > MIN_DEVIATION)
    feature = nothing
    feature[chosen] = np.arange(1, len(chosen) + 1)
    scale = np.concatenate([[0.0], ratio[chosen]])
    found = distinct_features(data, offsets, feature)
    columns = np.concatenate(found)
    rows = np.repeat(np.arange(len(found)), list(map(len, found)))
    weights, intercept = _logistic(rows, columns, scale, toxic)
    return Model(feature, weights * scale, intercept)


def _logistic(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, toxic: np.ndarray,
              steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient descent.

    The value of text ``rows[k]`` in feature ``columns[k]`` is the feature's
    ``scale``.  A text of the rarer label weighs more, by the square root of
    how much rarer it is.  Each weight has a step of its own, from the bound
    on the curvature that the absolute values of its texts give.
    """
    values, texts = scale[columns], len(toxic)
    balance = np.sqrt(np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())))
    reach = (np.bincount(rows, np.abs(values), texts) + 1) * balance
    curvature = np.append(np.bincount(columns, np.abs(values) * reach[rows], len(scale)), reach.sum()) / (4 * texts)
    rate = 1 / (curvature + RIDGE)
    weights = ahead = np.zeros(len(scale) + 1)
    for step in range(steps):
        logits = np.bincount(rows, values * ahead[columns], texts) + ahead[-1]
        error = (_chance(logits) - toxic) * balance
        slope = np.append(np.bincount(columns, values * error[rows], len(scale)), error.sum()) / texts
        slope[:-1] += RIDGE * ahead[:-1]
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_training: int = MAX_TRAINING) -> Model:
    """The model fitted on at most ``max_training`` texts with a label of 0 or 1."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, label)
    chosen = usable.groupBy(doc_id).agg(F.max(label).alias(label)).orderBy(F.xxhash64(doc_id), doc_id)
    texts = text_column(docs.select(doc_id, text), text)
    rows = texts.join(F.broadcast(chosen.limit(max_training)), doc_id).select(doc_id, text, label)
    # Ids repeat in few tables; the order makes the fit the same on every run.
    found = rows.orderBy(F.xxhash64(doc_id), doc_id, text).limit(max_training).toArrow().combine_chunks()
    column = found[text].combine_chunks() if found.num_rows else pa.array([], pa.string())
    return fit(column, found[label].to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text", result: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        own = shared.value
        return lambda column: [pa.array(
            [own.score(found) for found in distinct_features(*utf8(column), own.feature)], pa.float64())]

    return with_columns_in_batches(text_column(docs, text), [text], [T.StructField(result, T.DoubleType())], setup)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic")
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
