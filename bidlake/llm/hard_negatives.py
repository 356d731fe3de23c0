"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A row's score is its inner product with the anchor.  An anchor's positives are
the other rows of its label with the highest scores; the negatives of a
positive are the best rows of other labels within a window below its score.

Every shard (see ``shards``) is an inverted multi-index: two codebooks, one
for each half of the components, and a cell for each pair of their codewords.
With the farthest row of a codeword as its radius, every half has an upper
bound for its part of a score.  A heap visits the cells by the sum of both
bounds, highest first.  The search of a window ends once it holds enough rows
that score more than any cell left can, or once no cell left reaches it.
Codebooks are fitted on at most ``SAMPLE_ROWS`` rows of a shard; every row is
indexed, and results are exact.  The rows of a cell lie side by side, sorted by
label, and are multiplied where they lie, in double precision while that is
exact.

Components and scores are whole numbers, scores within 64 bits; higher ones
come first, and of equal ones the smaller id.  Rows without an id, a label or a
vector take no part.  Only vectors with the same number of components are
compared.  An anchor is never compared with rows of its own id.  Rows that
repeat an id are rows of their own; a repeated anchor counts once for each
distinct vector and label.  Where fewer rows qualify, all are returned, and an
anchor or positive without any has no row.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlake.llm.shards import matrix, search_shards
from bidlake.session import materialize, path_join, run_dir

SAMPLE_ROWS = 10_000
CODEWORDS = 64
# On average; visiting a cell takes about as long as multiplying a few hundred rows.
CELL_ROWS = 256
FITTING_ROUNDS = 5
# Rows that a search scores at first; then twice as many each time.
SCORED_ROWS = 512
# Room for rounding, as a share of the largest possible score.
ROUNDING = 1e-9
LEAST, MOST = -(1 << 63), (1 << 63) - 1
# Sums of whole numbers are exact in double precision below 2**53; the rest is room for rounding in their bound.
EXACT = 2.0**52


class Half:
    """A codebook for some of the components: its codewords, each row's codeword, and each codeword's radius."""

    def __init__(self, part: np.ndarray, codewords: int):
        part = part.astype(np.float64)
        sample = part[::-(-len(part) // SAMPLE_ROWS)]
        self.words = np.unique(sample[::max(1, len(sample) // codewords)], axis=0)[:codewords]
        for _ in range(FITTING_ROUNDS):
            code = self.nearest(sample)
            held = np.bincount(code, minlength=len(self.words))
            order = np.argsort(code, kind="stable")
            starts = np.concatenate([[0], np.cumsum(held)[:-1]])[held > 0]
            self.words[held > 0] = np.add.reduceat(sample[order], starts) / held[held > 0, None]
        self.code = self.nearest(part)
        self.radius = np.zeros(len(self.words))
        np.maximum.at(self.radius, self.code, np.sqrt(((part - self.words[self.code]) ** 2).sum(axis=1)))

    def nearest(self, part: np.ndarray) -> np.ndarray:
        norms = (self.words * self.words).sum(axis=1)
        return np.concatenate([(norms - 2 * part[i:i + SAMPLE_ROWS] @ self.words.T).argmin(axis=1) for i in range(0, len(part), SAMPLE_ROWS)])

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The most that this half adds to the score of a row with each codeword."""
        most = self.words @ query + np.sqrt((query * query).sum()) * self.radius
        return most + ROUNDING * (np.abs(self.words) @ np.abs(query) + np.abs(most))


class MultiIndex:
    """A shard's rows, sorted by cell and label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.cut = vectors.shape[1] // 2
        codewords = min(CODEWORDS, max(1, round((len(ids) / CELL_ROWS) ** 0.5)))
        self.halves = Half(vectors[:, :self.cut], codewords), Half(vectors[:, self.cut:], codewords)
        cell = self.halves[0].code * len(self.halves[1].words) + self.halves[1].code
        order = np.lexsort((labels, cell))
        self.largest = np.maximum(vectors.max(axis=0).astype(np.float64), -vectors.min(axis=0).astype(np.float64))
        kind = np.float64 if self.largest.max(initial=0) < EXACT else np.int64
        self.ids, self.labels, self.vectors = ids[order], labels[order], np.empty(vectors.shape, kind)
        for start in range(0, len(order), SAMPLE_ROWS):  # in parts, so that there is no second copy
            self.vectors[start:start + SAMPLE_ROWS] = vectors[order[start:start + SAMPLE_ROWS]]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.halves[0].words) * len(self.halves[1].words) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The cells that hold rows, by what their rows score at most, highest first."""
        first, second = (half.bounds(part) for half, part in zip(self.halves, (query[:self.cut], query[self.cut:])))
        by_first, by_second = np.argsort(-first), np.argsort(-second)
        first, second, by_first, by_second = (part.tolist() for part in (first[by_first], second[by_second], by_first, by_second))
        bound = lambda i, j: -(first[i] + second[j])
        heap = [(bound(0, 0), 0, 0)]
        while heap:
            most, i, j = heapq.heappop(heap)
            cell = by_first[i] * len(second) + by_second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -most, slice(self.starts[cell], self.starts[cell + 1])
            # Every cell has one predecessor: the one before it in its row, or in the first column.
            if j + 1 < len(second):
                heapq.heappush(heap, (bound(i, j + 1), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (bound(i + 1, 0), i + 1, 0))

    def search(self, own: int, label: int, query: np.ndarray, same: bool, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window of scores ``(least, most)`` the ids and scores of its ``k`` best rows of the label, or of others."""
        found = [np.zeros((2, 0), np.int64) for _ in windows]
        open_windows, waiting, held, enough = set(range(len(windows))), [], 0, SCORED_ROWS
        least, most_wanted = np.array(windows, np.int64).T
        best = np.zeros((2, 0), np.int64)  # the rows found for open windows, by score
        kind = np.float64 if self.largest @ np.abs(query.astype(np.float64)) < EXACT else np.int64
        wanted = query.astype(kind)

        def score() -> None:
            nonlocal best
            rows = np.concatenate([np.arange(part.start, part.stop) for part in waiting])
            scores = np.concatenate([self.vectors[part].astype(kind, copy=False) @ wanted for part in waiting]).astype(np.int64)
            fits = scores >= min(found[n][1, -1] if found[n].shape[1] == k else least[n] for n in open_windows)
            rows, scores = rows[fits], scores[fits]
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
            if not fits.any():
                return
            best = np.concatenate([best, np.stack([self.ids[rows[fits]], scores[fits]])], axis=1)
            best = best[:, np.lexsort((best[0], -best[1]))]
            # Sorted by score, the rows of a window lie side by side.
            rising, kept = best[1, ::-1], np.zeros(best.shape[1], bool)
            starts = len(rising) - np.searchsorted(rising, most_wanted, "right")
            ends = np.minimum(len(rising) - np.searchsorted(rising, least, "left"), starts + k)
            for number in open_windows:
                found[number] = best[:, starts[number]:ends[number]]
                kept[starts[number]:ends[number]] = True
            best = best[:, kept]

        for most, part in self.cells(query.astype(np.float64)):
            beyond = {n for n in open_windows if most < windows[n][0]}
            if held >= enough or beyond:
                if waiting:
                    score()
                waiting, held, enough = [], 0, 2 * enough
                open_windows -= beyond | {n for n in open_windows if found[n].shape[1] == k and found[n][1, -1] > most}
                if not open_windows:
                    return found
            held += part.stop - part.start
            if same:
                of_label = self.labels[part]
                part = slice(part.start + np.searchsorted(of_label, label), part.start + np.searchsorted(of_label, label, "right"))
            waiting.append(part)
        if waiting:
            score()
        return found


def _best(vectors: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``(anchor_id, anchor, place, id, score, rank)``: the ``k`` best rows of every anchor's windows.

    ``anchors`` holds ``(id, label, vector, anchor, windows)``, and a window
    ``(place, least, most)``.
    """

    def build(rows: pa.Table) -> MultiIndex:
        return MultiIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))

    def answer(shard: MultiIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, anchors = (batch.column(name).to_numpy() for name in ("id", "label", "anchor"))
        made = [np.zeros((5, 0), np.int64)]
        for i, (query, windows) in enumerate(zip(matrix(batch.column("vector")), batch.column("windows").to_pylist(), strict=True)):
            spans = [(w["least"], w["most"]) for w in windows]
            for window, found in zip(windows, shard.search(ids[i], labels[i], query, same, spans, k), strict=True):
                of = np.array([[ids[i]], [anchors[i]], [window["place"]]], np.int64)
                made.append(np.concatenate([np.repeat(of, found.shape[1], axis=1), found]))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(made, axis=1)],
                                          names=["anchor_id", "anchor", "place", "id", "score"])

    local = search_shards(vectors, anchors, build, answer, "anchor_id long, anchor long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "anchor", "place").orderBy(F.desc("score"), "id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, ranks from 1 for each positive.

    A negative scores from ``least_percent`` to ``most_percent`` of its positive's score.
    """
    pick = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                F.col(vector).cast("array<bigint>").alias("vector")).dropna()
    held, asked = pick(vectors), pick(anchors).distinct().withColumn("anchor", F.xxhash64("label", "vector"))
    window = lambda place, least, most: F.struct(place.cast("long").alias("place"), least.alias("least"), most.alias("most"))
    anyone = F.array(window(F.lit(0), F.lit(LEAST), F.lit(MOST)))
    found = _best(held, asked.withColumn("windows", anyone), True, positives).withColumnRenamed("rank", "positive")
    found = materialize(found, path_join(run_dir(vectors.sparkSession, "hard-negatives"), "positives"))
    # The whole scores of a window: from the share rounded up to the share rounded down.
    share = lambda percent: F.col("score").cast("decimal(38,0)") * percent / 100
    least, most = F.ceil(share(least_percent)).cast("long"), F.floor(share(most_percent)).cast("long")
    windows = found.groupBy(F.col("anchor_id").alias("id"), "anchor").agg(F.collect_list(window(F.col("positive"), least, most)).alias("windows"))
    near = _best(held, asked.join(windows, ["id", "anchor"]), False, negatives)
    scored = found.select("anchor_id", "anchor", F.col("positive").cast("long").alias("place"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return near.join(scored, ["anchor_id", "anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
