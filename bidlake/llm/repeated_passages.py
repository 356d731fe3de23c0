"""Passages that stand in several texts, removed from all but the first.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in
a text with a smaller id.  Strings are named by hashes of their bytes, and
Spark groups equal names.  A row for every byte position would take many times
the size of the input, so most positions are settled together, in stretches:

1. Of the ``SEED``-byte strings in a window of ``LENGTH`` bytes, the one with
   the smallest hash is the window's anchor.  Windows in a row with the same
   anchor make a stretch, about one for every 20 bytes, and equal text always
   gives equal stretches.  A stretch is named three times: by the anchor with
   the bytes before it, by the anchor with those after it, and by all its
   bytes.  Windows that two texts share agree in the first or the second name.
   If an earlier text has the third name, all windows of the stretch go; if
   none has the first or the second, they all stay.
2. What is left are the stretches at the rims of shared passages.  Their
   windows, and those of the earlier stretches that they may share them with,
   are named by all ``LENGTH`` bytes, one by one.

Names are made from running sums over the bytes in the task, without a shuffle.

Texts are UTF-8 bytes; a null is empty.  Shorter texts than ``LENGTH`` are
kept whole.  Rows with the same id leave each other alone, and a row without
an id neither goes nor makes others go.  Other columns pass through, and those
named like a result are replaced; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bidlake.llm.similar_texts import mix
from bidlake.llm.texts import blocks, parts, read_table, text_column, utf8, with_columns_in_batches
from bidlake.operators.joins import lookup_join
from bidlake.session import materialize, path_join, run_dir

LENGTH = 50
SEED = 12
# Bytes of text whose stretches meet in one task, on average.
BUCKET_BYTES = 4_000_000

_SIDE = (LENGTH - SEED + 1) // 2
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class Names:
    """Hashes of any strings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        power, back = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, _INVERSE, np.uint64)
        power[0] = back[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.cumprod(power)[:-1])])
        self.back = np.cumprod(back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + length)


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor and the three names of every stretch.

    ``bounds`` holds the ends of the texts in ``data``, after a 0.  Windows
    are numbered by their first byte in ``data``; a name of a side that the
    text is too short for is 0.
    """
    last = len(data) - LENGTH + 1
    if last <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64, np.uint64))
    names, at = Names(data), np.arange(len(data) - SEED + 1)
    seed = names(at, at + SEED)
    # The smallest seed of each window, the first of equal ones: hash and position in one number.
    bits = np.uint64(len(data).bit_length())
    least, width = ((seed >> bits) << bits) | at.astype(np.uint64), 1
    while 2 * width <= LENGTH - SEED + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - SEED + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:last]
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(last), "right") - 1
    window = np.flatnonzero(np.arange(last) + LENGTH <= bounds[text + 1])  # those inside one text
    if not len(window):
        return stretches(data[:0], bounds[:1])
    new = np.flatnonzero(np.concatenate([[True], (anchor[window][1:] != anchor[window][:-1]) | (text[window][1:] != text[window][:-1])]))
    first, count = window[new], np.diff(np.append(new, len(window)))
    text, anchor = text[first], anchor[first]
    low, high = anchor - _SIDE, anchor + SEED + _SIDE
    left = np.where(low >= bounds[text], names(np.maximum(low, 0), anchor + SEED) | np.uint64(1), np.uint64(0))
    right = np.where(high <= bounds[text + 1], names(anchor, np.minimum(high, len(data))) | np.uint64(1), np.uint64(0))
    return text, first, count, seed[anchor], left, right, names(first, first + count + LENGTH - 1)


# A row of a stretch: id and fingerprint of the text, first window and number of windows in one number each.
ROW = "bucket int, name long, sides long, doc long, copy int, start long, windows int"


def stretch_rows(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Every stretch of ``(doc, copy, text)``, under a bucket that stretches with a common window share.

    In each batch only the first text with a name keeps its stretch; later
    ones, whose windows are known to go, are marked by a null name and dealt
    anywhere, so that no passage fills a bucket however often it is repeated.
    """
    names = [field.split()[0] for field in ROW.split(", ")]

    def rows(part: pa.RecordBatch) -> pa.RecordBatch:
        doc, copy = part.column(0).to_numpy(), part.column(1).to_numpy()
        data, offsets = utf8(part.column(2))
        made = []
        for begin, end in blocks(offsets):
            bounds = offsets[begin:end + 1] - offsets[begin]
            text, first, count, seed, left, right, name = stretches(data[offsets[begin]:offsets[end]], bounds)
            sides = (left & np.uint64(0xFFFFFFFF)) | (right << np.uint64(32))
            made.append((seed, name, sides, doc[text + begin], copy[text + begin], first - bounds[text], count))
        seed, name, sides, doc, copy, start, count = map(np.concatenate, zip(*made, strict=True))
        order = np.lexsort((doc, name))
        new = np.concatenate([[True], name[order][1:] != name[order][:-1]])[:len(order)]
        known = np.zeros(len(name), bool)
        known[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else False
        bucket = np.where(known, mix(doc.view(np.uint64) + start.view(np.uint64)), seed) % np.uint64(n_buckets)
        return pa.RecordBatch.from_arrays([
            pa.array(bucket.astype(np.int32)), pa.array(name.view(np.int64), mask=known), pa.array(sides.view(np.int64)),
            pa.array(doc), pa.array(copy), pa.array(start), pa.array(count.astype(np.int32))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1 << 24):
                if part.num_rows:
                    yield rows(part)

    return docs.select("doc", "copy", "text").mapInArrow(run, ROW)


def _least(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row the smallest ``doc`` with the same ``group``."""
    order = np.lexsort((doc, group))
    new = np.concatenate([[True], group[order][1:] != group[order][:-1]])
    least = np.empty_like(doc)
    least[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return least


def settle(bucket: pa.Table) -> pa.Table:
    """The stretches that go (``gone``), and those whose windows must be named one by one."""
    known = bucket.filter(bucket["name"].is_null())
    bucket = bucket.filter(bucket["name"].is_valid())
    wanted = ["doc", "copy", "start", "windows"]
    tables = [known.select(wanted).append_column("gone", pa.array(np.ones(known.num_rows, bool)))]
    if bucket.num_rows:
        name, doc, sides = (bucket[c].to_numpy() for c in ("name", "doc", "sides"))
        gone = _least(name, doc) < doc
        unsure, partner = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
        halves = [side for side in (sides & 0xFFFFFFFF, sides >> 32)]
        for side in halves:
            unsure |= ~gone & (side != 0) & (_least(side, doc) < doc)
        for side in halves:
            # An earlier stretch is needed if a later one is unsure; stretches that go repeat one that stays.
            latest = -_least(side, np.where(unsure, -doc, np.iinfo(np.int64).max))
            partner |= ~gone & (side != 0) & (latest > doc)
        for chosen, flag in ((gone, True), (unsure | partner, False)):
            some = bucket.filter(pa.array(chosen)).select(wanted)
            tables.append(some.append_column("gone", pa.array(np.full(some.num_rows, flag))))
    return pa.concat_tables(tables)


def window_runs(found: DataFrame) -> DataFrame:
    """``(doc, copy, starts, ends)``: the windows of the stretches ``found`` in each text, joined to runs without gaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            start, windows = (spans.flatten().field(name).to_numpy() for name in ("start", "windows"))
            # Positions are counted on from text to text, with a gap between two.
            width = int((start + windows).max(initial=0)) + 1
            begin = start + np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy()) * width
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate(begin[order] + windows[order])
            new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])[:len(begin)])
            begin, end = begin[new], end[np.append(new[1:], len(end))[:len(new)] - 1]
            edges = pa.array(np.searchsorted(begin, np.arange(len(spans) + 1) * width), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), *(pa.ListArray.from_arrays(edges, pa.array(at % width)) for at in (begin, end))],
                names=["doc", "copy", "starts", "ends"])

    spans = found.groupBy("doc", "copy").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return spans.mapInArrow(run, "doc long, copy int, starts array<long>, ends array<long>")


def window_names(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``(name, doc, copy, start)`` of each window in the runs ``asked``."""
    held = join_texts(docs, asked, "inner").select("doc", "copy", "text", "starts", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            data, offsets = utf8(batch.column(2))
            for i, (doc, copy) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                start, end = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                windows = end - start
                begin = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                name = Names(data[offsets[i]:offsets[i + 1]])(begin, begin + LENGTH)
                yield pa.RecordBatch.from_arrays([
                    pa.array(name.view(np.int64)), pa.array(np.full(len(name), doc)), pa.array(np.full(len(name), copy, np.int32)),
                    pa.array(begin)], names=["name", "doc", "copy", "start"])

    return held.mapInArrow(run, "name long, doc long, copy int, start long")


def join_texts(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to what was ``found`` in each text, by id and fingerprint."""
    key = lambda df: df.withColumn("key", F.struct("doc", "copy"))
    return lookup_join(key(docs), key(found).drop("doc", "copy"), "key", how).drop("key")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc, copy, starts, ends)``: the byte ranges of each text that go; they may overlap."""
    folder = run_dir(docs.sparkSession, "repeated-passages")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = stretch_rows(docs.where(F.col("doc").isNotNull()), 1 + size // BUCKET_BYTES)
    settled = rows.groupBy("bucket").applyInArrow(settle, "doc long, copy int, start long, windows int, gone boolean")
    settled = materialize(settled, path_join(folder, "settled"))
    asked = materialize(window_runs(settled.where(~F.col("gone"))), path_join(folder, "asked"))
    windows = window_names(docs, asked)
    first = F.min("doc").over(Window.partitionBy("name"))
    late = windows.withColumn("first", first).where(F.col("first") < F.col("doc")).select("doc", "copy", "start", F.lit(1).alias("windows"))
    gone = window_runs(settled.where("gone").drop("gone").unionByName(late))
    # A window ends ``LENGTH - 1`` bytes after its first.
    ends = F.transform("ends", lambda end: end + (LENGTH - 1))
    return materialize(gone.withColumn("ends", ends), path_join(folder, "ranges"))


RESULT = [T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
          T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, without ``text``, with the bytes ``kept`` of each text, and how many bytes and runs of bytes went."""
    own = [c for c in docs.columns if c != text]
    held = text_column(docs, text).select(F.struct(*own).alias("row"), F.col(doc_id).cast("long").alias("doc"),
                                          F.coalesce(text, F.lit("")).alias("text"))
    # Rows that repeat an id are told apart by their text.
    held = held.withColumn("copy", F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int"))
    found = join_texts(held, repeated_ranges(held.drop("row")), "left")

    def setup() -> Callable[..., list[pa.Array]]:
        def run(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list[pa.Array]:
            data, offsets = utf8(texts)
            kept, removed, spans = [], [], []
            for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
                value = data[offsets[i]:offsets[i + 1]]
                if start.is_valid:
                    depth = np.bincount(start.values.to_numpy(), minlength=len(value) + 1)
                    depth = np.cumsum(depth - np.bincount(end.values.to_numpy(), minlength=len(value) + 1))
                    goes = depth[:-1] > 0
                    spans.append(int(goes[0]) + int((goes[1:] & ~goes[:-1]).sum()))
                    removed.append(int(goes.sum()))
                    value = value[~goes]
                else:
                    spans.append(0)
                    removed.append(0)
                kept.append(value.tobytes())
            longs = lambda values: pa.array(values, pa.int64())
            return [pa.array(kept, pa.binary()), longs(np.diff(offsets)), longs(removed), longs(spans)]

        return run

    made = with_columns_in_batches(found, ["text", "starts", "ends"], RESULT, setup, drop=("text", "starts", "ends", "doc", "copy"))
    results = {field.name for field in RESULT}
    return made.select(*[F.col("row")[c].alias(c) for c in own if c.lower() not in results], *results)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has: sizes, removed runs and a digest of the rest."""
    made = without_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    return made.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
