"""Benchmark decontamination: passages of evaluation items that stand in training documents.

Every item is cut into windows of ten consecutive words (a shorter item is
one window).  A document is contaminated where a whole window occurs.  The
join is prefix-filtered: a window can only occur where all its words do, so
it is looked up by one of them alone, the one that is rarest over all
documents.  A document word that is such a key gives candidate windows; the
window must fit between the first and the last word of the document around
the key's position, and then all its words are compared.

The items are a stated set that every document is held against.  They go to
the tasks in blocks of at most ``BLOCK_WORDS`` words, one pass after the
other, so that each block's size is bounded however many items there are;
hits of earlier blocks travel along with the document.

Words are runs of digits, letters and non-ASCII characters, with A-Z in
lower case.  Null and empty texts have no words: such a document is clean,
such an item has no windows.  Repeated items count once by id; repeated
documents are judged each.  Other columns pass through, and those named
like a result are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.llm.licences import words_of
from bidlake.llm.texts import parts, read_table, strings, text_column, with_columns_in_batches

WINDOW = 10
# Words of the items that a task holds at a time.
BLOCK_WORDS = 2_000_000

Items = list[tuple[int, list[bytes]]]
#: For each key word: the offset of the key in a window, the window, and the items that hold it.
Windows = dict[bytes, list[tuple[int, tuple[bytes, ...], frozenset[int]]]]


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The items and their words, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    rows = text_column(items.select(item_id, text), text).where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for row in rows.toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def word_counts(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> Counter[bytes]:
    """How often each word of ``vocabulary`` stands in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in (part for whole in batches for part in parts(whole)):
            for value in strings(batch.column(0)):
                counts.update(filter(shared.value.__contains__, words_of(value)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])

    counted = text_column(docs.select(text), text).mapInArrow(run, "word binary, n long")
    return Counter({bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()})


def windows_by_rarest_word(items: Items, counts: Counter[bytes], window: int = WINDOW) -> Windows:
    """Every distinct window under its rarest word; of equally rare ones, the first in byte order."""
    held: dict[tuple[bytes, ...], set[int]] = {}
    for item, words in items:
        for start in range(max(1, len(words) - window + 1) if words else 0):
            held.setdefault(tuple(words[start:start + window]), set()).add(item)
    index: Windows = {}
    for words, holders in held.items():
        key = min(words, key=lambda word: (counts[word], word))
        index.setdefault(key, []).append((words.index(key), words, frozenset(holders)))
    return index


def occurrences(words: list[bytes], index: Windows) -> tuple[np.ndarray, set[int]]:
    """Which words lie inside an occurring window, and the items whose windows occur."""
    hit, items = np.zeros(len(words), bool), set()
    if not index.keys().isdisjoint(words):
        for position, word in enumerate(words):
            for offset, window, holders in index.get(word, ()):
                start, end = position - offset, position - offset + len(window)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                    hit[start:end] = True
                    items |= holders
    return hit, items


RESULT = [T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.LongType())),
          T.StructField("items", T.ArrayType(T.LongType()))]


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, the positions of the words in occurring windows (``hits``), and those ``items``.

    ``item_id`` holds whole numbers.
    """
    docs = text_column(docs, text)
    made = docs.withColumn("hits", F.array().cast("array<long>")).withColumn("items", F.array().cast("array<long>"))
    for block in item_blocks(items, item_id, item_text):
        counts = word_counts(docs, {word for _, words in block for word in words}, text)
        shared = docs.sparkSession.sparkContext.broadcast(windows_by_rarest_word(block, counts, window))

        def setup(shared=shared) -> Callable[..., list[pa.Array]]:
            def run(texts: pa.Array, hits: pa.Array, found: pa.Array) -> list[pa.Array]:
                sizes, all_hits, all_items = [], [], []
                for value, before, earlier in zip(strings(texts), hits.to_pylist(), found.to_pylist(), strict=True):
                    words = words_of(value)
                    hit, own = occurrences(words, shared.value)
                    hit[before] = True
                    sizes.append(len(words))
                    all_hits.append(np.flatnonzero(hit))
                    all_items.append(sorted(own.union(earlier)))
                longs = pa.list_(pa.int64())
                return [pa.array(sizes, pa.int64()), pa.array(all_hits, longs), pa.array(all_items, longs)]

            return run

        made = with_columns_in_batches(made, [text, "hits", "items"], RESULT, setup)
    return made


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document held against the benchmark: words hit, and the items found in it."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark", "item_id", "text"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
