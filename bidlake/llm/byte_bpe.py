"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Text repeats its words, so a word should be merged once, not at every place.
A word here is what stands between single spaces or line breaks, together
with the space or break before it: such a word always splits into the same
pre-tokens, whatever stands around it.  A first pass counts the distinct
words of all texts through a shuffle, each of the most frequent ones is
encoded once on the executors, and the second pass joins their ids back in
the order of the text.  That table holds the words with a share of more than
``1 / table_words`` in all, so it can never have more than ``table_words``; a
word beyond it is rare and is encoded in the task that meets it, so results
never depend on the bound.  A text in which white space runs
together is split as a whole instead.

Decoding joins every id to the table of token bytes.

A null text is empty and gives no ids.  Repeated rows are encoded each; an
empty table gives an empty one; other columns pass through, and one named
like the result is replaced.  An id that is null or not in the vocabulary
decodes to the replacement character.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.llm.texts import parts, read_table, strings, text_column, with_columns_in_batches
from bidlake.session import materialize, path_join, run_dir

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Words in the table that every task gets, at most; real texts fill a tenth of it.
TABLE_WORDS = 500_000
# Rare words that a task remembers before it starts anew.
REMEMBERED_WORDS = 50_000
# Ids decoded at a time; longer texts are decoded in parts.
IDS_AT_ONCE = 1 << 18
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def split_words(text: str) -> list[str]:
    """The text before the first single space or break, then its words.

    A word after a break keeps it; the space before any other word is left out.
    """
    return text.replace("\n", " \n").split(" ")


class RunningSpace(Exception):
    """White space follows the space or break that a word begins with."""


class WordIds(dict):
    """The ids, as int32 bytes, of every word as ``split_words`` gives it."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, bytes]):
        super().__init__(known)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.rare: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.rare.get(word)
        if ids is None:
            whole = word if word[:1] == "\n" else f" {word}"
            if len(whole) < 2 or whole[1].isspace():
                raise RunningSpace
            if len(self.rare) >= REMEMBERED_WORDS:
                self.rare.clear()
            ids = self.rare[word] = self.encode(whole)
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text."""
        words = split_words(text)
        try:
            return b"".join([self.encode(words[0]), *map(self.__getitem__, words[1:])])
        except RunningSpace:
            return b"".join(map(self.encode, self.split(text)))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each distinct word stands in all texts, summed in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            counts: Counter[str] = Counter()
            for value in strings(batch.column(0)):
                counts.update(split_words(value)[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = text_column(docs.select(text), text).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
               table_words: int = TABLE_WORDS) -> dict[str, bytes]:
    """The ids of every word with a share of more than ``1 / table_words``, each encoded once."""
    counts = materialize(word_counts(docs, text), path_join(run_dir(docs.sparkSession, "byte-bpe"), "words"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * table_words > total).select("word")

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        table = WordIds(ranks, {})

        def ids(word: str) -> bytes | None:
            try:
                return table[word]
            except RunningSpace:
                return None

        return lambda column: [pa.array([ids(word) for word in column.to_pylist()], pa.binary())]

    encoded = with_columns_in_batches(frequent, ["word"], [T.StructField("ids", T.BinaryType())], setup)
    rows = encoded.where(F.col("ids").isNotNull()).toArrow()
    return dict(zip(rows["word"].to_pylist(), rows["ids"].to_pylist(), strict=True))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids",
           table_words: int = TABLE_WORDS, drop_text: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``array<int>``; no text is read as a special token."""
    docs = text_column(docs, text)
    known = docs.sparkSession.sparkContext.broadcast(word_table(docs, ranks, text, table_words))

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        table = WordIds(ranks, known.value)

        def run(column: pa.Array) -> list[pa.Array]:
            made = [table.of_text(value) for value in strings(column)]
            ends = np.cumsum([0, *map(len, made)]) // 4
            values = pa.array(np.frombuffer(b"".join(made), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)]

        return run

    return with_columns_in_batches(docs, [text], [T.StructField(ids, T.ArrayType(T.IntegerType()))], setup,
                                   drop=(text,) if drop_text else ())


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for."""
    tokens = [REPLACEMENT] * (max(ranks.values(), default=-1) + 2)  # the last stands for every unknown id
    for token, rank in ranks.items():
        tokens[rank] = token

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        joined = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array(list(map(len, tokens)))
        starts = np.cumsum(sizes) - sizes

        def join(some: np.ndarray) -> bytes:
            some = np.where((some < 0) | (some >= len(tokens)), len(tokens) - 1, some)
            size = sizes[some]
            ends = np.cumsum(size)
            return joined[np.repeat(starts[some] - ends + size, size) + np.arange(size.sum())].tobytes()

        def run(column: pa.Array) -> list[pa.Array]:
            column = column.fill_null([]) if column.null_count else column
            values = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
            return [pa.array([
                b"".join(join(values[at:min(at + IDS_AT_ONCE, end)]) for at in range(start, end, IDS_AT_ONCE))
                for start, end in zip(offsets, offsets[1:])], pa.binary())]

        return run

    return with_columns_in_batches(encoded, [ids], [T.StructField(decoded, T.BinaryType())], setup)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    ranks = default_ranks()
    encoded = encode(read_table(spark, folder, "documents", "doc_id", "text"), ranks, drop_text=True)
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
