"""Byte-level BPE: the library that defines the encoding, and an exact round trip."""

from __future__ import annotations

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlake.llm import byte_bpe

RANKS = byte_bpe.default_ranks()
WHOLE = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})

# Made-up texts with odd white space, contractions, control characters and long runs.
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a\nb", "a\n\nb", "a \nb", "a\n b", "a\t b", "a \t b",
    "it's we'll I'd  they're 's", "x\r\ny z　w ​ q", "12½ Ⅷ ٣ 3rd", "\x1c a\x1f b\x85c", "naïve 日本語 🙂🙂 the",
    "<|endoftext|> a<|endoftext|>", "word " * 5000, "z" * 3000, " " * 3000 + "x", "a b   c", "the the\nthe the",
]


def test_encoding_is_that_of_the_library_and_decodes_back(spark):
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(TEXTS * 2)],
                                 "doc_id long, text string, note string, IDS string")
    for table_words in (0, 4, 1000):
        made = byte_bpe.decode(byte_bpe.encode(docs, RANKS, table_words=table_words), RANKS)
        assert made.columns == ["doc_id", "text", "note", "ids", "decoded"]
        rows = made.collect()
        assert len(rows) == 2 * len(TEXTS)
        for row in rows:
            assert row.ids == WHOLE.encode_ordinary(row.text or ""), repr(row.text)[:80]
            assert bytes(row.decoded) == (row.text or "").encode()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sa1. é"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_any_text_word_by_word(text):
    table = byte_bpe.WordIds(RANKS, {})
    assert table.of_text(text) == table.encode(text)


def test_unknown_ids_and_empty_tables(spark):
    odd = spark.createDataFrame([([None, -1, 10**9],), ([],), (None,)], "ids array<int>")
    assert [bytes(r.decoded).decode() for r in byte_bpe.decode(odd, RANKS).collect()] == ["�" * 3, "", ""]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty, RANKS), RANKS).count() == 0
