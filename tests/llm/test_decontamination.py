"""Decontamination against a brute-force search for every window."""

from __future__ import annotations

import random

from bidlake.llm import decontamination


def brute_force(words: list[bytes], items: list[tuple[int, list[bytes]]], window: int) -> tuple[set[int], set[int]]:
    hit, found = set(), set()
    for item, own in items:
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return hit, found


def test_same_as_brute_force_in_any_number_of_blocks(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda low, high: " ".join(rng.choices(["a", "B", "é", "d9", "e"], k=rng.randint(low, high)))
    items = [(i, text(0, 9)) for i in range(12)] + [(3, "a"), (50, None), (None, "a"), (51, "...")]
    docs = [(i % 40, text(0, 30) + rng.choice(["", ".", "\nA, b"]), "kept", 0) for i in range(60)]
    docs += [(90, None, "", 0), (91, "", "", 0), (92, "a b é " * 3000, "", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, note string, HITS int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    usable = [(i, decontamination.words_of(t)) for i, t in items if i is not None and t is not None]
    for size in (decontamination.BLOCK_WORDS, 20):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        made = decontamination.contamination(table, benchmark, window=4).collect()
        assert len(made) == len(docs)
        for row in made:
            words = decontamination.words_of(row.text or "")
            if len(words) < 1000:
                hit, found = brute_force(words, usable, 4)
                assert (row.n_words, row.hits, row["items"]) == (len(words), sorted(hit), sorted(found))


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits) for r in decontamination.contamination(docs, items).collect()] == [(3, [])]
    assert decontamination.contamination(docs.limit(0), items).count() == 0
