"""Repeated passages against a brute-force search for every string of 50 bytes."""

from __future__ import annotations

import random

import pytest

from bidlake.llm import repeated_passages


def brute_force(docs: list[tuple[int | None, str | None]]) -> list[tuple[int, int, int, bytes]]:
    length, first = repeated_passages.LENGTH, {}
    values = [(i, (t or "").encode()) for i, t in docs]
    for i, value in values:
        for at in range(len(value) - length + 1) if i is not None else ():
            key = value[at:at + length]
            first[key] = min(i, first.get(key, i))
    made = []
    for i, value in values:
        goes = bytearray(len(value))
        for at in range(len(value) - length + 1) if i is not None else ():
            if first[value[at:at + length]] < i:
                goes[at:at + length] = b"\1" * length
        made.append((len(value), sum(goes), (b"\0" + goes).count(b"\0\1"), bytes(b for b, g in zip(value, goes, strict=True) if not g)))
    return made


def made_up_documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts with common passages of about the threshold, nested ones, copies and runs of one character."""
    rng = random.Random(seed)
    text = lambda low, high: "".join(rng.choices("abcdé ", k=rng.randint(low, high)))
    passages = [text(44, 60) for _ in range(6)] + [text(60, 400) for _ in range(5)] + ["a" * 300, "ab" * 80]
    docs = []
    for i in range(120):
        pieces = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 2) if rng.random() < 0.4 else 0
            pieces += [text(0, 30), passage[cut:] if rng.random() < 0.5 else passage[:len(passage) - cut]]
        docs.append((rng.randint(-5, 10**10) if i % 7 else i, "".join(pieces)))
    docs += [(500, docs[3][1]), (501, docs[3][1]), (None, docs[3][1]), (502, None), (503, ""), (504, "a" * 49), (504, "a" * 50), (504, "a" * 50)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(("seed", "bucket"), [(1, 4_000_000), (2, 500)])
def test_same_as_brute_force(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, n, "old") for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int, KEPT string")
    made = repeated_passages.without_repeats(docs.repartition(4)).orderBy("n").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in made] == brute_force(rows)


def test_table_without_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
