"""Toxicity scores: accuracy on held-out texts with a planted vocabulary, and odd tables."""

from __future__ import annotations

import random

from bidlake.llm import toxicity


def made_up(count: int, seed: int) -> list[tuple]:
    """Made-up texts; a toxic one holds two of three invented insults."""
    rng = random.Random(seed)
    syllables = ["ba", "lo", "ri", "ten", "sha", "mo", "ked", "fu"]
    rows = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        toxic = int(i % 5 == 0)
        if toxic:
            for insult in rng.sample(["zorgling", "vexwart", "Quibnose"], 2):
                words.insert(rng.randrange(len(words)), insult + rng.choice(["", "s", "!"]))
        rows.append((seed * 10_000 + i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(600, 1)
    docs = spark.createDataFrame([(a, b, "x") for a, b, _ in rows], "doc_id long, text string, Score string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.score(docs, model).where(toxicity.held_out()).join(labels, "doc_id").collect()
    assert len(scored) > 90
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) / len(scored) > 0.97


def test_odd_rows_get_defined_scores(spark):
    rows = made_up(200, 2)
    docs = spark.createDataFrame([(a, b) for a, b, _ in rows] + [(1, None), (2, ""), (None, "zorgling"), (3, "a" * 200_000)] * 2,
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows] + [(None, 1), (1, None), (2, 7)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == 208 and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not r.text}) == 1


def test_tables_without_rows_or_with_one_label(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    for some, expected in ((labels, 1), (labels.withColumn("toxic", labels.toxic * 0), 0), (labels.limit(0), 0)):
        assert {round(r.score, 6) for r in toxicity.score(docs, toxicity.train(docs, some)).collect()} == {expected}
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0
