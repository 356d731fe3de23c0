"""Groups of similar texts against a brute-force join of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from bidlake.llm import similar_texts
from bidlake.llm.similar_texts import Rule


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts: list[str | None], rule: Rule) -> list[int]:
    sets, group = [shingles(t, rule.size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= rule.percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def made_up_texts(seed: int) -> list[str | None]:
    """Texts with exact copies, chains of small edits, and edits around the threshold."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd ef gh é i jk Lm no pq rs tu vw xy z".split()) + rng.choice(["", "1", "2", "3"])
    texts = [None, "", " \t\n", "a", "A", "a b", "a b c", "a a a a a a a a", "b c d", "a b c"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([3, 8, 12, 20, 40, 90, 200, 700]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(rng.choice([" ", "\n"]).join(words))
            if rng.random() < 0.8:
                for _ in range(rng.choice([1, 1, 2, max(1, len(words) // 40)])):
                    words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("rule", "block"), [(Rule(3, 90), 10**7), (Rule(5, 80), 10**7), (Rule(2, 80), 300)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, rule, block):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", block)
    texts = made_up_texts(rule.size)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, note string, NODE int")
    made = similar_texts.similar_groups(docs.repartition(3), rule).orderBy("doc_id").collect()
    assert [r.n_shingles for r in made] == [len(shingles(t, rule.size)) for t in texts]
    assert [r.component_id for r in made] == brute_force(texts, rule)
    assert made[0].note == "x"


def test_any_linked_sets_share_a_key():
    rng = random.Random(9)
    import numpy as np

    for rule in (Rule(3, 90), Rule(5, 80)):
        for _ in range(2000):
            size = rng.randint(1, 60)
            first = {rng.getrandbits(64) for _ in range(size)}
            second = set(rng.sample(sorted(first), rng.randint(max(1, size * 3 // 4), size))) | {rng.getrandbits(64) for _ in range(rng.randint(0, size // 8))}
            if rule.linked(len(first & second), len(first), len(second)):
                keys = [set(similar_texts.content_keys(np.array(sorted(own), np.uint64), rule).tolist()) for own in (first, second)]
                assert keys[0] & keys[1]


def test_table_without_rows(spark):
    assert similar_texts.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_one_passage_are_ruled_out(spark):
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [passage + " " + " ".join(f"own{n}x{i}" for i in range(200)) for n in range(20)]
    near = [texts[0] + " more", texts[0] + " other"]
    rule = similar_texts.Rule(3, 90)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts + near)], "doc_id long, text string")
    sizes = similar_texts.with_sets(docs, rule).drop("doc_id")
    left = similar_texts.possible_nodes(docs, sizes, rule)
    assert {row["text"] for row in left.collect()} == {texts[0], *near}


def test_labels_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f{i % 3}") for i in range(20)], "doc_id long, text string")
    plan = similar_texts.similar_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
