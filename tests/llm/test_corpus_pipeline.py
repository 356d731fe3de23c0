"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def words(name: str, n: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_document_of_each_group_of_copies_stays(spark):
    rows = [
        (1, words("a")), (1, words("a")), (1, words("a")),  # repeated rows
        (2, words("b")), (None, words("b") + " more"),  # a copy without an id
        (3, words("c")), (4, words("c")), (4, words("d")),  # an id of a copy and of a text of its own
        (5, words("e")), (5, words("f")), (5, words("f") + " more"),  # an id of several groups
        (None, words("g")), (None, words("g")), (None, words("h")), (None, words("h") + " more"),
        (6, None), (None, None), (7, ""), (7, ""),  # texts without words
    ]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, note string").repartition(3)
    made = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert made.columns == docs.columns
    left = made.collect()
    assert {row.note for row in left} == {"kept"}
    found = sorted((row.doc_id or 0, (row.text or "-").removesuffix(" more").split(" ")[0][:1]) for row in left)
    assert found == [(0, "-"), (0, "g"), (0, "h"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (5, "f"), (6, "-"), (7, "-"), (7, "-")]


def test_short_benchmark_items_need_further_evidence(spark, tmp_path):
    items = [(1, "Yes"), (2, "New York"), (3, words("item", 15)), (4, words("é", 10))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["yes, we went to New York last year", "New York? Yes", words("clean"), words("x") + " " + words("item", 12), "", None,
             words("y") + " " + words("é", 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [0, 2, 4, 5]


def test_stages_keep_columns_that_are_named_like_their_own(spark, tmp_path):
    # Made-up documents: every third is labelled toxic and has words of its own.
    rows = [(i, f"{'vile nasty scum' if i % 3 == 0 else 'kind warm words'} {words(f'w{i}x', 12)}") for i in range(240)]
    names = ["toxicity_score", "copy_key", "n_words", "hits", "items", "given_0"]
    docs = spark.createDataFrame([(*row, *[f"{row[0]}-{name}" for name in names]) for row in rows],
                                 "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, words("w1x", 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = {tuple(row) for row in docs.collect()}
    for stage, gone in ((corpus_pipeline.drop_toxic, {i for i, _ in rows if i % 3 == 0}), (corpus_pipeline.drop_near_copies, set()),
                        (corpus_pipeline.drop_contaminated, {1})):
        made = stage(spark, docs, str(tmp_path))
        assert made.columns == docs.columns
        assert {tuple(row) for row in made.collect()} == {row for row in expected if row[0] not in gone}


def test_masked_and_encoded_texts(spark):
    # Made-up personal data.
    docs = spark.createDataFrame([(1, "write to a@b.cd", 15, "kept"), (2, None, None, "kept"), (3, "", 0, "kept")],
                                 "doc_id long, text string, n_chars int, items string")
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked.schema.names == docs.schema.names
    assert {tuple(row) for row in masked.collect()} == {(1, "write to [EMAIL]", 16, "kept"), (2, None, None, "kept"), (3, "", 0, "kept")}
    encoded = {row.doc_id: row for row in corpus_pipeline.encode(spark, masked, "").collect()}
    assert {i: len(row.ids or []) == row.n_tokens for i, row in encoded.items()} == {1: True, 2: True, 3: True}
    assert encoded[1].n_tokens > 0 and encoded[2].n_tokens == encoded[3].n_tokens == 0
