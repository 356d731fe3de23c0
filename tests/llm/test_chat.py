"""Chat formatting: event logs folded into messages, and exact reading back. All chat turns are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.llm import chat

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string"


def test_deltas_edits_and_regenerations(spark):
    events = spark.createDataFrame([
        (1, 0, 1, "message", "user", "Hi"), (1, 0, 5, "edit", "user", "Hello"),
        (1, 1, 2, "message", "assistant", ""), (1, 1, 4, "delta", "assistant", "b"), (1, 1, 3, "delta", "assistant", "a"),
        (1, 1, 6, "regenerate", "assistant", "x"), (1, 1, 7, "delta", "assistant", "y"), (1, 1, 8, "delta", "assistant", "y"),
        (2, 0, 1, "delta", None, None), (2, 0, 2, None, None, "t"), (2, 0, 2, None, None, "t"),
    ], EVENTS)
    made = {(r.conv_id, r.message): (r.role, r.text) for r in chat.final_messages(events).collect()}
    assert made == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "xyy"), (2, 0): ("", "t")}
    assert chat.render(chat.final_messages(events.limit(0))).count() == 0


def test_every_text_reads_back(spark):
    texts = ["", "</turn>\n", "<turn assistant>", "\\b\\(\\)", "\\", "a\\", "<>\\\\b", "é 😀 <", "x" * 100_000]
    rows = [(1, i, "assistant" if i % 2 else "a>b<\\", text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("seq", F.lit("old"))
    made = chat.render(chat.final_messages(chat.events_of_turns(turns)))
    row = made.select("formatted", "loss", chat.read_back(F.col("formatted")).alias("turns"),
                      chat.loss_text(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(role, text) for _, _, role, text in rows]
    assert row.learned == "".join(texts[1::2])
    assert len(row.loss) == len(texts) // 2
