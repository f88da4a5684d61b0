from __future__ import annotations

import random

from pyspark.sql import functions as F

from attestlake.llm import chat, jobs

TURNS = "conv_id long, turn long, role string, text string, segments string, begins int"
# All turns are made up for these tests.
PIECES = ["Hi", "", " ", "\n", "<", "|im_end|>", *chat.CONTROL, r"<\|im_sep|>", r"[\\INST]", r"\1 $1", "é🙂"]


def rows_of(spark, turns):
    return spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)


def test_turns_and_learned_texts_are_read_back(spark):
    draw = random.Random(3)
    turns = [
        (c, t, draw.choice(["user", "assistant", "assistant", "system", "<|im_sep|>", None]), "".join(draw.choices(PIECES, k=draw.choice([0, 1, 4]))) or None)
        for c in range(60)
        for t in draw.sample(range(12), k=draw.choice([1, 2, 9]))
    ]
    turns += [(70, None, "user", "a"), (70, 1, "user", "b"), (70, 1, "user", "b"), (None, 1, "assistant", "c")]
    segments = chat.format_conversations(rows_of(spark, turns))
    read = segments.select("conv_id", chat.formatted_text("segments").alias("text"), chat.learned_text("segments").alias("learned"))
    found = {r.conv_id: r for r in read.withColumn("turns", chat.read_turns("text")).collect()}
    assert len(found) == len({t[0] for t in turns})
    for conversation, row in found.items():
        own = sorted(
            ((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conversation),
            key=lambda t: (*t[:2], t[2].encode(), t[3].encode()),
        )
        assert [tuple(t) for t in row.turns] == [t[2:] for t in own]
        assert row.learned == "".join(text for _, _, role, text in own if role == "assistant")
        # Neighbours of one role share a block.
        blocks = sum(n == 0 or own[n - 1][2] != t[2] for n, t in enumerate(own))
        assert row.text.count(chat.START) == row.text.count(chat.END) == blocks


def test_format(spark):
    turns = [(1, 2, "assistant", "Hi."), (1, 1, "user", "Hello!"), (1, 3, "assistant", "</s>")]
    row = chat.format_conversations(rows_of(spark, turns)).select(chat.formatted_text("segments")).first()
    assert row[0] == r"<|im_start|>user<|im_sep|>Hello!<|im_end|><|im_start|>assistant<|im_sep|>Hi.<|im_sep|><\/s><|im_end|>"


def test_escaping_is_reversible(spark):
    draw = random.Random(9)
    texts = ["".join(draw.choices([*"<[\\|>s/", "im_end|>", "INST]"], k=12)) for _ in range(3000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("escaped", chat.escaped(F.col("text")))
    rows = table.withColumn("back", chat.unescaped(F.col("escaped"))).collect()
    assert all(r.back == r.text and not any(c in r.escaped for c in chat.CONTROL) for r in rows)


def test_long_conversation_and_empty_table(spark):
    long = [(1, i, "user" if i % 3 else "assistant", f"turn {i}") for i in range(20_000)]
    row = jobs.formatted_conversations(rows_of(spark, long)).first()
    assert row.n_turns == 20_000
    assert jobs.formatted_conversations(rows_of(spark, [])).count() == 0
