"""Format conversations as training texts, with Spark expressions alone.

A conversation's turns are sorted, and neighbours of the same role become one
block. Control strings mark where blocks and turns begin and end:

    <|im_start|>user<|im_sep|>Hello!<|im_end|><|im_start|>assistant<|im_sep|>Hi.<|im_end|>

A block of several turns has their texts one after the other, each after its
own ``<|im_sep|>``. Control strings inside texts are escaped by a backslash
after their first character, which :func:`unescaped` takes out again, so the
turns can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this template or other common ones give a meaning to.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_first = "".join(sorted({re.escape(c[0]) for c in CONTROL}))
_rest = "|".join(re.escape(c[1:]) for c in CONTROL)


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([{_first}])(\\*(?:{_rest}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([{_first}])\\(\\*(?:{_rest}))", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``segments`` are
    structs of ``text`` and ``is_learned``; their texts in a row are the
    formatted conversation (:func:`formatted_text`), and the learned ones, the
    escaped texts of assistants, are what a model's loss counts.

    Turns are ordered by ``turn``, nulls first, then by role and text, so equal
    numbers give the same result every time. Repeated rows are turns of their
    own. A null role or text counts as empty; rows without ``conv_id`` form one
    conversation. A conversation is one row, so it has to fit into memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # Where a block begins; the end of the list closes the last one.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    with_begins = sorted_turns.withColumn("begins", F.concat(begins, F.array(F.size("turns"))))
    blocks = F.transform(
        F.slice("begins", 1, F.size("begins") - 1),
        lambda begin, n: F.struct(
            F.get("turns", begin)["role"].alias("role"),
            F.slice("turns", begin + 1, F.get("begins", n + 1) - begin)["text"].alias("texts"),
        ),
    )

    def segment(text: Column, is_learned: Column) -> Column:
        return F.struct(text.alias("text"), is_learned.alias("is_learned"))

    def written(block: Column) -> Column:
        opening = segment(F.concat(F.lit(START), escaped(block["role"])), F.lit(False))
        texts = F.transform(
            block["texts"],
            lambda text: F.array(
                segment(F.lit(SEPARATOR), F.lit(False)), segment(escaped(text), block["role"] == LEARNED_ROLE)
            ),
        )
        return F.concat(F.array(opening), F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    merged = with_begins.select("conv_id", blocks.alias("blocks"))
    return merged.select("conv_id", F.flatten(F.transform("blocks", written)).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """What the loss counts, as the assistants wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["is_learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column | str) -> Column:
    """The turns of a formatted conversation: an array of structs of ``role`` and ``text``."""
    blocks = F.split(text, re.escape(END))
    parts = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), re.escape(SEPARATOR)))

    def turns(part: Column) -> Column:
        return F.transform(
            F.slice(part, 2, F.size(part) - 1),
            lambda t: F.struct(unescaped(F.get(part, 0)).alias("role"), unescaped(t).alias("text")),
        )

    return F.flatten(F.transform(parts, turns))
