"""Exact de-duplication by composable polynomial fingerprints.

A text, without its ASCII white space, is read as the digits of a number in
base 256; its fingerprint is that number modulo a prime. Fingerprints of
neighbouring chunks compose: the left one is shifted by the right one's length
and added. So a huge text is hashed in chunks of bounded size, and a document
stored as many rows can be hashed by many tasks.

Equal fingerprints only make candidates. Their texts are then compared chunk
by chunk: every task reduces the chunks it holds to the smallest and the
largest of each fingerprint and position, so a group of copies of any size
crosses the network as one copy per task. Texts differ exactly where smallest
and largest do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.llm.rows import ASCII_SPACE, only_ids, utf8
from attestlake.sources.scratch import materialise

# A safe prime: 256 then generates a large subgroup, so no two positions of a
# text carry the same weight.
MODULUS = 123282028684795849183297328334425168423
CHUNK = 1 << 20


def fingerprint(data: bytes, modulus: int = MODULUS, chunk: int = CHUNK) -> tuple[int, int]:
    """(value, length) of ``data``, composed of the values of its chunks."""
    whole = (0, 0)
    for at in range(0, len(data), chunk):
        part = data[at : at + chunk]
        whole = compose(whole, (int.from_bytes(part, "big") % modulus, len(part)), modulus)
    return whole


def compose(left: tuple[int, int], right: tuple[int, int], modulus: int = MODULUS) -> tuple[int, int]:
    """The fingerprint of two neighbouring chunks, from those of each."""
    shifted = left[0] * pow(256, right[1], modulus) if left[0] else 0
    return (shifted + right[0]) % modulus, left[1] + right[1]


def _key(data: bytes, modulus: int) -> bytes:
    value, length = fingerprint(data, modulus)
    return value.to_bytes(16, "big") + length.to_bytes(8, "big")


def text_classes(docs: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """Group the documents whose texts are equal but for ASCII white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of the row
    that stays: the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the compared text).

    A null text counts as empty, and all empty texts are equal. Of repeated
    rows exactly one is kept. A null id sorts before all others. Other columns
    are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, digests = [], []
            for text in batch["data"]:
                data = text.as_py().translate(None, ASCII_SPACE)
                keys.append(_key(data, modulus))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_chars"], pa.array(keys, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "n_chars", "print", "text_sha256"],
            )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[bytes, int, bytes]] = []
            for text in batch["data"]:
                data = text.as_py().translate(None, ASCII_SPACE)
                key = _key(data, modulus)
                out += [(key, at, data[at : at + CHUNK]) for at in range(0, len(data), CHUNK)]
            keys, places, parts = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(places, pa.int64()), pa.array(parts, pa.binary())],
                ["print", "at", "chunk"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), utf8().alias("data"))
    described = texts.mapInArrow(describe, f"doc_id {id_type}, n_chars long, print binary, text_sha256 string")
    rows = materialise(described.withColumn("row", F.monotonically_increasing_id()))

    compared = texts.select("data").mapInArrow(chunks, "print binary, at long, chunk binary")
    spread = compared.groupBy("print", "at").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    collided = spread.where("low <> high").select("print", F.lit(True).alias("collided")).distinct()
    first = F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id", "row"))
    texts_of = rows.groupBy("print", "text_sha256").agg(first.alias("first"), F.count("*").alias("n"))
    # Where different texts met in a fingerprint, their digests tell them apart.
    texts_of = texts_of.join(collided, "print", "left").withColumn("only", F.when(F.col("collided"), F.col("text_sha256")))
    groups = texts_of.groupBy("print", "only").agg(F.min("first").alias("first"), F.sum("n").alias("group_size")).where("group_size > 1")
    groups = groups.withColumnRenamed("print", "of")
    own = (rows["print"] == groups["of"]) & (F.col("only").isNull() | (F.col("only") == F.col("text_sha256")))
    return rows.join(groups, own, "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return only_ids(docs, text_classes(docs).where("kept"))
