"""Pack tokenised documents into training sequences of several lengths.

A document is cut into whole windows of the longest context and its rest into
pieces of the shorter tiers, each half the one before, so every piece but the
last exactly fills a part of a longer window. Each tier is packed in turn,
longest first: where a tier's last window has a gap, the next shorter tier
fills it. As the sizes halve, no piece ever meets the end of a window, and a
piece's place follows from how many pieces of its tier come before it. Only
these counts are gathered, never the pieces.

What is left of a document below the shortest tier is packed where it is read,
into the fullest open window that has room.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attestlake.llm.rows import utf8
from attestlake.sources.scratch import materialise

CONTEXT = 4096
SHORTEST_TIER = 256
OPEN_WINDOWS = 64
REMEMBERED_WORDS = 1_200_000
WORDS_AT_ONCE = 64
# ASCII signs, which are tokens apart from the letters before them.
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, tier int, nth long, offset long"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word.

    For tokenizers that ignore case, drop white space and never join letters
    with the signs after them. Words recur, so their ids are remembered, as
    little-endian 32-bit numbers: those of whole words, and those of words
    without the signs at their end. A text that holds the string of a special
    token is encoded as a whole, so that the tokenizer finds it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        lowered = text.lower()
        if self.special.search(lowered):
            return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        words = lowered.split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = self.words
        if new := set(words).difference(known):
            cut = {w: _without_signs(w) for w in new}
            self._learn({part for both in cut.values() for part in both})
            for word, (stem, signs) in cut.items():
                known[word] = self.parts[stem] + self.parts[signs]
        return b"".join(map(known.__getitem__, words))

    def _learn(self, parts: set[bytes]) -> None:
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts.clear()
        new = parts.difference(self.parts)
        # One call for many words costs less. Each word of letters ends in a piece that ends a word.
        plain = [p for p in new if p.isalpha()]
        packs = [plain[at : at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch_fast([b" ".join(pack).decode() for pack in packs], add_special_tokens=False)
        for pack, encoded in zip(packs, found, strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            data = ids.tobytes()
            for part, start, end in zip(pack, [0, *ends], ends, strict=False):
                self.parts[part] = data[start:end]
        other = [p for p in new if not p.isalpha()]
        found = self.tokenizer.encode_batch_fast([p.decode(errors="replace") for p in other], add_special_tokens=False)
        for part, encoded in zip(other, found, strict=True):
            self.parts[part] = _packed(encoded.ids)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _without_signs(word: bytes) -> tuple[bytes, bytes]:
    """A word and the signs at its end, if they are tokens of their own.

    They are after a letter or digit. Other characters, such as emoji, closing
    quotes and accents that stand alone, join the signs that follow.
    """
    stem = word.rstrip(SIGNS)
    if not stem or stem.decode(errors="replace").lower()[-1].isalnum():
        return stem, word[len(stem) :]
    return word, b""


def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which outlives its tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tiers(context: int, shortest: int) -> list[int]:
    """Window lengths from ``context`` down to ``shortest``, halving."""
    sizes = [context]
    while sizes[-1] // 2 >= shortest:
        sizes.append(sizes[-1] // 2)
    return sizes


def cuts(length: int, sizes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, tier) of a document's pieces; the rest has tier ``len(sizes)``."""
    at = 0
    for tier, size in enumerate(sizes):
        while length - at >= size:
            yield at, size, tier
            at += size
    if at < length:
        yield at, length - at, len(sizes)


class OpenWindows:
    """Best-fit packing over a bounded number of windows."""

    def __init__(self, context: int) -> None:
        self.context, self.windows, self.opened = context, {}, 0

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece of this length."""
        fitting = [(used, n) for n, used in self.windows.items() if used + length <= self.context]
        used, window = max(fitting, default=(0, self.opened))
        if not fitting:
            self.opened += 1
            if len(self.windows) >= OPEN_WINDOWS:
                del self.windows[max(self.windows, key=self.windows.__getitem__)]
        self.windows[window] = used + length
        return window, used


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, context: int = CONTEXT, shortest_tier: int = SHORTEST_TIER, steps: int = 64
) -> DataFrame:
    """Places of all pieces of all documents in sequences of ``context`` tokens at most.

    A document is its token ids, then ``end_id``; a null text has only that.
    ``tokenizer_path`` is a file of the tokenizers library, readable on every
    executor, for a tokenizer as :class:`WordEncoder` needs.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (its place there)
    and ``step_group``. Sequences are dealt to ``steps`` groups in turn, from
    those of long pieces to those of short ones, so that groups cost about the
    same. Repeated rows are packed as often as they occur.
    """
    sizes = tiers(context, shortest_tier)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, rests = _encoder(tokenizer_path), [0] * len(sizes), OpenWindows(context)
        for batch in batches:
            owners, out = [], []
            for row, text in enumerate(batch["data"]):
                ids = encoder.encode(text.as_py()) + end
                for start, length, tier in cuts(len(ids) // 4, sizes):
                    if tier < len(sizes):
                        nth, offset = seen[tier], 0
                        seen[tier] += 1
                    else:
                        nth, offset = rests.place(length)
                    owners.append(row)
                    out.append((start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, tier, nth, offset))
            columns = zip(*out, strict=True) if out else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.int32()] + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owners, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "tier", "nth", "offset"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", utf8().alias("data")).mapInArrow(cut, f"doc_id {id_type}, {PIECES}")
    pieces = materialise(pieces.withColumn("part", F.spark_partition_id()))

    # Counts by partition and tier say where each partition's pieces begin.
    counts = pieces.groupBy("tier", "part").agg((F.max("nth") + 1).alias("n"))
    size = F.get(F.array(*[F.lit(s) for s in [*sizes, context]]), F.col("tier")).cast("long")
    earlier = Window.partitionBy("tier").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_tier = counts.groupBy("tier").agg((F.sum("n") * size).alias("filled"))
    longer = Window.orderBy("tier").rowsBetween(Window.unboundedPreceding, -1)
    by_tier = by_tier.withColumn("from", F.coalesce(F.sum("filled").over(longer), F.lit(0)))
    # The rests begin in a window of their own.
    begin = F.when(F.col("tier") == len(sizes), F.ceil(F.col("from") / context) * context).otherwise(F.col("from"))
    begins = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(by_tier, "tier")
    begins = begins.select("tier", "part", (begin + F.col("before") * size).alias("begin"))

    place = F.col("begin") + F.col("nth") * size + F.col("offset")
    placed = pieces.join(begins, ["tier", "part"]).withColumn("place", place)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.floor(F.col("place") / context).alias("sequence_id"),
        F.pmod("place", F.lit(context)).alias("offset"),
        F.pmod(F.floor(F.col("place") / context), F.lit(steps)).cast("int").alias("step_group"),
    )
