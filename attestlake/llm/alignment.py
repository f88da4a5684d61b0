"""Align the tokens of two tokenizers over the same texts.

Both cut a text into tokens; wherever a token of each ends at the same byte, a
group of tokens is complete. Long texts are cut into byte ranges that several
tasks align. A range owns the tokens that end in it, so it yields a fragment:
the end of a group that an earlier range began, whole groups, and the beginning
of one that a later range will complete. Two neighbouring fragments combine into
one, in any order of combining, and a tree of such steps puts a text together.

Neither tokenizer joins characters across a single space between two words, so
the words that a range touches are tokenised as they are in the whole text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.llm.rows import in_slices
from attestlake.sources.scratch import materialise

RANGE_BYTES = 1 << 16
FRAGMENTS_AT_ONCE = 16
# A link's number is A's id, then B's in so many bits.
B_BITS = 32
# How byte-level vocabularies of this kind cut a text before they look for tokens.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Fragment(NamedTuple):
    """What a byte range holds: ids are decimal, groups look like ``a1,a2|b1;a3|b2``.

    ``head`` is the range's part of the first group that ends in it, None if
    none does. ``tail_a`` and ``tail_b`` are the tokens after the last complete
    group. ``links`` has a number for each pair of tokens that end together.
    """

    head: str | None = None
    groups: str = ""
    tail_a: str = ""
    tail_b: str = ""
    n_a: int = 0
    n_b: int = 0
    links: bytes = b""


def _joined(left: str, right: str, mark: str) -> str:
    return f"{left}{mark}{right}" if left and right else left or right


def combine(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; ``Fragment()`` changes nothing."""
    more_a, more_b = (y.tail_a, y.tail_b) if y.head is None else y.head.split("|")
    a, b = _joined(x.tail_a, more_a, ","), _joined(x.tail_b, more_b, ",")
    counts = (x.n_a + y.n_a, x.n_b + y.n_b, x.links + y.links)
    if y.head is None:
        return Fragment(x.head, x.groups, a, b, *counts)
    group = f"{a}|{b}"
    if x.head is None:
        return Fragment(group, y.groups, y.tail_a, y.tail_b, *counts)
    return Fragment(x.head, _joined(_joined(x.groups, group, ";"), y.groups, ";"), y.tail_a, y.tail_b, *counts)


def byte_letters() -> dict[str, int]:
    """The characters that a byte-level vocabulary writes bytes as: printable
    ones stand for themselves, the others for those from U+0100 on, in order."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level tokenizer (A, a file of the tokenizers library) with
    one of pieces (B, a file of sentencepiece).

    A's merges have to be in the order of the ids that they make, as in
    vocabularies that are published as ranks.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(path_a, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, p)): i for p, i in content["model"]["vocab"].items() if p not in special}
        made = [ranks[bytes(letters[c] for piece in (m.split(" ") if isinstance(m, str) else m) for c in piece)] for m in content["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("A's merges are not in the order of their ids")
        self.a = Encoding("a", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if joining := [p for p in pieces if re.search("[^▁]▁", p)]:
            raise ValueError(f"B's piece {joining[0]!r} joins two words")
        by_id = {i: data for data, i in ranks.items()}
        self.bytes_a = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, known))) for known in (self.bytes_a, self.bytes_b))
        decimals = np.arange(max(len(self.bytes_a), len(self.bytes_b))).astype("S")
        self.digits = decimals.view(np.uint8).reshape(len(decimals), -1)

    def align(self, text: str, start: int = 0, end: int | None = None) -> Fragment | None:
        """The tokens of a space and ``text`` that end in bytes ``start`` + 1 to ``end``.

        None if the text is empty or not what a tokenizer's tokens spell.
        """
        data = f" {text}".encode()
        ids_a, ids_b = self.a.encode_ordinary(f" {text}"), self.b.encode(text, num_threads=1)
        spelt = (b"".join(map(known.__getitem__, ids)) for known, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
        if not text or any(s != data for s in spelt):
            return None
        found = []
        for ids, sizes in ((ids_a, self.sizes_a), (ids_b, self.sizes_b)):
            numbers = np.array(ids, np.int64)
            ends = np.cumsum(sizes[numbers])
            if start or end is not None:
                own = (ends > start) & (ends <= (end or len(data)))
                numbers, ends = numbers[own], ends[own]
            found += [numbers, ends]
        return self.group(*found)

    def group(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
        """The fragment of tokens with these ids and ends."""
        is_end = np.zeros(max([0, *ends_a[-1:], *ends_b[-1:]]) + 1, bool)
        is_end[ends_b] = True
        last_a = np.flatnonzero(is_end[ends_a])
        is_end[:] = False
        is_end[ends_a] = True
        last_b = np.flatnonzero(is_end[ends_b])
        n_a, n_b = (int(last[-1]) + 1 if len(last) else 0 for last in (last_a, last_b))
        tails = (",".join(map(str, ids[n:].tolist())) for ids, n in ((a, n_a), (b, n_b)))
        head, _, groups = self._written(a[:n_a], last_a, b[:n_b], last_b).partition(";")
        links = (a[last_a] << B_BITS) + b[last_b]
        return Fragment(head or None, groups, *tails, len(a), len(b), links.tobytes())

    def _written(self, a: np.ndarray, last_a: np.ndarray, b: np.ndarray, last_b: np.ndarray) -> str:
        """Groups as text, from ids and the places of each group's last ones."""
        # A's tokens come after the earlier groups' tokens of B, B's after those of A with their own group's.
        place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1)) if len(a) else last_a
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        written = np.empty((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        written[place_a, :-1], written[place_b, :-1] = self.digits[a], self.digits[b]
        written[:, -1] = ord(",")
        written[place_a[last_a], -1], written[place_b[last_b], -1] = ord("|"), ord(";")
        return written[written != 0].tobytes().decode()[:-1]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """One aligner for each Python worker, which outlives its tasks."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def cut_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a space and ``text`` into ranges of about ``size`` bytes.

    Yields the words that a range touches and where it starts and ends in them.
    A word lies in two ranges at most, so one without spaces makes them longer.
    """
    words = _BETWEEN_WORDS.split(text)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]).tolist()
    begin = first = 0
    while begin < ends[-1]:
        before = ends[first - 1] if first else 0
        # Beyond the word that the last range cut, if it cut one.
        beyond = ends[first] if begin > before else begin
        end = min((beyond // size + 1) * size, ends[-1])
        last = bisect_left(ends, end)
        yield " ".join(words[first : last + 1]), begin - before, end - before
        begin, first = end, last + (end == ends[last])


_FRAGMENT = "head string, groups string, tail_a string, tail_b string, n_a long, n_b long, links array<long>"
_FRAGMENT_TYPES = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.list_(pa.int64())]


def _fragment_columns(found: list[Fragment | None]) -> list[pa.Array]:
    """Columns of :data:`_FRAGMENT` and whether the tokens' bytes are those of the text."""
    filled = [f or Fragment() for f in found]
    columns = [pa.array([f[i] for f in filled], t) for i, t in enumerate(_FRAGMENT_TYPES[:-1])]
    ends = np.cumsum([0, *(len(f.links) // 8 for f in filled)], dtype=np.int32)
    links = np.frombuffer(b"".join([f.links for f in filled]), np.int64)
    return [*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(links)), pa.array([f is not None for f in found])]


_NAMES = ["head", "groups", "tail_a", "tail_b", "n_a", "n_b", "links", "is_exact"]


def align_texts(docs: DataFrame, path_a: str, path_b: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Groups of tokens that end together, for each row of ``docs``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``groups`` (decimal ids,
    as ``a1,a2|b1;a3|b2,b3``) and ``links`` (a number for each pair of tokens
    that end together, ``a << B_BITS | b``). Both tokenizers read a space
    and then the text, and take the strings of special tokens as plain text.
    Texts that are null or empty have no tokens, nor do those that a tokenizer
    doesn't give back exactly. Repeated rows are aligned each on their own.

    Texts of over ``range_bytes`` are aligned in ranges, by many tasks. The
    files have to be readable on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in in_slices(batches):
            found = _fragment_columns([aligner.align(text or "") for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", *_NAMES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                parts = [(n, *part) for n, part in enumerate(cut_ranges(text.as_py(), range_bytes))]
                columns = [pa.array(c, t) for c, t in zip(zip(*parts, strict=True), [pa.int64(), pa.string(), pa.int64(), pa.int64()], strict=True)]
                owner = pa.array([i] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(owner), batch["row"].take(owner), *columns], ["doc_id", "row", "nth", "text", "start", "end"]
                )

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in in_slices(batches):
            ranges = zip(*(batch[c].to_pylist() for c in ("text", "start", "end")), strict=True)
            found = _fragment_columns([aligner.align(*r) for r in ranges])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], batch["nth"], *found], ["doc_id", "row", "nth", *_NAMES])

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short = docs.where(size <= range_bytes).select("doc_id", "text").mapInArrow(whole, f"doc_id {id_type}, {_FRAGMENT}, is_exact boolean")
    # A row's number depends on the files' partitions alone, so a task that runs again gives the same.
    long = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).where(size > range_bytes)
    ranges = long.mapInArrow(cut, f"doc_id {id_type}, row long, nth long, text string, start long, end long")
    fragments = ranges.repartition("row", "nth").mapInArrow(
        align_ranges, f"doc_id {id_type}, row long, nth long, {_FRAGMENT}, is_exact boolean"
    )
    found = short.union(_reduced(materialise(fragments)))
    exact = F.col("is_exact") & F.col("head").isNotNull()
    groups = F.when(exact, F.concat_ws(";", "head", F.when(F.col("groups") != "", F.col("groups")))).otherwise("")
    counts = [F.when(exact, F.col(c)).otherwise(0).alias(c) for c in ("n_a", "n_b")]
    return found.select("doc_id", *counts, groups.alias("groups"), F.when(exact, F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"))


def _reduced(fragments: DataFrame) -> DataFrame:
    """One fragment for each row number, put together a few neighbours at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch["parts"]:
                rows = parts.as_py()
                exact = all(r["is_exact"] for r in rows)
                ordered = [Fragment(*(r[c] for c in _NAMES[:-2]), np.array(r["links"], np.int64).tobytes()) for r in rows]
                found.append(reduce(combine, ordered) if exact else None)
            columns = [batch["doc_id"], batch["row"], batch["nth"], *_fragment_columns(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "nth", *_NAMES])

    last = fragments.agg(F.max("nth")).first()[0] or 0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fragments.schema)
    while last:
        parts = F.sort_array(F.collect_list(F.struct("nth", *_NAMES))).alias("parts")
        next_place = F.floor(F.col("nth") / FRAGMENTS_AT_ONCE).alias("place")
        grouped = fragments.groupBy("row", next_place).agg(F.first("doc_id").alias("doc_id"), parts)
        fragments = grouped.withColumnRenamed("place", "nth").mapInArrow(merge, schema)
        last //= FRAGMENTS_AT_ONCE
    return fragments.drop("row", "nth")


def link_statistics(aligned: DataFrame) -> DataFrame:
    """How usual the links of each text are in all of ``aligned``, from :func:`align_texts`.

    Adds ``n_links``, ``n_best`` (links whose pair is as frequent as any with
    the same B token) and ``count_sum`` (over links, how many links have their
    pair), and drops ``links``.

    Of two tokens that end together, the shorter one's bytes are the end of the
    longer one's. So there are fewer pairs than the vocabularies have bytes
    twice, and their counts fit into every task.
    """
    aligned = materialise(aligned)
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    most = counts.groupby(counts["link"] & ((1 << B_BITS) - 1))["count"].transform("max")
    table = tuple(c.to_numpy(np.int64) for c in (counts["link"], counts["count"], counts["count"] == most))
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, frequency, is_best = shared.value
        for batch in in_slices(batches):
            sizes = batch["links"].value_lengths().to_numpy()
            places = np.searchsorted(pairs, batch["links"].flatten().to_numpy())
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(v[places])]) for v in (is_best, frequency)]
            found = [pa.array(sizes, pa.int64()), *(pa.array(s[ends] - s[ends - sizes], pa.int64()) for s in sums)]
            kept = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], [*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(rate, f"{schema}, n_links long, n_best long, count_sum long")
