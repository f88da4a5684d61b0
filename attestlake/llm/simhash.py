"""Near-duplicate detection by SimHash and a Gray-order hierarchical index.

A fingerprint's bits are the majority over the hashes of a text's shingles, so
similar texts differ in few bits. Two fingerprints that differ in at most
``d`` of 64 bits agree on one at least of any ``d`` + 1 blocks the bits are cut
into. So each distinct fingerprint goes to one group for every block, by some of
the block's bits: as many as leave a few thousand fingerprints in a group.

Within a group the fingerprints are sorted by Gray rank, where neighbours
differ in few bits. Runs of neighbours become nodes that hold the bit pattern
all of them share; runs of nodes become nodes above. The search compares nodes
from the top, adds up the differences that each level uncovers, and drops both
whole groups once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attestlake.operators.components import connected_components
from attestlake.llm.rows import only_ids, utf8
from attestlake.sources.scratch import materialise

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16
FANOUT = 8
TOP_NODES = 64
PAIRS_AT_ONCE = 1 << 18
GROUP_CODES = 4096


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if
    it is set in over half of the shingles' hashes, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, shared bits) of the nodes of each level, leaves first.

    ``codes`` are in Gray order. A node stands for ``FANOUT`` neighbours of
    the level below.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > TOP_NODES:
        values, shared = levels[-1]
        starts = np.arange(0, len(values), FANOUT)
        first = np.repeat(values[starts], FANOUT)[: len(values)]
        common = np.bitwise_and.reduceat(shared, starts) & ~np.bitwise_or.reduceat(values ^ first, starts)
        levels.append((values[starts] & common, common))
    return levels


def close_pairs(codes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j), i < j, of all codes in Gray order that differ in at most ``most`` bits."""
    levels = index_levels(codes)
    i, j = np.triu_indices(len(levels[-1][0]), k=int(len(levels) == 1))
    pending = [(len(levels) - 1, i, j, np.zeros(len(i), np.int64), np.zeros(len(i), np.uint64))]
    while pending:
        level, i, j, differences, seen = pending.pop()
        values, shared = levels[level]
        fixed = shared[i] & shared[j]
        differences = differences + np.bitwise_count((values[i] ^ values[j]) & fixed & ~seen)
        near = differences <= most
        i, j, differences, fixed = i[near], j[near], differences[near], fixed[near]
        if level == 0:
            yield i, j
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(i), PAIRS_AT_ONCE // FANOUT**2):
            part = slice(at, at + PAIRS_AT_ONCE // FANOUT**2)
            a = (i[part, None, None] * FANOUT + np.arange(FANOUT)[:, None]).repeat(FANOUT, 2).ravel()
            b = (j[part, None, None] * FANOUT + np.arange(FANOUT)).repeat(FANOUT, 1).ravel()
            real = (a < below) & (b < below) & ((a < b) if level == 1 else (a <= b))
            pending.append((level - 1, a[real], b[real], differences[part].repeat(FANOUT**2)[real], fixed[part].repeat(FANOUT**2)[real]))


def spanning_links(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same codes as all links of at most ``most`` bits do, one for each code at most."""
    codes = codes[np.argsort(gray_rank(codes))]
    group = np.arange(len(codes))
    for i, j in close_pairs(codes, most):
        while True:
            a, b = group[i], group[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (group != group[group]).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(codes)))
    return codes[linked], codes[group[linked]]


def block_masks(codes: int, most: int) -> list[int]:
    """Masks of bits of which two codes that differ in ``most`` bits share one at least.

    A group of codes that share a mask's bits has about ``GROUP_CODES`` of all ``codes``.
    """
    edges = [64 * i // (most + 1) for i in range(most + 2)]
    bits = max(codes // GROUP_CODES, 1).bit_length() - 1
    masks = [(1 << min(high, low + bits)) - (1 << low) for low, high in zip(edges, edges[1:])]
    return masks if bits else [0]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect what all pairs of at most ``most`` differing bits would.

    ``prints`` has the distinct long column ``print``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            lists = batch["prints"]
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            for codes in np.split(values, ends[:-1]):
                found = spanning_links(codes.view(np.uint64), most)
                a.append(found[0].view(np.int64))
                b.append(found[1].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    views = F.array(*[F.struct(F.lit(i).alias("view"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("shared")) for i, m in enumerate(block_masks(prints.count(), most))])
    groups = prints.select("print", F.inline(views)).groupBy("view", "shared").agg(F.collect_list("print").alias("prints"))
    return groups.where(F.size("prints") > 1).select("prints").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links of at
    most ``most`` differing bits, the document's own included. Texts without
    words, null ones too, have fingerprint zero and are linked like others. A
    null id takes no part in the minimum, so it is the result only where all
    ids of a group are null.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), width) for text in batch["data"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialise(docs.select("doc_id", utf8().alias("data")).mapInArrow(describe, f"doc_id {id_type}, print long"))
    prints = materialise(rows.groupBy("print").agg(F.min("doc_id").alias("first")))

    stars = connected_components(link_fingerprints(prints.select("print"), most))
    members = stars.select(F.col("node").alias("print"), "root").union(stars.select("root", "root").distinct())
    smallest = members.join(prints, "print").groupBy("root").agg(F.min("first").alias("component"))
    linked = members.join(smallest, "root").select("print", "component")
    components = prints.join(linked, "print", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return rows.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near copies."""
    return only_ids(docs, near_duplicates(docs, width, most).where("doc_id <=> component_id"))
