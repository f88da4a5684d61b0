from __future__ import annotations

import random
import struct
import zlib

import pytest

from attestlake.llm import mixing, packing


def plain_targets(sizes, weights=(5, 2, 1), epochs=1.5, most=2.0):
    """Share by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, epochs * sum(sizes.values())
    while over := [s for s in names if s not in full and left * weight[s] / sum(weight[o] for o in names if o not in full) > most * sizes[s]]:
        full |= {s: most * sizes[s] for s in over}
        left = epochs * sum(sizes.values()) - sum(full.values())
    open_weight = sum(weight[s] for s in names if s not in full)
    return {s: full.get(s, left * weight[s] / open_weight if open_weight else 0.0) for s in names}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, None: 300}, {"a": 10, "b": 10, "c": 1000, "d": 0}, {"é": 5, "z": 5}, {"a": 0}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_taken_words_come_near_the_targets(documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.choice([1, 50, 400]), draw.choice(["a", "a", "a", "b", None])) for i in range(600)] + [(601, None, "b"), (None, "", None)]
    found = mixing.take_by_weight(documents(rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    taken = {}
    for r in found:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 0.02 * target for target, words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.take_by_weight(documents(rows)).collect()))


def test_mix_repeats_documents(documents):
    rows = [(i, "a b c", "x") for i in range(10)]
    mixed = mixing.mix_sources(documents(rows))
    assert mixed.columns == documents(rows).columns and mixed.count() == 15


def test_packing_round_trip(documents, tokenizer):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    draw = random.Random(4)
    words = ["Sun", "it's,", "naïve***", "日本語。", "x1,5", "THE!!", "<|endoftext|>", "x<|STARTOFTEXT|>y", "so😀.", "“end”,", "İ'", "e\u0301…)"]
    ordinary = [w for w in words if "<|" not in w] + ["seven", "plainly", "antidisestablishment"]
    texts = {i: " ".join(draw.choices(words if i % 4 == 0 else ordinary, k=draw.choice([0, 3, 200, 5000]))) for i in range(40)} | {40: None}
    pieces = packing.pack_documents(documents(list(texts.items())), path).collect()

    plain = Tokenizer.from_file(path)
    for i, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        for p in own:
            part = ids[p.start : p.start + p.length]
            assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == p.ids_crc32
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 4096
    # Besides one window for all tiers, each of the four tasks leaves one that isn't full.
    assert sum(4096 - n for n in sequences.values() if n & (n - 1)) < 5 * 4096


def test_empty_tables(documents, tokenizer):
    assert mixing.take_by_weight(documents([])).count() == 0
    assert packing.pack_documents(documents([]), tokenizer("word_bpe_49k.json")).count() == 0
