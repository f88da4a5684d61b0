from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from attestlake.llm import alignment, lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, top):
    """Score every document for every query."""
    held = [(i, terms_of(text)) for i, text in docs]
    n_docs = sum(bool(t) for _, t in held)
    length = sum(len(t) for _, t in held)
    holders = Counter(t for _, terms in held for t in set(terms))
    out = set()
    for item, text in set(queries):
        scored = []
        for i, terms in held:
            counts, score = Counter(terms), 0
            for term in terms_of(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * (25 + 75 * len(terms) * n_docs // length)))
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_search_equals_scoring_everything(spark, documents, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "x_y", "A-b"]
    weights = [1 / (1 + i) for i in range(len(words))]
    rows = [(i, " ".join(draw.choices(words, weights, k=draw.choice([0, 1, 5, 40, 300])))) for i in range(500)]
    rows += [(900 + i, "w0 w1 w50") for i in range(40)] + [(990, None), (991, "!! --")]
    queries = [(i, " ".join(draw.choices(words, k=8))) for i in range(20)] + [(20, None), (21, "absent"), (0, rows[3][1]), (22, "w50 w50 w0")] * 2
    table = spark.createDataFrame(queries, "item_id long, text string")
    expected = plain_search(rows, [q for q in queries if q[1] is not None], 10)
    # Small batches and small packs of queries must give the same.
    monkeypatch.setattr(lexical, "QUERY_BYTES", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = lexical.search_texts(documents(rows), table).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_accumulators_are_made_once_they_cannot_win():
    # One document holds the rare term; hundreds hold the frequent one only.
    import pyarrow as pa

    n = 300
    terms = [[1, 2]] + [[2]] * (n - 1)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array([10] * n), pa.array(terms, pa.list_(pa.int32())), pa.array([[1] * len(t) for t in terms], pa.list_(pa.int32()))],
        ["doc_id", "length", "terms", "counts"],
    )
    postings = lexical.Postings(batch, np.array([0, 5000, 1]), n, 10 * n)
    scores = postings.scores({1: 1, 2: 1}, np.array([0, 1, 2]), n, 1, 1)
    assert np.flatnonzero(scores).tolist() == [0]
    assert scores[0] == postings.gains.max() + postings.gains.min()


def test_search_of_empty_tables(spark, documents):
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.search_texts(documents([]), some).count() == 0
    assert lexical.search_texts(documents([(1, "a b")]), some.limit(0)).count() == 0


@pytest.fixture(scope="module")
def files():
    import os

    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain_groups(files):
    """Groups and links of a text from whole-text encodings, by comparing sets of ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()

    def bytes_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        both = []
        for ids, spell in (
            (a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
            (b.encode(text or ""), bytes_b),
        ):
            pieces = [spell(i) for i in ids]
            if not text or b"".join(pieces) != (" " + text).encode():
                return 0, 0, [], []
            both.append(list(zip(np.cumsum([len(p) for p in pieces]).tolist(), ids, strict=True)))
        ends = sorted({e for e, _ in both[0]} & {e for e, _ in both[1]})
        cut = [tuple([i for e, i in side if before < e <= end] for side in both) for before, end in zip([0, *ends], ends)]
        return len(both[0]), len(both[1]), cut, [(x[-1], y[-1]) for x, y in cut]

    return groups


TEXTS = [
    None, "", " ", "\n", "one", "The quick brown fox, isn't it?", "a  b   c ", " lead", "x\n\n y \t z", "x▁y", "é 日本語 テスト 🏳️‍🌈", "ﬁ ½ \x1f a\x00",
    # Looks like control tokens, which are plain text here.
    "<s> </s><|endoftext|> <0x41>", "word " * 400, "nospaces" * 200, "naïve—dash ‘quotes’ 12345 67",
]


def test_alignment_equals_whole_text_encodings(documents, files, plain_groups):
    rows = list(enumerate([*TEXTS, TEXTS[5]]))
    expected = {i: plain_groups(text) for i, text in rows}
    counts = Counter(link for _, _, _, links in expected.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    # Short ranges cut most texts; the result stays the same.
    for size in (1 << 16, 64):
        aligned = alignment.align_texts(documents(rows), *files, range_bytes=size)
        found = {r.doc_id: r for r in alignment.link_statistics(aligned).collect()}
        assert len(found) == len(rows)
        for i, (n_a, n_b, groups, links) in expected.items():
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            sums = len(links), sum(counts[pair] == best[pair[1]] for pair in links), sum(counts[pair] for pair in links)
            r = found[i]
            assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, text, *sums), (size, i)


def test_fragments_combine_in_any_order(files):
    aligner = alignment.Aligner(*files)
    text = "Unbelievably, the préfixes re-tokenise 1234567 times! " * 3
    draw, cut = random.Random(1), 0
    for size in (3, 7, 11, 40):
        parts = [aligner.align(*part) for part in alignment.cut_ranges(text, size)]
        cut += sum(bool(p.tail_a or p.tail_b) for p in parts)
        left_to_right = reduce(alignment.combine, parts, alignment.Fragment())
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i : i + 2] = [alignment.combine(parts[i], parts[i + 1])]
        assert parts[0] == left_to_right == aligner.align(text)
    # Some ranges end within a group, so that these really are put together.
    assert cut


def test_alignment_of_an_empty_table(documents, files):
    assert alignment.link_statistics(alignment.align_texts(documents([]), *files)).count() == 0
