from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from attestlake.llm import exact_dedup, simhash
from attestlake.operators.components import connected_components

ODD = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "ab"), (5, "ab"), (None, "c d"), (7, "A b"), (8, "x" * 300_000)]


def test_fingerprints_compose():
    data = random.Random(1).randbytes(5000)
    whole = exact_dedup.fingerprint(data)
    assert whole == exact_dedup.fingerprint(data, chunk=7) == (int.from_bytes(data, "big") % exact_dedup.MODULUS, 5000)


def test_equal_texts_but_for_white_space(documents):
    found = exact_dedup.text_classes(documents(ODD)).collect()
    assert len(found) == len(ODD)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].keep_id for i in (1, 2, 3, 4, 5, None, 7, 8)] == [3, 3, 3, 4, 4, None, 7, 8]
    assert by_id[5].group_size == 3 and sum(r.kept for r in found) == 5
    assert by_id[4].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_different_texts_of_one_fingerprint_stay_apart(documents):
    # Modulo 1 every text of one length has the same fingerprint.
    found = exact_dedup.text_classes(documents([(1, "ab"), (2, "cd"), (3, "c d"), (4, "xyz")]), modulus=1).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 3, 3: 3, 4: 4}


def test_dropping_copies_keeps_all_columns(documents):
    kept = exact_dedup.drop_copies(documents(ODD))
    assert kept.columns == documents(ODD).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "7", "8", "None"]


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(documents):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 4, 300]))) for _ in range(40)]
    near = [t.rsplit(" ", 1)[0] + " other" for t in texts[:20]]
    rows = [(i, t) for i, t in enumerate([*texts, *near, *texts[:5], None, "", " "])]
    prints = {i: plain_simhash(t) for i, t in rows}
    group = {i: i for i, _ in rows}
    for _ in rows:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_index_finds_all_close_codes():
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(30)]
    codes = {c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in centres for _ in range(40)}
    codes = np.array(sorted(codes), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(int(a), int(b)) for i, j in simhash.close_pairs(codes, 2) for a, b in zip(i, j, strict=True)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if int(codes[i] ^ codes[j]).bit_count() <= 2}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}


def test_empty_tables(documents):
    assert exact_dedup.text_classes(documents([])).count() == 0
    assert simhash.near_duplicates(documents([])).count() == 0


def test_links_are_found_through_upper_nodes_of_large_groups():
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 1 << 63, 60_000, dtype=np.uint64)
    one, two = (np.uint64(1) << draw.integers(0, 64, 2000, dtype=np.uint64) for _ in range(2))
    near = codes[:2000] ^ one ^ two
    masks = [np.uint64(m) for m in simhash.block_masks(len(codes), 2)]
    assert np.any([codes[:2000] & m == near & m for m in masks], axis=0).all()
    everything, found = np.concatenate([codes, near]), set()
    for mask in masks:
        for key in np.unique(everything & mask):
            group = np.unique(everything[everything & mask == key])
            assert len(group) > 1000 and len(simhash.index_levels(group[np.argsort(simhash.gray_rank(group))])) > 2
            found |= {frozenset(map(int, pair)) for pair in zip(*simhash.spanning_links(group, 2), strict=True)}
    assert {frozenset((int(a), int(b))) for a, b in zip(codes, near, strict=False) if a != b} <= found
