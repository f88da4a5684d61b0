"""The corpus pipeline on a small corpus: what each stage keeps, and that all of it is packed."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_what_they_should(spark, documents, scratch):
    draw = random.Random(2)
    words = [a + b for a in ("riv", "sto", "wal", "lig", "und", "mar") for b in ("er", "ne", "ks", "ht", "or", "an", "el")]

    def text(good):
        out = draw.choices(words, k=80)
        return " ".join(out if good else [w.upper() + "!!" for w in out])

    rows = [(i, text(i % 4 > 0), "ab"[i % 2]) for i in range(300)]
    kept = [r for r in rows if r[0] % 4]
    copies = [(1000 + i, kept[i][1].replace(" ", "\n"), "a") for i in range(20)]
    near = [(2000 + i, kept[0][1], "b") for i in range(3)]
    documents([*rows, *copies, *near, (3000, None, "a"), (3001, "", None)]).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = docs.columns, []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert name == "packing" or docs.columns == columns
    good, distinct, dissimilar, mixed, packed = ids
    texts = {r[0] for r in kept}
    assert len(texts & set(good)) > 0.95 * len(texts) and not {r[0] for r in rows if r[0] % 4 == 0} & set(good)
    assert set(good) > set(distinct) >= set(dissimilar) and len(distinct) == len(set(distinct))
    assert not {r[0] for r in copies + near} & set(distinct) and texts & set(good) <= set(distinct)
    assert len(texts & set(dissimilar)) > 0.95 * len(texts)
    assert set(mixed) <= set(dissimilar) and set(packed) == set(mixed)


def test_an_empty_corpus(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
