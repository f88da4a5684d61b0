"""Ranked lexical search: the best documents for each query text.

Documents are scored term at a time, in whole numbers. Every task indexes some
thousand documents at once and ranks them for all queries. It adds up a query's
terms from the rarest to the most frequent. Only documents with an accumulator
take part, and none is made once the terms that are left could not lift a new
document to the lowest rank; those that exist are still scored exactly.

Documents are never gathered by term, so frequent words are no burden. Only the
best documents of each task are compared with those of others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attestlake.llm.rows import utf8
from attestlake.sources.scratch import materialise

TOP = 10
# Bytes of query texts that are searched at once.
QUERY_BYTES = 16 << 20
# Bytes of a text whose words are held at once.
TEXT_BYTES = 8 << 20
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

TERMS = "length long, terms array<int>, counts array<int>"


class Query(NamedTuple):
    item_id: object
    terms: dict[int, int]
    """Occurrences of each term in the query, by the term's number."""


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """A text's terms, in lists of bounded size."""
    at = 0
    while at < len(text):
        # A piece ends where a term can't go on.
        end = at + TEXT_BYTES
        while end < len(text) and _TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_TERM_BYTES).split()
        at = end


def _query_packs(queries: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The distinct queries in lists of bounded size; those without text have no results."""
    pack, size = [], 0
    for row in queries.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        text = row.text.encode()
        if pack and size + len(text) > QUERY_BYTES:
            yield pack
            pack, size = [], 0
        pack.append((row.item_id, text))
        size += len(text)
    if pack:
        yield pack


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's length in terms and how often it holds the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["data"]:
                length, found = 0, Counter()
                for words in _terms(text.as_py()):
                    length += len(words)
                    found.update(filter(None, map(number, words)))
                lengths.append(length)
                terms.append(list(found))
                counts.append(list(found.values()))
            arrays = [pa.array(lengths, pa.int64()), *(pa.array(c, pa.list_(pa.int32())) for c in (terms, counts))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "length", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8().alias("data")).mapInArrow(count, f"doc_id {id_type}, {TERMS}")


class Postings:
    """The documents of a batch by term, with what each term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> None:
        sizes = batch["terms"].value_lengths().to_numpy()
        terms = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        normal = 25 + 75 * batch["length"].to_numpy() * documents // max(length, 1)
        holders = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(terms, kind="stable")
        self.holders = holders[order]
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * normal[holders]))
        self.gains = gains[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        present = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(present):
            self.most[present] = np.maximum.reduceat(self.gains, self.starts[present])

    def scores(self, query: dict[int, int], rarest_first: np.ndarray, documents: int, top: int, least: int) -> np.ndarray:
        """Scores of the batch's documents, exact for all that can be among the best.

        ``least`` is a score that ``top`` documents are known to reach.
        Documents without an accumulator have zero.
        """
        terms = sorted((t for t in query if self.most[t]), key=rarest_first.__getitem__)
        gains = [query[t] * self.most[t] for t in terms]
        scores, open_ = np.zeros(documents, np.int64), np.zeros(documents, bool)
        left, creating = sum(gains), True
        for term, most in zip(terms, gains, strict=True):
            part = slice(self.starts[term], self.starts[term + 1])
            holders, gain = self.holders[part], self.gains[part] * query[term]
            if creating:
                reached = scores[open_]
                if len(reached) >= top:
                    least = max(least, np.partition(reached, -top)[-top])
                # A document that ties with the lowest rank may still win by its id.
                creating = left >= least
            if creating:
                open_[holders] = True
            else:
                known = open_[holders]
                holders, gain = holders[known], gain[known]
            scores[holders] += gain
            left -= most
        return scores


def _best(found: pa.Table, top: int) -> pa.Table:
    order = pc.sort_indices(found, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_end")
    return found.take(order[:top])


def _search(counted: DataFrame, queries: list[Query], n_terms: int, top: int) -> DataFrame:
    """The best documents of every task for each query, by the query's place in the list."""
    context = counted.sparkSession.sparkContext
    totals = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    documents, length = totals
    # One row for each term of the queries.
    frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders = np.zeros(n_terms, np.int64)
    holders[frequencies["term"].to_numpy(np.int64)] = frequencies["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    shared = context.broadcast(([q.terms for q in queries], weights, np.argsort(np.argsort(holders, kind="stable"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, rarest_first = shared.value
        best: list[pa.Table | None] = [None] * len(terms)
        for batch in batches:
            postings = Postings(batch, weights, documents, length)
            for n, query in enumerate(terms):
                full = best[n] is not None and len(best[n]) == top
                least = best[n]["score"][-1].as_py() if full else 1
                scores = postings.scores(query, rarest_first, len(batch), top, least)
                places = np.flatnonzero(scores >= least)
                if len(places) > top:
                    places = places[scores[places] >= np.partition(scores[places], -top)[-top]]
                if len(places):
                    found = pa.table({"doc_id": batch["doc_id"].take(pa.array(places)), "score": scores[places]})
                    best[n] = _best(found if best[n] is None else pa.concat_tables([best[n], found]), top)
        for n, found in enumerate(best):
            if found is not None:
                yield from found.add_column(0, "query", pa.array(np.full(len(found), n, np.int32))).to_batches()

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(search, f"query int, doc_id {id_type}, score long")


def search_texts(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each query text.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``
    for documents that score above 0; equal scores rank by smaller id, null ids
    last. Null texts have no terms. Repeated documents are ranked each on their
    own. A query row that occurs again is searched once; rows of the same id and
    different texts are ranked apart.

    Queries are read in packs of bounded size, and each pack is compared with
    all documents.
    """
    spark = docs.sparkSession
    results = None
    for pack in _query_packs(queries):
        # Numbers begin at 1, so that no term is taken for a missing one.
        numbers: dict[bytes, int] = {}
        listed = []
        for item_id, text in pack:
            words = Counter(word for part in _terms(text) for word in part)
            listed.append(Query(item_id, {numbers.setdefault(w, len(numbers) + 1): n for w, n in words.items()}))
        counted = materialise(_count_terms(docs, numbers))
        found = _search(counted, listed, len(numbers) + 1, top)
        by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
        item = queries.schema["item_id"].dataType.simpleString()
        items = spark.createDataFrame([(n, q.item_id) for n, q in enumerate(listed)], f"query int, item_id {item}")
        part = ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")
        results = part if results is None else results.union(part)
    if results is None:
        item, doc = (t.schema[c].dataType.simpleString() for t, c in ((queries, "item_id"), (docs, "doc_id")))
        return spark.createDataFrame([], f"item_id {item}, rank int, doc_id {doc}, score long")
    return results
