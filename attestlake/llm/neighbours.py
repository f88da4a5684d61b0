"""Approximate nearest neighbours by stable random projections.

Vectors are projected to a few dimensions with normally distributed weights.
The ratio of a squared projected distance to the true one then follows a
chi-square distribution. Each block of vectors has a kd-tree over the
projections. A query visits its leaves by projected distance and compares the
original vectors there, until the next leaf is so far that a nearer neighbour
would be unlikely: the chi-square test.

Largest inner products become nearest points with one more coordinate that
brings all vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
PROJECTED = 16
CONFIDENCE = 0.97
# Few vectors make small blocks, so that many tasks share the work. Beyond these
# many blocks they grow, as every query goes to every block, up to what a task can hold.
BLOCK_ROWS, SMALL_BLOCKS = 8_192, 32
BLOCK_NUMBERS = 2**22
QUERY_ROWS = 4_096
LEAF_ROWS = 512
SEED = 7


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def kd_leaves(points: np.ndarray, rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Places of the points in each leaf; every split halves the widest side."""
    leaves, pending = [], [np.arange(len(points))]
    while pending:
        own = pending.pop()
        if len(own) <= rows:
            leaves.append(own)
            continue
        side = np.argmax(np.ptp(points[own], axis=0))
        own = own[np.argpartition(points[own, side], len(own) // 2)]
        pending += [own[: len(own) // 2], own[len(own) // 2 :]]
    return leaves


class ProjectedIndex:
    """A block of vectors under a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, confidence: float = CONFIDENCE) -> None:
        self.ids, self.vectors, self.length = ids, vectors, length
        self.weights = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, PROJECTED))
        lift = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
        points = np.column_stack([vectors, lift]) @ self.weights
        self.leaves = kd_leaves(points)
        self.low = np.array([points[own].min(0) for own in self.leaves])
        self.high = np.array([points[own].max(0) for own in self.leaves])
        self.limit = chi_square_quantile(confidence, PROJECTED)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, neighbours' ids and scores; a vector is no neighbour of its own id."""
        # The length of a query doesn't change its order of neighbours.
        scaled = queries * (self.length / np.sqrt((queries**2).sum(1)))[:, None]
        points = scaled @ self.weights[:-1]
        away = np.stack([(np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(1) for low, high in zip(self.low, self.high, strict=True)], 1)
        order = np.argsort(away, axis=1)
        # Room for rounding, so that equal vectors are told apart by id alone.
        slack = 1e-9 * self.length**2
        best = np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        rows, places, scores = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        for step in range(len(self.leaves)):
            nearest = 2 * self.length**2 - 2 * best[active].min(1)
            active = active[away[active, order[active, step]] <= self.limit * nearest]
            leaves = order[active, step]
            for n in np.unique(leaves):
                asking, own = active[leaves == n], self.leaves[n]
                found = scaled[asking] @ self.vectors[own].T
                found[ids[asking][:, None] == self.ids[own]] = -np.inf
                row, column = np.nonzero(found > best[asking].min(1)[:, None] - slack)
                rows.append(asking[row])
                places.append(own[column])
                scores.append(found[row, column])
                nearer = np.unique(row)
                best[asking[nearer]] = np.partition(np.concatenate([best[asking[nearer]], found[nearer]], 1), -k, axis=1)[:, -k:]
        row, place, rough = np.concatenate(rows), np.concatenate(places), np.concatenate(scores)
        near = (rough >= best.min(1)[row] - slack) & (rough > -np.inf)
        row, place = row[near], place[near]
        # Summed in one order for all, so equal vectors tie exactly.
        exact = np.concatenate([(self.vectors[place[at : at + 65536]] * queries[row[at : at + 65536]]).sum(1) for at in range(0, len(row) or 1, 65536)])
        first = np.lexsort((self.ids[place], -exact, row))
        row, place, exact = row[first], place[first], exact[first]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        return ids[row[top]], self.ids[place[top]], exact[top]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, float, np.ndarray, np.ndarray]]:
    """Block, whether they ask, greatest length, ids and vectors of the rows that belong together."""
    width, block, asks = (batch[name].to_numpy(zero_copy_only=False) for name in ("width", "block", "asks"))
    ends = np.flatnonzero((np.diff(width) != 0) | (np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
    for start, end in zip([0, *ends], [*ends, len(width)], strict=True):
        rows = batch.slice(start, end - start)
        vectors = rows["vector"].flatten().to_numpy().astype(float).reshape(len(rows), -1)
        yield (width[start], block[start]), asks[start], rows["length"][0].as_py(), rows["vec_id"].to_numpy(), vectors


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and fewer than ``k`` rows mean there are no
    more. Rows with a null id, and vectors that are null, empty, zero or not
    finite throughout, take no part. Vectors of different lengths are never
    compared. A row that occurs several times counts once, as a query and as a
    neighbour. Different vectors under one id are all searched and found, and
    the best ``k`` of their results are ranked together.

    Queries meet the vectors in blocks of bounded size, and of each block only
    the ``k`` best go on. A task holds one block and a few thousand queries,
    which follow it row by row.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col("embedding").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    rows = rows.withColumn("width", F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    stats = rows.groupBy("width").agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("length"))
    held = F.greatest(F.lit(1), F.floor(BLOCK_NUMBERS / F.col("width")))
    small = F.least(F.ceil(F.col("n") / BLOCK_ROWS), F.lit(SMALL_BLOCKS))
    stats = stats.withColumn("blocks", F.greatest(small, F.ceil(F.col("n") / held)).cast("int"))

    sized = rows.join(F.broadcast(stats), "width")  # one row for each length of vectors
    columns = ["width", "block", "asks", "length", "vec_id", "vector"]
    dealt = sized.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn("asks", F.lit(False))
    asking = sized.where("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Each block's vectors, then the queries that ask it.
    met = dealt.select(*columns).union(asking.select(*columns)).repartition("width", "block").sortWithinPartitions("width", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, index = None, [], None
        for batch in batches:
            for block, asks, length, ids, vectors in _runs(batch):
                if block != held:
                    held, parts, index = block, [], None
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if parts:
                    index = ProjectedIndex(*map(np.concatenate, zip(*parts, strict=True)), length, confidence)
                    parts = []
                # Few vectors can leave a block empty.
                for at in range(0, len(ids) if index else 0, QUERY_ROWS):
                    found = index.search(ids[at : at + QUERY_ROWS], vectors[at : at + QUERY_ROWS], k)
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
