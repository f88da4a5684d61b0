"""Judge URLs by rules and by a cascade of Bloom filters.

A Bloom filter holds a long list in little space, but lets some other keys
through. As all keys of the corpus are known, these can be found and put in a
second filter, the listed keys which that lets through in a third, and so on
until none is left. The first filter of the cascade that doesn't know a key
then tells exactly whether it is listed. The cascade is small enough to send
to every executor, so pages are judged where they are read, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.sources.scratch import materialise

PROBES = 7
BITS_PER_KEY = 10
# What one cascade may take on an executor; longer lists are cut into parts.
MOST_BYTES = 256 << 20

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
# Words in the host names of gambling, adult, drug, advertising and spam sites.
BLOCKED_WORDS = ("adult", "ads", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """(``rule``, ``verdict``) of the longest rule that fits, or null.

    A rule is a host and the begin of a path. It fits the host itself and all
    its subdomains.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, begin = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + begin)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


@dataclass
class BloomFilter:
    """A bit array; keys come as two hashes, from which all probes follow."""

    bits: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bits) * 64

    def knows(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        known = np.ones(len(first), bool)
        for n in range(PROBES):
            at = probe(first, second, n, self.size)
            known &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return known


def probe(first: np.ndarray, second: np.ndarray, n: int, size: int) -> np.ndarray:
    """The bit that a key sets for its ``n``-th probe."""
    return (first + np.uint64(n) * (second | np.uint64(1))) % np.uint64(size)


def _hashes(key: str, level: int) -> list[Column]:
    """Two hashes of a key, others at each level."""
    return [F.xxhash64(F.col(key), F.lit(2 * level + i)) for i in (0, 1)]


def fill(keys: DataFrame, level: int, count: int) -> BloomFilter:
    """A filter of the ``count`` rows of ``keys``, whose bits are gathered as whole words."""
    size = 64 * max(1, -(-count * BITS_PER_KEY // 64))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch[c].to_numpy().view(np.uint64) for c in ("first", "second"))
            at = np.unique(np.concatenate([probe(first, second, n, size) for n in range(PROBES)]))
            places, starts = np.unique(at >> np.uint64(6), return_index=True)
            found = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), starts) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64)), pa.array(found.view(np.int64))], ["word", "bits"])

    first, second = _hashes("key", level)
    set_words = keys.select(first.alias("first"), second.alias("second")).mapInArrow(words, "word long, bits long")
    # Bounded by the size of the filter, which the caller has checked.
    found = set_words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return BloomFilter(bits)


def _known(shared: object, level: int, key: str) -> Column:
    """Whether the level's filter knows the key."""

    def ask(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(shared.value.knows(*(np.asarray(h).view(np.uint64) for h in (first, second))))

    return F.arrow_udf(ask, "boolean")(*_hashes(key, level))


class Cascade:
    """Exact membership for all keys of a universe.

    ``listed`` and ``universe`` have a column ``key``. Levels alternate: the
    first holds the listed keys, each later one what the level before lets
    through by mistake.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        context = universe.sparkSession.sparkContext
        inside = materialise(listed.join(universe, "key", "left_semi").distinct())
        outside = universe.join(inside, "key", "left_anti").distinct()
        self.levels = []
        while count := inside.count():
            self.levels.append(context.broadcast(fill(inside, len(self.levels), count)))
            mistaken = materialise(outside.where(_known(self.levels[-1], len(self.levels) - 1, "key")))
            inside, outside = mistaken, inside

    def lists(self, key: str) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~_known(self.levels[level], level, key), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """A verdict on each page's URL.

    ``blocked_hosts`` has a column ``key``. Returns one row per row of
    ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest that
    fits, or null) and ``verdict``: the rule's, or else ``block`` for blocked
    hosts and ``allow`` for all others. A null URL, or one without ``://``, has
    an empty host and path.

    Lists whose cascade would exceed ``MOST_BYTES`` are cut into parts by a
    hash of the host, each with a cascade of its own and the pages of its hosts.
    """
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    universe = materialise(judged.select(F.col("host").alias("key")).distinct())
    parts = 1 + blocked_hosts.count() * BITS_PER_KEY // 4 // MOST_BYTES
    out = None
    for part in range(parts):
        def own(df: DataFrame, key: str, part: int = part) -> DataFrame:
            return df if parts == 1 else df.where(F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts)) == part)

        cascade = Cascade(own(blocked_hosts, "key"), own(universe, "key"))
        listed = F.when(cascade.lists("host"), "block").otherwise("allow")
        found = own(judged, "host").select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", listed).alias("verdict"))
        out = found if out is None else out.union(found)
    return out


def hosts_with_words(pages: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``key``: the hosts of the pages that have one of these words in their name."""
    hosts = pages.select(host_of("url").alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", "[^a-z]+"), F.array(*[F.lit(w) for w in words])))
