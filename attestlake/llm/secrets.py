"""Find secrets in texts with patterns and character Markov models.

Patterns find the secrets that have a known form. They also label samples:
what they find is random text, and long runs whose parts are words or numbers
are ordinary identifiers. Two first-order Markov models of characters are
trained on these, and a run that is likelier under the model of random strings
than under that of ordinary ones is a secret too. Copies of a value teach the
models nothing new, so each value counts once.

All of it is DataFrame functions; the models are one table of log ratios.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.sources.scratch import materialise

# In the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    RANDOM: r"[A-Za-z0-9+/_-]{16,}",
}
# What a long run of ordinary text doesn't have: letters next to digits, and capitals that begin no word.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z]{2}[a-z]|[a-z][A-Z](?![a-z]{2})"
SHORTEST_VALUE = 6
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-=."
LEAST_RATIO = 8.0
# Added to the counts after each character, as a share of their total and spread evenly, so ratios don't
# depend on the number of samples. Random strings use nearly all pairs of characters alike.
SMOOTHING = {True: 1.0, False: 0.2}


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each value with all before it.

    Each step joins results that lie twice as far apart, so time hardly grows
    faster than the array, unlike that of appending to a copy at every value.
    """
    steps = F.slice(F.array(*[F.lit(1 << k) for k in range(31)]), F.lit(1), F.coalesce(F.ceil(F.log2(F.size(values))), F.lit(0)).cast("int"))

    def step(state: Column, distance: Column) -> Column:
        return F.transform(state, lambda v, i: F.when(i < distance, v).otherwise(combine(v, F.get(state, i - distance))))

    return F.aggregate(steps, values, step)


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """(start, end, value) of all matches, in characters.

    ``found`` are the matches. The text between them, which splitting at the
    same pattern leaves, tells where they are.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    ends = _running(F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value)), lambda a, b: a + b)
    listed = F.zip_with(
        ends, found, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(found) > 0, listed).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """Those ``spans`` that overlap none of the ``others``."""
    def marked(some: Column, other: bool) -> Column:
        return F.transform(some, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.lit(other).alias("other")))

    in_order = F.array_sort(F.concat(marked(spans, False), marked(others, True)))
    # How far the others before a span reach, and where the next one begins.
    reached = _running(F.transform(in_order, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest)
    begins = F.transform(F.reverse(in_order), lambda s: F.when(s["other"], s["start"]).otherwise(2**31 - 1))
    zipped = F.arrays_zip(in_order.alias("span"), reached.alias("reached"), F.reverse(_running(begins, F.least)).alias("next"))
    kept = F.filter(zipped, lambda z: ~z["span"]["other"] & (z["reached"] <= z["span"]["start"]) & (z["next"] >= z["span"]["end"]))
    free = F.transform(kept, lambda z: F.struct(z["span"]["start"].alias("start"), z["span"]["end"].alias("end"), z["span"]["value"].alias("value")))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), free).otherwise(spans)


def _places(value: Column) -> Column:
    """For each two neighbouring characters, their cell in the table of ratios."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(places, F.lit(1), pairs), F.slice(places, F.lit(2), pairs), lambda a, b: a * len(ALPHABET) + b)


def log_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character) under random strings less that under ordinary ones.

    ``samples`` has ``value`` and the boolean ``random``. The result has a cell
    for each two characters of the alphabet, all zero without samples of both.
    """
    values = samples.select("value", "random").distinct().where("length(value) > 1")
    pairs = values.select("random", F.explode(_places(F.col("value"))).alias("cell")).where("cell >= 0")
    n = len(ALPHABET)
    counts = {label: [0] * n * n for label in SMOOTHING}
    # One row for each two characters and label at most.
    for row in pairs.groupBy("random", "cell").agg(F.count("*").alias("n")).collect():
        counts[row["random"]][row["cell"]] += row["n"]
    if not all(any(cells) for cells in counts.values()):
        return [0.0] * n * n
    totals = {label: [sum(cells[i * n : i * n + n]) for i in range(n)] for label, cells in counts.items()}

    def log_share(label: bool, cell: int) -> float:
        total, extra = totals[label][cell // n], SMOOTHING[label]
        return math.log((counts[label][cell] / total + extra / n) / (1 + extra) if total else 1 / n)

    return [round(log_share(True, c) - log_share(False, c), 2) for c in range(n * n)]


def find_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Spans of secrets in all texts.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (``start``, ``kind``, ``end``) with the kind's place in ``KINDS``, sorted.
    Spans of one kind don't overlap. Those found by the models are of the last
    kind, lie outside all others and reach ``least_ratio`` in total. A null
    text has none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in PATTERNS.items()])
    spans = matches.select("doc_id", *[_spans(F.col("text"), F.col(f"{k}_found"), p).alias(k) for k, p in PATTERNS.items()])
    value = F.regexp_extract(F.col("value"), PATTERNS[ASSIGN], 2)
    long_enough = F.filter(ASSIGN, lambda s: F.length(F.regexp_extract(s["value"], PATTERNS[ASSIGN], 2)) >= SHORTEST_VALUE)
    spans = spans.withColumn(ASSIGN, long_enough).withColumn("base", F.concat(ASSIGN, ACCESS, HEX))
    spans = materialise(spans.withColumn(RANDOM, _apart(F.col(RANDOM), F.col("base"))).drop("base"))

    known = spans.select(F.explode(F.concat(ACCESS, HEX)).alias("s")).select("s.value").union(spans.select(F.explode(ASSIGN).alias("s")).select("s.value").select(value))
    other = spans.select(F.explode(RANDOM).alias("s")).select("s.value").where(~F.col("value").rlike(MIXED))
    ratios = log_ratios(known.withColumn("random", F.lit(True)).union(other.withColumn("random", F.lit(False))))
    table = F.from_json(F.lit(str(ratios)), "array<double>")

    def ratio(span: Column) -> Column:
        return F.aggregate(_places(span["value"]), F.lit(0.0), lambda total, cell: total + F.coalesce(F.get(table, cell), F.lit(0.0)))

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    random = F.filter(RANDOM, lambda s: ratio(s) >= least_ratio)
    return spans.select("doc_id", F.array_sort(F.concat(*[listed(k, F.col(k)) for k in KINDS[:-1]], listed(RANDOM, random))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
