"""Language-model scores that sum over all ways to segment a text.

The vocabulary is that of an existing subword tokenizer. Its pieces get unigram
probabilities from how often the tokenizer uses them in the training part of
the corpus. A word's probability is the sum over all its segmentations, found
by a forward recursion in log space over the lattice of pieces; single bytes
are pieces too, so every word has one.

Words recur, so counts and lattice scores are worked out once for each
distinct word. The most frequent words, a bounded table, go to every executor,
and documents add those up where they are read; only their rarer words are
joined with the rest of the table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.llm.rows import utf8
from attestlake.sources.scratch import materialise

# Every executor holds this many words at most, none of more bytes than this.
FREQUENT_WORDS = 100_000
LONGEST_SHARED = 64
WORDS_AT_ONCE = 500_000
SMOOTHING = 0.1
# Stands for the end of a text; no word holds white space.
END = b" "
BYTE_MASS = 1e-4


class Lattice:
    """Probabilities of words under a unigram model of byte pieces."""

    def __init__(self, counts: dict[bytes, int]) -> None:
        total = sum(counts.values()) + len(counts)
        self.logs = {piece: math.log((n + 1) / total * (1 - BYTE_MASS)) for piece, n in counts.items()}
        for byte in range(256):
            piece = bytes([byte])
            self.logs[piece] = np.logaddexp(self.logs.get(piece, -math.inf), math.log(BYTE_MASS / 256))
        self.logs = {piece: float(log) for piece, log in self.logs.items()}
        self.longest = max(map(len, self.logs))

    def log10(self, word: bytes) -> float:
        """log10 of the probabilities of all segmentations, summed."""
        logs, longest = self.logs, self.longest
        # Scaled by the running maximum, so long words don't underflow.
        reached = [0.0]
        for end in range(1, len(word) + 1):
            ways = []
            for start in range(max(0, end - longest), end):
                log = logs.get(word[start:end])
                if log is not None:
                    ways.append(reached[start] + log)
            top = max(ways)
            reached.append(top if len(ways) == 1 else top + math.log(sum([math.exp(w - top) for w in ways])))
        return reached[-1] / math.log(10)


def vocabulary(path: str) -> dict[int, bytes]:
    """The tokenizer's pieces as bytes, by id, with a space for a word's begin."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            pieces[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
    return pieces


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words by task, in all texts and in training texts."""
    seen: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

    def out() -> Iterator[pa.RecordBatch]:
        for training, counts in seen.items():
            n = pa.array(counts.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), n if training else pa.array([0] * len(counts), pa.int64())], ["word", "n"])
            counts.clear()

    for batch in batches:
        for text, training in zip(batch["data"].to_pylist(), batch["training"].to_pylist(), strict=True):
            counts = seen[training]
            counts.update(text.lower().split())
            counts[END] += 1
            if len(counts) > WORDS_AT_ONCE:
                yield from out()
    yield from out()


def word_table(docs: DataFrame, training: Column, tokenizer_path: str) -> DataFrame:
    """``word``, ``n`` (its count in training texts) and ``log10`` (its lattice score) of all words."""
    texts = docs.select(utf8().alias("data"), training.alias("training"))
    words = materialise(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
        used: Counter[int] = Counter()
        for batch in batches:
            found = model.encode([w.decode(errors="replace") for w in batch["word"].to_pylist()], num_threads=1)
            for ids, n in zip(found, batch["n"].to_pylist(), strict=True):
                for i in ids:
                    used[i] += n
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.int32()), pa.array(used.values(), pa.int64())], ["id", "n"])

    counted = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).mapInArrow(count_pieces, "id int, n long")
    # One row for each piece of the vocabulary at most.
    uses = {row["id"]: row["n"] for row in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}
    counts: Counter[bytes] = Counter()
    for i, piece in vocabulary(tokenizer_path).items():
        counts[piece] += uses.get(i, 0)
    ends = words.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0]
    counts[END + END] = ends or 0
    model = Lattice(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.log10(END + w) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(scores, pa.float64())], ["word", "n", "log10"])

    return words.mapInArrow(score, "word binary, n long, log10 double")


def score_texts(docs: DataFrame, training: Column, tokenizer_path: str, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log-probabilities of all texts under models of the training texts.

    ``training`` says which rows the models learn from. ``tokenizer_path`` is a
    sentencepiece file that every executor can read. A-Z are lower-cased; a
    text's tokens are its words and one end.

    Returns one row per row of ``docs``: ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (log10 under smoothed word counts) and
    ``score`` (log10 under the lattice model). A null text is empty and still
    has its end. Rows that share an id and a text get the same scores.
    """
    table = materialise(word_table(docs, training, tokenizer_path))
    known = F.col("n") > 0
    totals = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.when(known, 1)).alias("v")).first()
    n_all, floor = totals["n"], totals["n"] + SMOOTHING * (totals["v"] + 1)
    base = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / floor)
    rated = table.select("word", known.cast("long").alias("known"), base.alias("base"), "log10")
    top = table.where(known & (F.octet_length("word") <= LONGEST_SHARED)).orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "log10", base.alias("base")).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), zip(top["base"].to_pylist(), top["log10"].to_pylist(), strict=True), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each rarer word in it."""
        frequent = shared.value
        for batch in batches:
            owners, words, out = [], [], []
            for row, text in enumerate(batch["data"].to_pylist()):
                counts = Counter(text.lower().split())
                tokens, n_known, base, score = 1 + counts.total(), 0, 0.0, 0.0
                counts[END] += 1
                rare = []
                for word, n in counts.items():
                    found = frequent.get(word)
                    if found is None:
                        rare.append((word, n))
                    else:
                        n_known += n
                        base += n * found[0]
                        score += n * found[1]
                # White space inside keeps a text's own row from matching a word.
                owners += [row] * (1 + len(rare))
                words.append(b"  %d" % row)
                out.append((1, 0, tokens, n_known, base, score))
                words += [word for word, _ in rare]
                out += [(0, n, 0, 0, 0.0, 0.0) for _, n in rare]
            columns = zip(*out, strict=True) if out else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.float64()] * 2
            at = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(at) for c in ("doc_id", "digest", "training")), pa.array(words, pa.binary()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "digest", "training", "word", "texts", "times", "n_tokens", "n_known", "base_score", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), training.alias("training"), utf8().alias("data"))
    sums = texts.mapInArrow(
        add_up,
        f"doc_id {id_type}, digest long, training boolean, word binary, texts long, times long, n_tokens long, n_known long, base_score double, score double",
    ).withColumnRenamed("score", "lattice")
    rare = sums.join(rated, "word", "left")

    def total(own: str, each: str) -> Column:
        return F.sum(F.col(own) + F.col("times") * F.coalesce(each, F.lit(0)))

    # Repeated rows were summed together, and are given back one by one.
    scores = rare.groupBy("doc_id", "digest", "training").agg(
        F.sum("texts").alias("texts"),
        F.sum("n_tokens").alias("n_tokens"),
        total("n_known", "known").alias("n_known"),
        total("base_score", "base").alias("base_score"),
        total("lattice", "log10").alias("score"),
    )
    each = [(F.col(c) / F.col("texts")).cast(t).alias(c) for c, t in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return scores.select(
        "doc_id", "training", *each[:2], F.lit(n_all).cast("long").alias("train_tokens"), *each[2:],
        F.explode(F.sequence(F.lit(1), F.col("texts"))).alias("_row"),
    ).drop("_row")
