"""Text quality by attention-based multiple-instance learning.

Only whole documents carry labels, though what makes one bad may be a part of
it. So a text is cut into passages, each is encoded, and gated attention learns
from the documents' labels how much each passage counts. The score comes from
the weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attestlake.llm.rows import utf8

PASSAGE_WORDS = 100
# Documents that a model is trained on at most, each with all its passages.
TRAINING_ROWS = 8_000
THRESHOLD = 0.3
HIDDEN, GATES = 16, 8

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\"()-"
_SYMBOLS = bytes(b for b in range(33, 127) if b not in _LETTERS + _DIGITS + _STOPS)
FEATURES = 12


def _describe(words: list[bytes]) -> list[float]:
    """What a passage looks like: shares of its characters and of its words."""
    text = b"".join(words)
    size, n = len(text), len(words)
    share = [(size - len(text.translate(None, kind))) / size for kind in (_UPPER, _LETTERS, _DIGITS, _STOPS, _SYMBOLS)]
    return [
        1.0,
        *share,
        min(size / n, 40) / 10,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        min(n / PASSAGE_WORDS, 1.0),
        sum(w.isupper() for w in words) / n,
        sum(not w.strip(_SYMBOLS) for w in words) / n,
    ]


def encode(text: bytes) -> list[list[float]]:
    """A row of features for each passage of the whole text.

    A passage has ``PASSAGE_WORDS`` words, the last one what is left. A text
    without words is one passage of zeros.
    """
    words = text.split()
    return [_describe(words[at : at + PASSAGE_WORDS]) for at in range(0, len(words), PASSAGE_WORDS)] or [[0.0] * FEATURES]


def encode_all(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The passages of all texts, and the place of each text's first."""
    bags = [encode(t) for t in texts]
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    return np.array([row for bag in bags for row in bag], float).reshape(-1, FEATURES), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(starts, append=len(passages))
        x = (passages - self.mean) / self.scale
        hidden = np.tanh(x @ w["encoder"] + w["encoder_bias"])
        signal, gate = np.tanh(hidden @ w["signal"]), _sigmoid(hidden @ w["gate"])
        logits = (signal * gate) @ w["attention"]
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return {"x": x, "hidden": hidden, "signal": signal, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of the documents' labels."""
        w, f, sizes = self.weights, self.forward(passages, starts), np.diff(starts, append=len(passages))
        error = (f["score"] - labels) / len(labels)
        of_pooled = np.repeat(error[:, None] * w["output"], sizes, axis=0)
        of_attention = (of_pooled * f["hidden"]).sum(1)
        centre = np.repeat(np.add.reduceat(f["attention"] * of_attention, starts), sizes)
        of_logits = f["attention"] * (of_attention - centre)
        of_gated = of_logits[:, None] * w["attention"]
        of_signal = of_gated * f["gate"] * (1 - f["signal"] ** 2)
        of_gate = of_gated * f["signal"] * f["gate"] * (1 - f["gate"])
        of_hidden = f["attention"][:, None] * of_pooled + of_signal @ w["signal"].T + of_gate @ w["gate"].T
        of_hidden *= 1 - f["hidden"] ** 2
        return {
            "encoder": f["x"].T @ of_hidden, "encoder_bias": of_hidden.sum(0),
            "signal": f["hidden"].T @ of_signal, "gate": f["hidden"].T @ of_gate,
            "attention": (f["signal"] * f["gate"]).T @ of_logits,
            "output": f["pooled"].T @ error, "output_bias": error.sum(),
        }


def fit(passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.03, seed: int = 1) -> AttentionModel:
    """Train on the labelled documents with Adam."""
    draw = np.random.default_rng(seed).normal
    weights = {
        "encoder": draw(0, 0.3, (FEATURES, HIDDEN)), "encoder_bias": np.zeros(HIDDEN),
        "signal": draw(0, 0.3, (HIDDEN, GATES)), "gate": draw(0, 0.3, (HIDDEN, GATES)), "attention": draw(0, 0.3, GATES),
        "output": draw(0, 0.3, HIDDEN), "output_bias": np.zeros(()),
    }
    model = AttentionModel(passages.mean(0), passages.std(0) + 1e-3, weights)
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(passages, starts, labels).items():
            slope[k] = 0.9 * slope[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            weights[k] = weights[k] - rate * (slope[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of the id.

    Every passage of these is learned from, as a single one may be what makes
    a document bad.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows without
    either are left out. None if no labelled document is there.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
    drawn = usable.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    # At most ``rows`` pairs of numbers, whatever the size of the tables.
    labelled = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["_id"]).select("_id", "_label", utf8().alias("data"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.array(encode(t), np.float32).tobytes() for t in batch["data"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_label"], pa.array(bags, pa.binary())], ["id", "label", "bag"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled.mapInArrow(describe, f"id {id_type}, label double, bag binary").toArrow().sort_by("id")
    if not sample.num_rows:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in sample["bag"].to_pylist()]
    return fit(np.concatenate(bags).astype(float), np.cumsum([0, *map(len, bags)])[:-1], sample["label"].to_numpy())


def with_quality(docs: DataFrame, model: AttentionModel | None, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good.

    Only the text counts. A null or empty text is scored like any other, as
    one passage without words. Without a model every score is 0.5.
    """

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = model.forward(*encode_all(batch.to_pylist()))["score"] if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.array(found, pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double")(utf8()))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score below ``threshold``."""
    scored = with_quality(docs, train(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= threshold).drop("_quality")


def held_out_scores(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = THRESHOLD) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out ones.

    ``held_out`` is an expression over ``doc_id``, which both tables have.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).
    """
    model = train(docs, labels.where(~held_out))
    scored = with_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
