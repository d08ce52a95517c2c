"""Document quality by attention over passages: which passages matter is learned from document labels alone.

A text is cut into passages.  Each is described by how kinds of characters follow one another and how often its words
repeat, and encoded by a small layer.  Gated attention weighs the encoded passages against each other, and the weighted
mean is scored.  All weights are learned together, so a page of junk in a clean document can decide its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE = 600  # characters
#: Passages that are described at a time; a longer text goes through in several turns.
DESCRIBED_AT_ONCE = 2_000
#: Labelled documents to learn from, at most, and the characters of the longest of them.
SAMPLE_SIZE, SAMPLE_LENGTH = 3_000, 60_000
ENCODED, ATTENTION = 24, 12
ROUNDS, BATCH, STEP, DECAY = 40, 64, 0.01, 1e-4

# Kinds of characters: any letter is lower or upper case, marks that seldom occur in prose are alike.
KINDS = ["\0", "a", "A", "0", " ", "\n", ".", ",", "!?", "'\"-:;()", "#*$%&|<>@^~=+_{}[]\\/`"]
KNOWN = 0x2000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each character up to KNOWN; the last entry serves for all others."""
    kinds = np.zeros(KNOWN + 1, np.int64)
    for code in range(KNOWN):
        char = chr(code)
        kinds[code] = 3 if char.isdigit() else 2 if char.isupper() else 1 if char.isalpha() else 4 if char.isspace() else 0
    for kind, chars in enumerate(KINDS[4:], 4):
        kinds[[ord(char) for char in chars]] = kind
    kinds[KNOWN] = 1
    return kinds


WIDTH = len(KINDS) ** 2 + 2


def describe(text: str) -> Iterator[np.ndarray]:
    """Descriptions of a text's passages, a row each, some thousand passages at a time.  An empty text is one passage."""
    span = PASSAGE * DESCRIBED_AT_ONCE
    for start in range(0, max(1, len(text)), span):
        part = text[start:start + span]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[np.minimum(codes, KNOWN)]
        count = max(1, -(-len(part) // PASSAGE))
        pairs = np.zeros(count * (WIDTH - 2))
        if len(part) > 1:
            passage = np.arange(len(part) - 1) // PASSAGE
            pairs = np.bincount((passage * len(KINDS) + kinds[:-1]) * len(KINDS) + kinds[1:], minlength=len(pairs)).astype(float)
        pairs = pairs.reshape(count, -1)
        rows = np.empty((count, WIDTH))
        rows[:, 2:] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
        for k in range(count):
            words = part[k * PASSAGE:(k + 1) * PASSAGE].split()
            rows[k, 0] = len(set(words)) / max(1, len(words))
            rows[k, 1] = min(1.0, len(words) / 100)
        yield rows


class Model(NamedTuple):
    """Weights of the network; ``centre`` and ``spread`` bring descriptions to a common scale."""

    centre: np.ndarray
    spread: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Probability of a good text.  Weights are summed up passage by passage, so any length fits in memory."""
        total, weighted, top = 0.0, np.zeros(ENCODED), -np.inf
        for rows in describe(text):
            encoded = np.tanh((rows - self.centre) / self.spread @ self.encoder + self.encoder_bias)
            strength = (np.tanh(encoded @ self.signal) * _sigmoid(encoded @ self.gate)) @ self.attention
            highest = max(top, strength.max())
            shrink, weights = np.exp(top - highest), np.exp(strength - highest)
            total, weighted, top = total * shrink + weights.sum(), weighted * shrink + weights @ encoded, highest
        return float(_sigmoid(weighted / total @ self.scorer + self.bias[0]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _gradients(model: Model, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss by each weight, for documents whose passages follow one another in ``rows``."""
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    encoded = np.tanh(rows @ model.encoder + model.encoder_bias)
    signal, gate = np.tanh(encoded @ model.signal), _sigmoid(encoded @ model.gate)
    strength = (signal * gate) @ model.attention
    weights = np.exp(strength - np.maximum.reduceat(strength, starts)[owner])
    weights /= np.add.reduceat(weights, starts)[owner]
    pooled = np.add.reduceat(weights[:, None] * encoded, starts)
    error = (_sigmoid(pooled @ model.scorer + model.bias[0]) - labels) / len(labels)

    by_pooled = (error[:, None] * model.scorer)[owner]
    by_weight = (by_pooled * encoded).sum(axis=1)
    by_strength = weights * (by_weight - np.add.reduceat(weights * by_weight, starts)[owner])
    by_gated = by_strength[:, None] * model.attention
    by_signal, by_gate = by_gated * gate * (1 - signal ** 2), by_gated * signal * gate * (1 - gate)
    by_encoded = weights[:, None] * by_pooled + by_signal @ model.signal.T + by_gate @ model.gate.T
    by_input = by_encoded * (1 - encoded ** 2)
    return [rows.T @ by_input, by_input.sum(axis=0), encoded.T @ by_signal, encoded.T @ by_gate,
            (signal * gate).T @ by_strength, pooled.T @ error, np.array([error.sum()])]


def train(bags: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the network to documents given as descriptions of their passages.  Equal input gives equal weights."""
    draw = np.random.default_rng(11)
    everything = np.concatenate(bags)
    centre, spread = everything.mean(axis=0), everything.std(axis=0) + 0.02
    bags = [(bag - centre) / spread for bag in bags]
    start = lambda *shape: draw.normal(size=shape) / np.sqrt(shape[0])
    weights = [start(WIDTH, ENCODED), np.zeros(ENCODED), start(ENCODED, ATTENTION), start(ENCODED, ATTENTION),
               start(ATTENTION), start(ENCODED), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(ROUNDS):
        order = draw.permutation(len(bags))
        for chosen in np.split(order, range(BATCH, len(bags), BATCH)):
            step += 1
            slopes = _gradients(Model(centre, spread, *weights), np.concatenate([bags[k] for k in chosen]),
                                np.array([len(bags[k]) for k in chosen]), labels[chosen])
            for k, slope in enumerate(slopes):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                ahead = means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
                weights[k] = weights[k] - STEP * (ahead + DECAY * weights[k])
    return Model(centre, spread, *weights)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.concatenate(list(describe(text.as_py()))).astype(np.float32).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "passages": pa.array(rows, pa.binary()), "label": batch["label"]})


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_size: int = SAMPLE_SIZE) -> Model | None:
    """Learn from documents labelled 1 (good) or 0; None when no document has one of them.

    Takes half of the sample from each label, those whose id has the smallest hash, and sends these few to the documents;
    so texts stay where they are, and no more than the sample reaches the driver.  Rows without id, text or label, and
    texts over SAMPLE_LENGTH characters, do not teach; of rows that share an id, one does.
    """
    known = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    by_hash = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(sample_size // 2)
    sample = F.broadcast(by_hash(0).unionByName(by_hash(1)))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where(F.length("text") <= SAMPLE_LENGTH)
    chosen = texts.join(sample, "id").groupBy("id").agg(F.min(F.struct("text", "label")).alias("row")).select("id", "row.*")
    rows = sorted(chosen.mapInArrow(_described, "id long, passages binary, label int").collect())
    found = np.array([row.label for row in rows], float)
    if len(set(found)) < 2:
        return None
    return train([np.frombuffer(row.passages, np.float32).reshape(-1, WIDTH).astype(float) for row in rows], found)


def quality_score(text: Column, model: Model | None) -> Column:
    """Score of each whole text from 0 to 1, higher for better ones.  Null counts as empty; without a model all score 0.5."""
    if model is None:
        return F.lit(0.5)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py() or "") for value in batch], pa.float64())
    return F.arrow_udf(run, "double")(text)
