"""Quality scores from random-indexing word vectors, pooled per text, and a small neural network.

Every word form has a fixed, sparse random index vector.  A form's word
vector is the sum of the index vectors of its neighbours over the whole
corpus, so forms used in the same surroundings get similar vectors, without a
matrix factorization.  A text is described by pooling its words' vectors; a two-layer network turns that into a probability, whose
sharpness is then calibrated on labelled texts the network did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracewise.llm.labels import held_out, training_texts
from tracewise.llm.words import DIGIT, SIGN, UPPER, Words, words

DIMENSIONS = 32
HASHED = 1 << 11  # forms share this many rows within each shape
SHAPES = 5  # small letters, Capitalized, CAPITALS, digits, signs
NEIGHBOURS = (1, 2)


def word_forms(part: Words) -> np.ndarray:
    """The vector row of each word: its shape and its hash in lower case.  The table has a fixed size."""
    shape = np.select(
        [part.kind == DIGIT, part.kind == SIGN, (part.kind == UPPER) & part.capitals, part.kind == UPPER], [3, 4, 2, 1], 0
    )
    return shape * HASHED + (part.hash >> np.uint64(40)).astype(np.int64) % HASHED


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each form the two dimensions its index vector touches, and their signs."""
    random = np.random.default_rng(11)
    size = (SHAPES * HASHED, 2)
    return random.integers(0, DIMENSIONS, size), random.choice(np.array([-1, 1]), size)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's sums of neighbouring index vectors per form; only forms that occur are returned."""
    where, sign = index_vectors()
    sums = np.zeros(SHAPES * HASHED * DIMENSIONS)
    for batch in batches:
        for part in words(batch.column(0)):
            form = word_forms(part)
            for step in NEIGHBOURS:
                near = part.row[step:] == part.row[:-step]
                a, b = form[:-step][near], form[step:][near]
                for word, neighbour in ((a, b), (b, a)):
                    for k in (0, 1):
                        sums += np.bincount(word * DIMENSIONS + where[neighbour, k], sign[neighbour, k], len(sums))
    table = sums.reshape(-1, DIMENSIONS).astype(np.int64)
    found = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(found)] + [pa.array(table[found, d]) for d in range(DIMENSIONS)],
        ["form"] + [f"d{d}" for d in range(DIMENSIONS)],
    )


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector per form, from the neighbourhoods of all words of all texts.

    Partitions send whole-number sums per form, which Spark adds up; the
    result has a fixed number of rows, whatever the corpus.  The mean vector
    is taken off first: it only says which words are frequent.
    """
    columns = [f"d{d}" for d in range(DIMENSIONS)]
    sums = documents.select("text").mapInArrow(_neighbour_sums, "form long, " + ", ".join(f"{c} long" for c in columns))
    table = np.zeros((SHAPES * HASHED, DIMENSIONS))
    for row in sums.groupBy("form").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        table[row[0]] = row[1:]
    length = np.linalg.norm(table, axis=1, keepdims=True)
    table = np.divide(table, length, out=np.zeros_like(table), where=length > 0)
    seen = length[:, 0] > 0
    if seen.any():
        table[seen] -= table[seen].mean(0)
    return table.astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each text: mean, spread, likeness of each word to the next, and shortness.

    Likeness to the next word tells running text from one word said over and
    over.  Shortness (one over the root of the word count) is how uncertain
    the other figures are.  A text without words gets zeros and shortness 1.
    """
    count = np.zeros((len(texts), 1))
    total, squares, chained = np.zeros((3, len(texts), DIMENSIONS))
    for part in words(texts):
        if not len(part.row):
            continue
        found = vectors[word_forms(part)]
        rows, first = np.unique(part.row, return_index=True)
        count[rows, 0] += np.diff(np.append(first, len(part.row)))
        total[rows] += np.add.reduceat(found, first, axis=0)
        squares[rows] += np.add.reduceat(found * found, first, axis=0)
        following = np.vstack([found[1:], found[-1:] * 0])
        following[first[1:] - 1] = 0
        chained[rows] += np.add.reduceat(found * following, first, axis=0)
    n = np.maximum(count, 1)
    mean = total / n
    return np.hstack([mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), chained / n, 1 / np.sqrt(n)])


FEATURES = 3 * DIMENSIONS + 1


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scaling of pooled vectors, two layers of weights, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = _forward((pooled(texts, self.vectors) - self.centre) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -500, 500)))


def _forward(x: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _train_network(x: np.ndarray, y: np.ndarray, *, hidden: int, steps: int, shrink: float) -> tuple:
    """Full-batch Adam on log loss."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, np.sqrt(1 / hidden), (hidden, 1)), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h, logit = _forward(x, layers)
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / max(len(y), 1))[:, None]
        back = (error @ layers[2].T) * (h > 0)
        gradients = [x.T @ back + shrink * layers[0], back.sum(0), h.T @ error + shrink * layers[2], error.sum(0)]
        for p, g, m, v in zip(layers, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on texts the network did not see."""
    def loss(t: float) -> float:
        return float(np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean())

    return min(np.geomspace(0.25, 8, 61), key=loss) if len(y) else 1.0


def fit(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, *, hidden: int = 32, steps: int = 600,
        shrink: float = 1e-4) -> QualityModel:
    """Fit the network on four fifths of the labelled texts and calibrate it on the rest."""
    centre = x.mean(0) if len(x) else np.zeros(FEATURES)
    scale = np.maximum(x.std(0), 1e-3) if len(x) else np.ones(FEATURES)
    unseen = np.arange(len(y)) % 5 == 4
    layers = _train_network((x[~unseen] - centre) / scale, y[~unseen], hidden=hidden, steps=steps, shrink=shrink)
    logits = _forward((x[unseen] - centre) / scale, layers)[1]
    return QualityModel(vectors, centre, scale, layers, _temperature(logits, y[unseen]))


def train(documents: DataFrame, labels: DataFrame, *, per_class: int = 8000, **settings) -> QualityModel:
    """Word vectors from all documents; the network from at most ``per_class`` labelled texts of each label."""
    spark = documents.sparkSession
    vectors = word_vectors(documents)
    shared = spark.sparkContext.broadcast(vectors)

    @arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts, shared.value)), pa.list_(pa.float64()))

    sample = training_texts(documents, labels, "quality", per_class)
    rows = sample.select(F.xxhash64("doc_id").alias("_order"), "doc_id", "label", describe("text").alias("x")).collect()
    rows.sort(key=lambda r: (r[0], r.doc_id, r.label))
    x = np.array([r.x for r in rows]).reshape(-1, FEATURES)
    return fit(x, np.array([r.label for r in rows], float), vectors, **settings)


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The model's score of a text column, between 0 and 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **settings) -> DataFrame:
    """Score every document after fitting on the labelled ones that are not held out.

    Returns one row per row of ``documents``: ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1, good, from ``threshold`` on).  Only ``doc_id``
    and ``text`` are read; the text alone decides the score.  Empty and null
    texts have pooled vectors of zero and are scored like any other.
    """
    model = train(documents, labels, **settings)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model, documents.sparkSession).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
