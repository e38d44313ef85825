"""Toxicity scores from a classifier that is held to the same score when groups of people are swapped.

A linear model over the words of a text (and their beginnings, which catch
inflected and newly composed insults).  Labelled texts that mention a group
of people are doubled with the mention replaced by another group of the same
kind; training penalises any difference between the two scores.  Mentioning
a group therefore carries no weight of its own, and neutral texts about it
are not flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tracewise.llm.labels import held_out, training_texts
from tracewise.llm.words import Words, text_buffer, word_hash, words

# Words that name groups of people.  Within a line each is replaced by the next one, the last by the first.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"), ("girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("refugees", "citizens"), ("disabled", "deaf", "blind", "autistic"), ("old", "young"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"), ("extranjeros", "españoles"),
)

SLOT_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the slots that words and word beginnings hash to, and the bias."""

    slots: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 per text; a text without known words gets the bias alone."""
        _, offsets = text_buffer(texts)
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.slots):
            known = []
            for part in words(texts):
                for slot in word_slots(part):
                    at = np.minimum(np.searchsorted(self.slots, slot), len(self.slots) - 1)
                    hit = self.slots[at] == slot
                    known.append(np.unique(part.row[hit] * len(self.slots) + at[hit]))
            if known:
                pairs = np.unique(np.concatenate(known))
                np.add.at(total, pairs // len(self.slots), self.weights[pairs % len(self.slots)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _slots(word: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of whole words (even) and of word beginnings (odd)."""
    shift, two = np.uint64(64 - SLOT_BITS), np.uint64(2)
    return ((word >> shift) * two).astype(np.int64), ((prefix >> shift) * two + np.uint64(1)).astype(np.int64)


def word_slots(part: Words) -> tuple[np.ndarray, np.ndarray]:
    return _slots(part.hash, part.prefix)


def _swaps(groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of group names, and the hash and prefix hash of each one's replacement."""
    pairs = sorted((word_hash(a)[0], *word_hash(b)) for g in groups for a, b in zip(g, g[1:] + g[:1]))
    return tuple(np.array(column, np.uint64) for column in zip(*pairs))


def text_slots(groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS):
    """A column function: each text's distinct slots, and those after swapping groups (null without a mention)."""
    name, other, other_prefix = _swaps(groups)

    @arrow_udf("struct<slots:array<int>,swapped:array<int>>")
    def slots(texts: pa.Array) -> pa.Array:
        own: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        changed: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        mentions = np.zeros(len(texts), bool)
        for part in words(texts):
            at = np.minimum(np.searchsorted(name, part.hash), len(name) - 1)
            hit = name[at] == part.hash
            mentions[part.row[hit]] = True
            swapped = _slots(np.where(hit, other[at], part.hash), np.where(hit, other_prefix[at], part.prefix))
            found = word_slots(part)
            rows, first = np.unique(part.row, return_index=True)
            for row, low, high in zip(rows, first, [*first[1:], len(part.row)]):
                own[row] += [np.unique(s[low:high]) for s in found]
                if mentions[row]:
                    changed[row] += [np.unique(s[low:high]) for s in swapped]
                else:  # so far nothing differs
                    changed[row] += own[row][-2:]
        distinct = lambda parts: np.unique(np.concatenate(parts)).astype(np.int32) if parts else np.empty(0, np.int32)
        return pa.StructArray.from_arrays(
            [pa.array([distinct(x) for x in own], pa.list_(pa.int32())),
             pa.array([distinct(x) if m else None for x, m in zip(changed, mentions)], pa.list_(pa.int32()))],
            ["slots", "swapped"],
        )

    return slots


def _presence(rows: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A matrix of texts by chosen slots: 1 where the text has the slot."""
    out = np.zeros((len(rows), len(chosen)), np.float32)
    for i, slots in enumerate(rows):
        out[i, np.flatnonzero(np.isin(chosen, slots, assume_unique=True))] = 1
    return out


def fit(slots: list[np.ndarray], swapped: list[np.ndarray | None], labels: np.ndarray, *, features: int = 1024,
        penalty: float = 1.0, shrink: float = 2e-4, steps: int = 400) -> ToxicityModel:
    """Fit weights by gradient descent on log loss plus ``penalty`` times squared score changes under swaps.

    Only the ``features`` slots whose presence differs most significantly
    between the labels take part, and only those over a fixed level of
    significance; chance differences of rare words would be noise.  Without
    texts of both labels the model is the constant share of label 1.
    """
    toxic, n = float(labels.sum()), len(labels)
    bias = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    if toxic == 0 or toxic == n:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)
    count = np.zeros((2, 2 << SLOT_BITS))
    for found, label in zip(slots, labels):
        count[int(label), found] += 1
    seen = count.sum(0)
    expected = seen * toxic / n
    surplus = np.where(seen >= 3, (count[1] - expected) ** 2 / np.maximum(expected * (1 - toxic / n), 1e-9), 0)
    best = np.argsort(-surplus, kind="stable")[:features]
    chosen = np.sort(best[surplus[best] > 15])
    x = _presence(slots, chosen)
    mentions = [i for i, s in enumerate(swapped) if s is not None]
    change = x[mentions] - _presence([swapped[i] for i in mentions], chosen)
    # Each label weighs half, whatever its share of the sample; the bias starts from even odds.
    weight = np.where(labels == 1, 0.5 / toxic, 0.5 / (n - toxic)).astype(np.float32)
    labels = labels.astype(np.float32)
    w, b = np.zeros(len(chosen), np.float32), np.float32(0)
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30)))
        error = (p - labels) * weight
        gradient = np.append(x.T @ error + shrink * w, error.sum())
        if len(mentions):
            gradient[:-1] += 2 * penalty / len(mentions) * (change.T @ (change @ w))
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    return ToxicityModel(chosen.astype(np.int64), w.astype(np.float64), float(b))


def train(documents: DataFrame, labels: DataFrame, *, per_class: int = 4000, **settings) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each label; see ``fit`` for the other settings."""
    sample = training_texts(documents, labels, "toxic", per_class)
    rows = sample.select("doc_id", "label", text_slots()(F.col("text")).alias("s")).select("doc_id", "label", "s.*")
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.label))
    array = lambda x: None if x is None else np.array(x, np.int64)
    return fit([array(r.slots) for r in rows], [array(r.swapped) for r in rows],
               np.array([r.label for r in rows], np.float64), **settings)


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """The model's score of a text column, between 0 and 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, *, threshold: float = 0.7, **settings) -> DataFrame:
    """Score every document after fitting on the labelled ones that are not held out.

    Returns one row per row of ``documents``: ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` on).  Only ``doc_id`` and
    ``text`` are read; the text alone decides the score.  Empty and null texts
    get the score of a text without known words.
    """
    model = train(documents, labels, **settings)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(F.col("text"), model, documents.sparkSession).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
