"""Score documents for quality with a linear model over naive Bayes features.

A text's n-grams are single tokens and pairs of neighbours, hashed into a fixed
number of slots; a token is a run of letters and digits or a run of signs, and
one that repeats the token before it is written as a repeat.  Every n-gram that
a text holds weighs the log ratio of its shares in the two classes.  A linear
model with hinge loss is fitted to these weights by dual coordinate descent,
and its margins are turned into chances on labelled rows it did not see.

At most ``max_examples`` labelled rows are learned from, picked by a hash of
their id; all documents are scored, each over its whole text.

Defined results: null, empty and blank texts have no n-gram and score by the
model's constant alone; without labels of both kinds every document scores the
plain share (one half without any label); repeated rows score alike; columns
beside the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import map_batches, utf8
from garpscan.llm.toxicity import held_out
from garpscan.llm.word_hashes import mixed

#: Labelled documents that are learned from at most.
MAX_EXAMPLES = 20_000
#: Slots that n-grams are hashed into.
SLOTS = 1 << 20
#: Added to an n-gram's count in each class.
SMOOTHING = 1.0
#: Price of a margin that is missed, and passes over the examples.
PENALTY, PASSES = 1.0, 12
#: Every so many examples one is kept from the model, to turn margins into chances.
CALIBRATION = 5

_TOKENS = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
_REPEAT = np.uint64(1)


def ngram_slots(text: bytes) -> np.ndarray:
    """The slots of a text's n-grams, each once."""
    tokens = _TOKENS.findall(text)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if len(words) > 1:
        words[1:] = np.where(words[1:] == words[:-1], _REPEAT, words[1:])
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    return np.unique(np.concatenate([mixed(words), pairs]) % np.uint64(SLOTS)).astype(np.int32)


@dataclass
class Model:
    """Class log ratios and the fitted weights of all slots, and the line from margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    constant: float
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        values = self.ratios[slots]
        length = float(np.sqrt((values * values).sum()))
        return float((self.weights[slots] * values).sum()) / (length or 1.0) + self.constant

    def chance(self, slots: np.ndarray) -> float:
        odds = self.slope * self.margin(slots) + self.shift
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def log_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per slot the log of its share among the n-grams of class 1 over that in class 0."""
    shares = []
    for label in (1, 0):
        found = [x for x, y in zip(examples, labels, strict=True) if y == label]
        counts = np.bincount(np.concatenate(found), minlength=SLOTS) + SMOOTHING
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(examples: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant with the least hinge loss, by dual coordinate descent.

    Each step solves one example's dual variable exactly and moves the weights
    along that example.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[x] for x in examples]
    values = [v / (np.sqrt((v * v).sum()) or 1.0) for v in values]
    # Both classes weigh the same in all, however rare one of them is.
    limits = PENALTY * len(labels) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    weights, constant, dual = np.zeros(SLOTS), 0.0, np.zeros(len(labels))
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in draw.permutation(len(labels)).tolist():
            slots, value = examples[i], values[i]
            slope = signs[i] * ((weights[slots] * value).sum() + constant) - 1
            # The constant is the weight of a feature that is 1 in every example.
            wanted = min(max(dual[i] - slope / ((value * value).sum() + 1), 0.0), limits[i])
            if step := (wanted - dual[i]) * signs[i]:
                weights[slots] += step * value
                constant += step
                dual[i] = wanted
    return weights, float(constant)


def fit_chances(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds over the margin, by Newton's method on smoothed labels."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        miss, spread = target - chance, chance * (1 - chance) + 1e-9
        a, b, c = (spread * margins**2).sum() + 1e-6, (spread * margins).sum(), spread.sum() + 1e-6
        up, right = (miss * margins).sum(), miss.sum()
        area = a * c - b * b
        move = (c * up - b * right) / area, (a * right - b * up) / area
        slope, shift = slope + move[0], shift + move[1]
        if max(map(abs, move)) < 1e-9:
            break
    return float(slope), float(shift)


def fit(examples: list[np.ndarray], labels: np.ndarray) -> Model:
    """The model of the given examples; of a plain share where they are too few or all alike."""
    kept = np.arange(len(labels)) % CALIBRATION == CALIBRATION - 1
    if any(len(np.unique(labels[part])) < 2 for part in (kept, ~kept)):
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) else 0.5
        none = np.zeros(SLOTS)
        return Model(none, none, 0.0, 0.0, float(np.log(share / (1 - share))))
    seen = [x for x, k in zip(examples, kept, strict=True) if not k]
    ratios = log_ratios(seen, labels[~kept])
    model = Model(ratios, *fit_hinge(seen, labels[~kept], ratios), 1.0, 0.0)
    margins = np.array([model.margin(x) for x, k in zip(examples, kept, strict=True) if k])
    model.slope, model.shift = fit_chances(margins, labels[kept])
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.3, max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 to 1 and ``predicted``; held-out labels are not learned from."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sample = known.orderBy(F.xxhash64("id"), "label").limit(max_examples)
    model = _learn(texts.join(F.broadcast(sample), "id").select("id", text_col, "label"))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.chance(ngram_slots(text)) for text in utf8(batch.column(1))]
        return pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return map_batches(texts, score, "id long, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def _learn(rows: DataFrame) -> Model:
    """Take the examples' n-grams where they lie, then fit the model in one task."""

    def slots(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [ngram_slots(text).tobytes() for text in utf8(batch.column(1))]
        return pa.record_batch([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["id", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        # The same order whatever the partitions; by a hash, as ids may follow the rows' sources.
        found.sort(key=lambda row: (xxhash.xxh3_64_intdigest(str(row[0])), *row))
        model = fit([np.frombuffer(row[2], np.int32) for row in found], np.array([row[1] for row in found], int))
        arrays = [pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (model.ratios, model.weights)]
        line = pa.array([[model.constant, model.slope, model.shift]], pa.list_(pa.float64()))
        yield pa.record_batch([*arrays, line], ["ratios", "weights", "line"])

    examples = map_batches(rows, slots, "id long, label int, slots binary").repartition(1)
    found = examples.mapInArrow(learn, "ratios binary, weights binary, line array<double>").first()
    if found is None:
        return fit([], np.zeros(0, int))
    return Model(*(np.frombuffer(found[c], np.float32) for c in ("ratios", "weights")), *found["line"])
