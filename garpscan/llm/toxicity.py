"""Score documents for toxicity by their nearest labelled examples.

A bounded sample of labelled documents gives the examples and the terms: whole
words and word beginnings whose presence goes with the label.  Every document
is compared with the examples by exact TF-IDF cosine over these terms.  The
examples lie in an inverted index cut into blocks, with each term's largest
weight per block, so blocks that cannot hold a nearer example are skipped.
The nearest examples vote, weighted by their closeness, together with a small
vote of the label's share among examples alike in having any term.

Defined results: null and empty texts, and others without a known term, score
the label's share among examples without terms; without labels of both kinds
all documents score the plain share; repeated rows score alike; columns beside
the id and the text are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import map_batches

#: Labelled documents that the examples are taken from at most.
MAX_EXAMPLES = 12_000
MAX_TERMS = 4096
#: How much likelier a term must make its label (half the G statistic) to be used.
LEAST_GAIN = 6.0
NEAREST = 15
BLOCK = 1024
#: Weight of the overall share among the votes.
PRIOR_VOTE = 0.5
#: Shortest and longest word beginning that can be a term.
PREFIXES = range(5, 11)
REMEMBERED = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> set[str]:
    """A word's terms: its beginnings, and the word itself with its end marked."""
    parts = _LETTERS.findall(word)
    return {p[:n] for p in parts for n in PREFIXES if len(p) >= n} | {f"{p} " for p in parts}


@dataclass
class Vocabulary:
    """The chosen terms by number, and each word's terms once a worker has seen it."""

    terms: dict[str, int]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def counts(self, text: str) -> Counter[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found: Counter[int] = Counter()
        for word in text.lower().split():
            if (terms := self.known.get(word)) is None:
                terms = self.known[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
            if terms:
                found.update(terms)
        return found


def choose_terms(texts: Iterable[str], labels: Iterable[int]) -> list[str]:
    """The terms that tell most about the label, by documents with and without them."""
    seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    size = Counter()
    for text, label in zip(texts, labels, strict=True):
        seen[label].update({t for w in set(text.lower().split()) for t in word_terms(w)})
        size[label] += 1
    share = size[1] / max(1, size[0] + size[1])
    gains = {}
    for term, toxic in seen[1].items():
        total = toxic + seen[0][term]
        if toxic > share * total:
            clean = total - toxic
            gain = toxic * math.log(toxic / (share * total))
            gains[term] = gain + (clean * math.log(clean / ((1 - share) * total)) if clean else 0)
    best = sorted(((g, t) for t, g in gains.items() if g >= LEAST_GAIN), reverse=True)
    return [t for _, t in best[:MAX_TERMS]]


class ExampleIndex:
    """Weighted examples in a block-max inverted index."""

    def __init__(self, counts: list[Counter[int]], labels: list[int], ids: list[int], idf: np.ndarray) -> None:
        self.idf = idf
        full = sorted((i for i, c in enumerate(counts) if c), key=lambda i: (min(counts[i]), i))
        self.labels, self.ids = np.array([labels[i] for i in full], float), [ids[i] for i in full]
        empty = [labels[i] for i, c in enumerate(counts) if not c]
        overall = (sum(labels) + 1) / (len(labels) + 2)
        self.without_terms = (sum(empty) + overall) / (len(empty) + 1)
        self.with_terms = (self.labels.sum() + overall) / (len(full) + 1)
        self.blocks = -(-len(full) // BLOCK)
        self.highest = np.zeros((len(idf), self.blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for place, i in enumerate(full):
            terms, weights = self.weigh(counts[i])
            np.maximum.at(self.highest[:, place // BLOCK], terms, weights)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                postings.setdefault((term, place // BLOCK), []).append((place % BLOCK, weight))
        self.postings = {k: tuple(map(np.array, zip(*v, strict=True))) for k, v in postings.items()}

    def weigh(self, counts: Counter[int]) -> tuple[np.ndarray, np.ndarray]:
        """The document's terms and their TF-IDF weights, of length one."""
        terms = np.fromiter(counts.keys(), int, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: Counter[int], k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first."""
        terms, weights = self.weigh(counts)
        bounds = weights @ self.highest[terms]
        places, cosines = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(places) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(min(BLOCK, len(self.ids) - block * BLOCK))
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                if (found := self.postings.get((term, int(block)))) is not None:
                    scores[found[0]] += weight * found[1]
            hit = np.flatnonzero(scores)
            places, cosines = np.append(places, block * BLOCK + hit), np.append(cosines, scores[hit])
            order = np.lexsort((places, -cosines))[:k]
            places, cosines = places[order], cosines[order]
        return places, cosines

    def score(self, counts: Counter[int]) -> tuple[float, list[int]]:
        """The chance of the label, and the ids of the examples that voted."""
        if not counts or not self.ids:
            return float(self.without_terms), []
        places, cosines = self.nearest(counts)
        votes = cosines @ self.labels[places] + PRIOR_VOTE * self.with_terms
        return float(votes / (cosines.sum() + PRIOR_VOTE)), [self.ids[p] for p in places]


def held_out(id_col: str) -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 to 1, ``predicted``, and the examples it rests on."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sample = known.orderBy(F.xxhash64("id"), "label").limit(max_examples)
    rows = sorted(texts.join(F.broadcast(sample), "id").collect(), key=lambda r: (r["id"], r["label"], r["text"]))
    chosen = choose_terms([r["text"] for r in rows], [r["label"] for r in rows])
    vocabulary = Vocabulary({term: i for i, term in enumerate(chosen)})
    index = ExampleIndex(
        [vocabulary.counts(r["text"]) for r in rows], [r["label"] for r in rows], [r["id"] for r in rows],
        inverse_frequencies(texts, vocabulary),
    )
    vocabulary.known.clear()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [index.score(vocabulary.counts(text)) for text in batch.column(1).to_pylist()]
        columns = [pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))]
        return pa.record_batch([batch.column(0), *columns], ["id", "score", "evidence"])

    scored = map_batches(texts, score, "id long, score double, evidence array<long>")
    return scored.select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def inverse_frequencies(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The terms' inverse document frequencies over all documents."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[int] = Counter()
        for text in batch.column(0).to_pylist():
            found.update(vocabulary.counts(text).keys())
        found[-1] = batch.num_rows
        return pa.record_batch([pa.array(list(x), pa.int64()) for x in (found, found.values())], ["term", "n"])

    rows = map_batches(texts.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counted = {r["term"]: r["n"] for r in rows.collect()}
    total = counted.get(-1, 0)
    return np.array([math.log((total + 1) / (counted.get(i, 0) + 1)) + 1 for i in range(len(vocabulary.terms))])
