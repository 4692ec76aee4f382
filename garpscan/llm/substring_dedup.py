"""Remove word windows that an earlier document already has.

A first pass counts, for every window of ``WINDOW`` words, its *anchor*: of the
``GRAM``-word runs inside the window the one with the smallest hash.  Equal
windows have equal anchors, so an anchor's count never falls short of the
number of documents with the window.  Counts are kept as a count-min sketch
with one wide row of counters, stored sparsely: every partition sums its own
counters, the partial sketches are merged by counter.  A second pass looks only
at windows whose counter shows two documents or more and groups them exactly,
by counter and a hash of their words.  Neighbouring windows with the same anchor
travel as one run: where all documents with an anchor have the same run, one
row settles it, and only differing runs are taken apart into windows.

Defined results: windows are judged on the input, not on what is left; a null
or empty text has no words; texts shorter than a window keep all their words; a
window repeated only within one document stays; rows that share an id count as
one document; columns that are not asked for are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, map_batches, run_folder, utf8
from garpscan.llm.word_hashes import span_hashes, window_hashes, word_hashes

WINDOW = 50
GRAM = 25
#: Bits of a counter's number.  Fewer bits make more windows look repeated and never hide one.
SKETCH_BITS = 44


def anchors(words: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """The counter that every window of a text falls into."""
    grams = window_hashes(words, GRAM)
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.empty(0, np.int64)
    # The minimum over `span` neighbours from minima over powers of two.
    low, width = grams, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(grams) - span + 1], low[span - width :])
    return (low >> np.uint64(64 - bits)).astype(np.int64)


def document_anchors(texts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One row (doc, cell) for every distinct counter that a document's windows fall into."""

    def cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(anchors(word_hashes(t), bits)) for t in utf8(batch.column(1))]
        docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in found])
        return pa.record_batch([pa.array(docs, pa.int64()), pa.array(np.concatenate(found))], ["doc", "cell"])

    return map_batches(texts, cells, "doc long, cell long")


def repeated_windows(texts: DataFrame, folder: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Per document, runs (at, n) of its windows that also start in a document with a smaller id."""
    counted = keep(document_anchors(texts, bits), f"{folder}/anchors")
    sketch = counted.groupBy("cell").agg(F.count("*").alias("n"))
    hits = counted.join(sketch.where("n > 1").select("cell"), "cell").groupBy("doc").agg(
        F.collect_set("cell").alias("cells")
    )

    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[list[np.ndarray]] = []
        for doc, text, repeated in zip(
            batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2), strict=True
        ):
            words = word_hashes(text)
            cells = anchors(words, bits)
            at = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            n = np.diff(at, append=len(cells))
            hit = np.isin(cells[at], repeated.values.to_numpy())
            windows = window_hashes(words, WINDOW)[np.repeat(hit, n)]
            at, n = at[hit], n[hit]
            run = span_hashes(words, at, at + n + WINDOW - 1)
            rows.append([np.full(len(at), doc), cells[at], at, n, run.view(np.int64), windows.view(np.int64)])
        docs, cells, at, n, run, windows = (np.concatenate(x) for x in zip(*rows, strict=True))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(windows))
        columns = [pa.array(docs), pa.array(cells), pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(run)]
        return pa.record_batch([*columns, lists], ["doc", "cell", "at", "n", "run", "windows"])

    suspects = texts.join(hits, F.col("id") == F.col("doc")).select("id", "text", "cells")
    schema = "doc long, cell long, at int, n int, run long, windows array<long>"
    found = keep(map_batches(suspects, runs, schema), f"{folder}/runs")

    key = ["cell", "n", "run"]
    firsts = keep(found.groupBy(*key).agg(F.min("doc").alias("first"), F.max("doc").alias("last")), f"{folder}/firsts")
    shared = found.select("doc", "at", *key).join(firsts.where("first < last"), key).where("doc > first")

    # Among differing runs of an anchor, the first document of each stands for all that have the run.
    differing = firsts.groupBy("cell").agg(F.count("*").alias("runs")).where("runs > 1").select("cell")
    standing = firsts.join(differing, "cell").select(*key, F.col("first").alias("doc"))
    single = keep(
        found.join(standing, [*key, "doc"]).select("doc", "at", "cell", F.posexplode("windows").alias("i", "window"))
        .select("doc", (F.col("at") + F.col("i")).alias("at"), "cell", "window"),
        f"{folder}/windows",
    )
    earliest = single.groupBy("cell", "window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    later = single.join(earliest.where("first < last"), ["cell", "window"]).where("doc > first")

    gone = shared.select("doc", "at", "n").unionByName(later.select("doc", "at", F.lit(1).alias("n")))
    return gone.groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def drop_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove every word covered by a window that an earlier document has.

    Returns the id, the kept words joined by single spaces (the text as it was
    where nothing is removed), the columns named in ``carry``, ``n_words``
    before and ``n_removed``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    repeated = repeated_windows(texts, run_folder(docs.sparkSession, "substring-dedup"), bits)
    columns = [id_col, text_col, *carry]
    rows = docs.select(*columns).join(repeated, F.col(id_col) == F.col("doc"), "left").select(*columns, "runs")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_words, n_removed = [], [], []
        for text, runs in zip(utf8(batch.column(1)), batch.column(len(columns)), strict=True):
            words = text.split()
            n_words.append(len(words))
            if runs.is_valid:
                change = np.zeros(len(words) + 1, int)
                at, n = (x.to_numpy() for x in runs.values.flatten())
                np.add.at(change, at, 1)
                np.add.at(change, at + n + WINDOW - 1, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
                text = b" ".join([words[i] for i in kept])
                n_removed.append(len(words) - len(kept))
            else:
                n_removed.append(0)
            texts.append(text)
        out = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[2 : len(columns)]]
        out += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.record_batch(out, [*columns, "n_words", "n_removed"])

    schema = rows.drop("runs").schema.add("n_words", "long").add("n_removed", "long")
    return map_batches(rows, cut, schema)
