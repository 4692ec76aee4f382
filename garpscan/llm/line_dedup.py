"""Drop lines that many documents share, with line hashes kept in levelled sorted runs.

A :class:`LineRuns` ledger takes documents batch by batch.  Each batch becomes
one run: the hashes of its lines with the number of documents holding them,
sorted by hash.  Lines already known to be frequent are merge-anti-joined away
first, so the runs only grow by what is still undecided.  When a level holds
``fan_in`` runs they are compacted into one run of the next level.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Defined results: a null or empty text is one empty line; empty
lines have no key and always stay; a line repeated within a document counts
once for it; documents without an id keep all their lines; columns that are
not asked for are left out, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, map_batches, run_folder, utf8


def line_key(line: bytes) -> bytes:
    """The 128-bit hash of a line's key; empty for a line of white space."""
    key = line.strip().lower()
    return hashlib.md5(key, usedforsecurity=False).digest() if key else b""


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc, key) for every distinct line key of every document."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, out = [], []
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            found = {line_key(x) for x in text.split(b"\n")} - {b""}
            ids.extend([doc] * len(found))
            out.extend(found)
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["doc", "key"])

    texts = docs.select(F.col(id_col).cast("long"), text_col).where(F.col(id_col).isNotNull())
    return map_batches(texts, keys, "doc long, key binary")


@dataclass
class LineRuns:
    """Document counts of line keys in sorted runs under ``folder``."""

    spark: SparkSession
    folder: str
    min_docs: int = 10
    fan_in: int = 4
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])
    _written: int = 0

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (doc, key) rows; a document's rows belong to one batch."""
        counts = keys.groupBy("key").agg(F.count("*").alias("n_docs"))
        if any(self.levels):
            counts = counts.join(self.frequent().hint("merge"), "key", "left_anti")
        self.levels[0].append(self._run(counts))
        self._compact()

    def frequent(self) -> DataFrame:
        """The keys found in at least ``min_docs`` documents so far."""
        return self._merged([r for level in self.levels for r in level]).where(
            F.col("n_docs") >= self.min_docs
        ).select("key")

    def _compact(self) -> None:
        for depth, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._run(self._merged(runs)))
                self.levels[depth] = []

    def _merged(self, runs: Sequence[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def _run(self, counts: DataFrame) -> DataFrame:
        self._written += 1
        return keep(counts.sortWithinPartitions("key"), f"{self.folder}/run-{self._written:05d}")


def file_batches(docs: DataFrame, n: int) -> list[DataFrame]:
    """Split a plain table scan into at most ``n`` batches of whole files, in name order."""
    files = sorted(docs.inputFiles())
    size = max(1, -(-len(files) // n))
    read = docs.sparkSession.read.schema(docs.schema)
    return [read.parquet(*files[i : i + size]) for i in range(0, len(files), size)] or [docs]


def drop_frequent_lines(
    docs: DataFrame,
    batches: Sequence[DataFrame] | None = None,
    min_docs: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every line whose key is found in at least ``min_docs`` documents.

    ``batches`` are the documents in the order they are added to the runs
    (default: all at once).  Returns the id, the remaining text, the columns
    named in ``carry``, ``n_lines`` before and ``n_dropped``.
    """
    folder = run_folder(docs.sparkSession, "line-dedup")
    runs = LineRuns(docs.sparkSession, folder, min_docs)
    seen = None
    for i, batch in enumerate(batches or [docs]):
        keys = keep(line_keys(batch, id_col, text_col), f"{folder}/keys-{i:05d}")
        runs.add(keys)
        seen = keys if seen is None else seen.unionByName(keys)
    dropped = seen.join(runs.frequent(), "key").groupBy("doc").agg(F.collect_list("key").alias("_dropped"))
    columns = [id_col, text_col, *carry]
    rows = docs.select(*columns).join(dropped, F.col(id_col) == F.col("doc"), "left").select(*columns, "_dropped")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_lines, n_dropped = [], [], []
        for text, gone in zip(utf8(batch.column(1)), batch.column(len(columns)).to_pylist(), strict=True):
            lines = text.split(b"\n")
            kept = [x for x in lines if line_key(x) not in gone_set] if (gone_set := set(gone or ())) else lines
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        out = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[2 : len(columns)]]
        out += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.record_batch(out, [*columns, "n_lines", "n_dropped"])

    schema = rows.drop("_dropped").schema.add("n_lines", "long").add("n_dropped", "long")
    return map_batches(rows, clean, schema)
