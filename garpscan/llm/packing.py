"""Pack tokenized documents into fixed-length sequences as a cutting-stock problem.

Documents are cut into pieces of at most one sequence.  A histogram of piece
lengths, in ``CLASSES`` length classes, is all the driver sees: column
generation solves the linear program over patterns (how many pieces of each
class share a sequence), with a knapsack dynamic program pricing new patterns.
The rounded patterns are then dealt out to the pieces by their rank within
their class, as a Spark join.

Defined results: a null or empty text still holds its end token; repeated rows
are packed each on its own; columns beside the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, map_batches, run_folder
from garpscan.llm.tokens import ChunkTokenizer

CLASSES = 128
#: Column generation ends within this share of the linear program's lower bound.
GAP = 0.004
#: Steps of the simplex method per length class at most; every step leaves a packing that can be used.
STEPS = 10
#: Pieces ranked within one task.
RANK_ROWS = 10_000

Pattern = tuple[tuple[int, int], ...]


def document_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and cut it every ``length`` ids.

    Returns per piece: doc_id, start, length, ids_crc32 (of the little-endian
    32-bit ids) and doc_tokens.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = ChunkTokenizer.load(tokenizer_file)
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = tokenizer.encode(text or "") + end
            total = len(ids) // 4
            for start in range(0, total, length):
                piece = ids[4 * start : 4 * (start + length)]
                rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        return pa.record_batch(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).cast("long"), text_col)
    return map_batches(texts, cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def solve_patterns(counts: dict[int, int], capacity: int = CLASSES) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that every piece has a place.

    ``counts`` holds the number of pieces per size (1 to ``capacity``).
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([counts[s] for s in sizes], float)
    columns, amounts = _column_generation(sizes, need, capacity)
    used: Counter[Pattern] = Counter()
    left = need.astype(int)
    for column, amount in zip(columns.T, amounts, strict=True):
        if (times := int(amount + 1e-6)) and column.min() >= 0:
            used[tuple((int(sizes[i]), int(column[i])) for i in np.flatnonzero(column))] += times
            left = left - times * column.astype(int)
    for pattern in _best_fit({int(s): int(n) for s, n in zip(sizes, left, strict=True) if n > 0}, capacity):
        used[pattern] += 1
    return sorted(used.items())


def _column_generation(sizes: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Revised simplex over patterns: the basis, one pattern a column, and its amounts."""
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    cost = np.ones(n)
    inverse = np.diag(1 / basis.diagonal())
    for step in range(STEPS * n):
        # Sums of products: these matrices are too small for a threaded matrix product.
        prices, amounts = (cost[:, None] * inverse).sum(axis=0), np.maximum((inverse * need).sum(axis=1), 0)
        surplus = int(prices.argmin())
        if prices[surplus] < -1e-9:
            enter, price = -np.eye(n)[surplus], 0.0
        else:
            enter, price = _knapsack(sizes, prices, capacity), 1.0
            # No packing needs fewer sequences than these bounds, so a small gap is as good as an optimum.
            bound = max((sizes * need).sum() / capacity, (prices * need).sum() / max(1.0, (prices * enter).sum()))
            if (cost * amounts).sum() <= max((1 + GAP) * bound, bound + 1):
                break
        direction = (inverse * enter).sum(axis=1)
        ratio = np.full(n, np.inf)
        np.divide(amounts, direction, out=ratio, where=direction > 1e-9)
        leave = int(ratio.argmin())
        if not np.isfinite(ratio[leave]):
            break
        basis[:, leave], cost[leave] = enter, price
        if step % 200 == 199:
            inverse = _inverse(basis)
        else:
            row = inverse[leave] / direction[leave]
            inverse = inverse - np.outer(direction, row)
            inverse[leave] = row
    return basis, np.maximum((_inverse(basis) * need).sum(axis=1), 0)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination.

    A threaded factorisation can wait forever in a process that has started a
    JVM, and these matrices are too small to need one.
    """
    n = len(matrix)
    rows = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        largest = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, largest]] = rows[[largest, i]]
        rows[i] /= rows[i, i]
        others = rows[:, i].copy()
        others[i] = 0
        rows -= others[:, None] * rows[i]
    return rows[:, n:]


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of the highest total price that fits the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        best[room] = best[room - 1]
        if fits:
            value = best[room - sizes[:fits]] + prices[:fits]
            if value[top := int(value.argmax())] > best[room] + 1e-12:
                best[room], choice[room] = value[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def _best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for the few pieces that rounding leaves over, largest that fits first."""
    patterns = []
    while left:
        room, took = capacity, Counter()
        while fits := [s for s in left if s <= room]:
            size = max(fits)
            took[size] += 1
            room -= size
            left[size] -= 1
            if not left[size]:
                del left[size]
        patterns.append(tuple(sorted(took.items())))
    return patterns


def pack_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` is read several times and should be a stored table.
    """
    spark = pieces.sparkSession
    unit = -(-length // CLASSES)
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / unit).cast("int"))
    histogram = {r["_size"]: r["n"] for r in sized.groupBy("_size").agg(F.count("*").alias("n")).collect()}

    # A class may hold most pieces, so each is ranked in groups of about RANK_ROWS.
    groups = max(1, sum(histogram.values()) // RANK_ROWS)
    grouped = sized.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy("_size", "_group").agg(F.count("*").alias("_n")).select(
        "_size", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("_size", "_group").orderBy("doc_id", "start")
    ranked = grouped.withColumn("_row", F.row_number().over(within)).join(firsts, ["_size", "_group"]).withColumn(
        "_rank", F.col("_before") + F.col("_row") - 1
    )

    # At most a few patterns per class, each with a few classes: bounded by CLASSES, not by the data.
    slots, next_rank, next_sequence = [], Counter(), 0
    for pattern, times in solve_patterns(histogram, -(-length // unit)):
        for size, each in pattern:
            slots.append((size, next_rank[size], next_rank[size] + times * each, each, next_sequence))
            next_rank[size] += times * each
        next_sequence += times
    slot_table = spark.createDataFrame(slots, "_slot int, _from long, _to long, _each long, _sequence long")
    placed = ranked.join(
        F.broadcast(slot_table),
        (F.col("_size") == F.col("_slot")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.expr("_sequence + (_rank - _from) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece."""
    folder = run_folder(docs.sparkSession, "packing")
    return pack_pieces(keep(document_pieces(docs, tokenizer_file, length), f"{folder}/pieces"), length)
