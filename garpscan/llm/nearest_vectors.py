"""Nearest neighbours by inner product, through multi-index hashing.

Vectors get binary codes from learned rotations: each rotation is fitted so
that the signs of the rotated components lose as little as possible.  A code is
split into substrings, each with its own table.  If two codes differ in at most
``r`` bits, some substring of the ``m`` differs in at most ``r // m``, so
probing every table to that distance finds every code within the radius.  The
radius grows until enough codes lie within it; their original vectors are then
ranked exactly.

Index and queries are cut into blocks, and every pair of blocks is one unit of
work.  Inner products turn into angles by one extra component that gives all
indexed vectors the same length.

Defined results: vectors that are null, zero, of another dimension than most,
or with null or non-finite components take no part; equal scores are ranked by
the smaller id; rows that share an id are neighbours of their own but never of
each other; columns beside the id and the vector are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, run_folder

#: Vectors that the rotations are fitted on at most, picked by a hash of their id.
FIT_ROWS = 20_000
#: Bits of a code and of a substring.
CODE_BITS, SUB_BITS = 256, 8
#: Codes to find in a block for every neighbour asked for, before the radius stops growing.
RERANK = 12
INDEX_BLOCK, QUERY_BLOCK = 8192, 2048

#: Byte masks by the bits they change: probing a bucket's neighbours is an exclusive or with these.
_MASKS = np.array(sorted(range(256), key=lambda x: (x.bit_count(), x)), np.uint8)
_WITHIN = np.cumsum(np.bincount([x.bit_count() for x in range(256)]))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) rows with finite components, not all zero, of the most common dimension."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("vector")).where(
        F.col("id").isNotNull() & F.col(vector_col).isNotNull() & finite & F.exists(x, lambda v: v != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    return rows.where(F.size("vector") == (sizes["d"] if sizes else 0))


def fit_rotations(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 15) -> np.ndarray:
    """Directions whose signs make up a code; one learned rotation after the other, (dimension, bits)."""
    size = sample.shape[1]
    random = np.random.default_rng(0)
    rotations = []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            # The rotation that brings the sample closest to its current signs.
            left, _, right = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
            rotation = (left @ right).T
        rotations.append(rotation)
    return np.hstack(rotations)[:, :bits]


def encode(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes, one byte a substring."""
    return np.packbits(vectors @ directions > 0, axis=1)


class MultiIndex:
    """Tables of one block's codes by the value of each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        n, tables = codes.shape
        self.wide = codes.view(np.uint64)
        order = np.argsort(codes, axis=0, kind="stable")
        self.order = order.T.ravel()
        self.starts = np.stack([np.searchsorted(codes[order[:, j], j], np.arange(257)) for j in range(tables)])
        self.starts += n * np.arange(tables)[:, None]
        self.tables = np.arange(tables)[:, None]

    def within(self, code: np.ndarray, reach: int) -> np.ndarray:
        """All codes whose distance is below ``(reach + 1) * substrings``: a substring is within ``reach``."""
        buckets = (code[:, None] ^ _MASKS[: _WITHIN[reach]]).astype(int)
        low, high = self.starts[self.tables, buckets].ravel(), self.starts[self.tables, buckets + 1].ravel()
        sizes = high - low
        ends = np.cumsum(sizes)
        found = np.zeros(len(self.wide), bool)
        found[self.order[np.arange(ends[-1]) + np.repeat(low - (ends - sizes), sizes)]] = True
        near = np.flatnonzero(found)
        distance = np.bitwise_count(self.wide[near] ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)
        return near[distance < (reach + 1) * len(code)]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
    query_ids: np.ndarray, query_vectors: np.ndarray, query_codes: np.ndarray, k: int,
) -> list[tuple[int, int, float]]:
    """(query id, id, score) for the best ``k`` of a block for every query, its own row left out."""
    index, enough, rows, reach = MultiIndex(codes), min(len(ids), k * RERANK + 1), [], 0
    for query, vector, code in zip(query_ids, query_vectors, query_codes, strict=True):
        # Neighbouring queries need about the same radius.
        reach = max(0, reach - 1)
        while len(near := index.within(code, reach)) < enough and reach < SUB_BITS:
            reach += 1
        near = near[ids[near] != query]
        rough = vectors[near] @ vector
        if len(near) > k:
            # Keep what may be equal to the last, then add up every score in the same order.
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * max(1.0, np.abs(rough).max())]
        scores = (vectors[near] * vector).sum(axis=1)
        for i in np.lexsort((ids[near], -scores))[:k]:
            rows.append((int(query), int(ids[near[i]]), float(scores[i])))
    return rows


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per query its ``k`` nearest vectors found: query_id, rank, the id and the score."""
    spark = vectors.sparkSession
    rows = keep(usable_vectors(vectors, id_col, vector_col), run_folder(spark, "nearest-vectors") + "/vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    size, longest = rows.agg(F.count("*"), F.max(norm)).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).collect()
    asked = usable_vectors(queries, id_col, vector_col).join(rows.select("id").distinct(), "id", "left_semi")
    n_index, n_query = -(-size // INDEX_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    directions = fit_rotations(_lengthened(np.array([r["vector"] for r in sample]), longest)) if sample else None

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and asked.num_rows:
            (ids, x), (query_ids, q) = _arrays(index), _arrays(asked)
            flat = np.hstack([q, np.zeros((len(q), 1))])
            found = search_block(
                ids, x, encode(_lengthened(x, longest), directions), query_ids, q, encode(flat, directions), k
            )
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index_side = rows.withColumn("i", block(n_index)).withColumn("q", every(n_query)).groupBy("i", "q")
    query_side = asked.withColumn("q", block(n_query)).withColumn("i", every(n_index)).groupBy("i", "q")
    found = index_side.cogroup(query_side).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors, one a row."""
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that brings them all to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])
