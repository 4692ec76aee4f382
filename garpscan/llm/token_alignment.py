"""Align the tokens of two tokenizers over the same text, and count which ids cover each other.

Both tokenizers cut a text's bytes.  Where both end a token, the text falls
into groups; inside a group, every pair of tokens whose bytes overlap is a
link.  Any byte range of a text yields a fragment: the tokens up to its first
common end, the closed groups after that, and the tokens after its last common
end.  Fragments compose associatively, so a very long text is cut into chunks
that are tokenized in different tasks and put together as a tree.

Chunks end before a single space between two other characters, which no token
of either tokenizer reaches over; a text without such a place stays whole.

Defined results: a null or empty text, and one whose tokens do not spell it
(byte for byte, behind one space), has no tokens; repeated rows count each;
columns beside the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.llm.piece_spans import MARK, PieceEncoder
from garpscan.llm.tables import keep, map_batches, run_folder
from garpscan.llm.tokens import ChunkTokenizer

#: Characters of a chunk, at least.
CHUNK = 50_000
#: Fragments that are composed at a time.
FAN_IN = 16
#: Long texts or chunks that a worker holds with their results at a time.
LONG_ROWS = 16
#: Linked id pairs whose counts are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000

_CUT = re.compile(rf"(?<=[^\s\0{MARK}]) (?=[^\s\0{MARK}])")
_SEPARATORS = b",", b"|", b";"


class Fragment(NamedTuple):
    """What is known of a byte range of a text.

    ``head`` and ``tail`` hold open tokens as rows (side, id, bytes).  Without a
    common end in the range all tokens are in ``head`` and ``closed`` is None.
    """

    head: np.ndarray
    closed: bytes | None
    links: np.ndarray
    sizes: np.ndarray  # tokens of each side and groups, all closed
    tail: np.ndarray


_NO_TOKENS = np.zeros((0, 3), np.int64)
_NO_LINKS = np.zeros(0, np.int64)
#: The start or end of a text: a common end with nothing around it.
EDGE = Fragment(_NO_TOKENS, b"", _NO_LINKS, np.zeros(3, np.int64), _NO_TOKENS)


def unread(tokens: np.ndarray) -> Fragment:
    """The fragment of tokens whose common ends are left to be found when it is composed."""
    return Fragment(tokens, None, _NO_LINKS, EDGE.sizes, _NO_TOKENS)


def fragment(tokens: np.ndarray, starts: tuple[int, int] = (0, 0)) -> Fragment:
    """The fragment of neighbouring tokens of both sides, whose first tokens start at the given bytes."""
    sides = [tokens[tokens[:, 0] == side] for side in (0, 1)]
    ends = [start + np.cumsum(side[:, 2]) for start, side in zip(starts, sides, strict=True)]
    common = _shared(*ends)
    if not len(common):
        return unread(tokens)
    first, last = ([np.searchsorted(e, at, "right") for e in ends] for at in (common[0], common[-1]))
    head, inner, tail = (
        [side[a:b] for side, a, b in zip(sides, low, high, strict=True)]
        for low, high in (((0, 0), first), (first, last), (last, [None, None]))
    )
    return Fragment(np.concatenate(head), *_close(*inner), np.concatenate(tail))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if right.closed is None:
        open_end = "head" if left.closed is None else "tail"
        return left._replace(**{open_end: np.concatenate([getattr(left, open_end), right.head])})
    if left.closed is None:
        return right._replace(head=np.concatenate([left.head, right.head]))
    between = np.concatenate([left.tail, right.head]) if len(right.head) else left.tail
    text, links, sizes = _close(*(between[between[:, 0] == side] for side in (0, 1)))
    return Fragment(
        left.head,
        b";".join(x for x in (left.closed, text, right.closed) if x),
        np.concatenate([left.links, links, right.links]),
        left.sizes + sizes + right.sizes,
        right.tail,
    )


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What two rising series have in common."""
    return a[np.searchsorted(b, a, "right") > np.searchsorted(b, a, "left")]


def _close(a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Groups as text, links and sizes of two sides that start and end at the same bytes."""
    if not len(a):
        return b"", _NO_LINKS, np.zeros(3, np.int64)
    a_ends, b_ends = np.cumsum(a[:, 2]), np.cumsum(b[:, 2])
    common = _shared(a_ends, b_ends)
    # Sides take turns within a group; the sign after each token tells what follows it.
    turn = np.concatenate([2 * np.searchsorted(common, a_ends), 2 * np.searchsorted(common, b_ends) + 1])
    order = np.argsort(turn, kind="stable")
    turn, ids = turn[order], np.concatenate([a[:, 1], b[:, 1]])[order]
    sign = np.where(np.diff(turn, append=turn[-1] + 1) == 0, 0, 1 + turn % 2)
    written = _written(int(ids.max()).bit_length())
    text = b"".join([written[i] for i in (3 * ids + sign).tolist()])[:-1]
    # Every token overlaps an unbroken run of the other side's tokens.
    low = np.searchsorted(b_ends, a_ends - a[:, 2], "right")
    many = np.searchsorted(b_ends - b[:, 2], a_ends, "left") - low
    other = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
    links = (np.repeat(a[:, 1], many) << 32) | b[other, 1]
    return text, links, np.array([len(a), len(b), len(common)])


@lru_cache(maxsize=None)
def _written(bits: int) -> list[bytes]:
    """Every id of so many bits, followed by each separator."""
    return [b"%d%s" % (i, sign) for i in range(1 << bits) for sign in _SEPARATORS]


class PlainTokenizer(ChunkTokenizer):
    """Byte-level ids in which the strings of special tokens are ordinary text."""

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()


class TokenPair:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, ranks_file: str, model_file: str) -> None:
        self.plain, self.pieces = PlainTokenizer(ranks_file), PieceEncoder.load(model_file)
        encoding, model = self.plain.encoding, self.pieces.model
        self.spelled = (
            [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)],
            [
                bytes([byte]) if byte >= 0 else model.id_to_piece(i).replace(MARK, " ").encode()
                for i, byte in enumerate(self.pieces.byte.tolist())
            ],
        )
        self.lengths = [np.array([len(x) for x in side]) for side in self.spelled]

    @staticmethod
    @lru_cache(maxsize=2)
    def load(ranks_file: str, model_file: str) -> TokenPair:
        return TokenPair(ranks_file, model_file)

    def tokens(self, chunk: str) -> np.ndarray | None:
        """The tokens of a chunk that starts with a space, as rows (side, id, bytes); None if they do not spell it."""
        found = np.frombuffer(self.plain.encode(chunk), "<u4"), self.pieces.encode(chunk[1:])[0]
        spelling, rows, start = chunk.encode(), np.zeros((sum(map(len, found)), 3), np.int64), 0
        for side, ids in enumerate(found):
            spelled = self.spelled[side]
            if b"".join([spelled[i] for i in ids.tolist()]) != spelling:
                return None
            part = rows[start : start + len(ids)]
            part[:, 0], part[:, 1], part[:, 2] = side, ids, self.lengths[side][ids]
            start += len(ids)
        return rows


def chunks(text: str, size: int) -> list[str]:
    """Cut a text, behind one more space, at the first place after every ``size`` characters that allows it."""
    text, starts = f" {text}", [0]
    while cut := _CUT.search(text, starts[-1] + size):
        starts.append(cut.start())
    return [text[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)]


_CHUNKS = "row long, id long, part int, chunk string"
_FRAGMENTS = (
    "row long, id long, part int, exact boolean, head binary, closed binary, links binary, sizes array<long>, "
    "tail binary"
)
_DOCUMENTS = "id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(),
    "array<long>": pa.list_(pa.int64()),
}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(values, _ARROW[kind]) for values, (_, kind) in zip(columns, fields, strict=True)]
    return pa.record_batch(arrays, [name for name, _ in fields])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _packed(exact: bool, x: Fragment) -> tuple:
    return exact, x.head.tobytes(), x.closed, x.links.tobytes(), x.sizes.tolist(), x.tail.tobytes()


def _unpacked(head: bytes, closed: bytes | None, links: bytes, sizes: list[int], tail: bytes) -> Fragment:
    tokens = [np.frombuffer(x, np.int64).reshape(-1, 3) for x in (head, tail)]
    return Fragment(tokens[0], closed, np.frombuffer(links, np.int64), np.array(sizes), tokens[1])


def _finished(doc: int, exact: bool, whole: Fragment) -> tuple:
    """The numbers of a document, once its two ends close what is open."""
    done = compose(compose(EDGE, whole), EDGE) if exact else EDGE
    pairs, times = np.unique(done.links, return_counts=True)
    digest = hashlib.sha256(done.closed).hexdigest() if done.closed else ""
    return doc, *done.sizes.tolist(), digest, pairs.tolist(), times.tolist()


def align_documents(
    docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
    chunk: int = CHUNK,
) -> DataFrame:
    """Per document: how its tokens group and link, and how common its links are in all documents.

    Returns the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose id pair is the most frequent of its second id),
    ``count_sum`` (over the links, how often their id pair is linked anywhere)
    and ``groups_sha256``.
    """
    folder = run_folder(docs.sparkSession, "token-alignment")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        both, rows = TokenPair.load(ranks_file, model_file), []
        for doc, text in _rows(batch):
            tokens = both.tokens(f" {text}") if text else None
            rows.append(_finished(doc, tokens is not None, EDGE if tokens is None else unread(tokens)))
        return _batch(rows, _DOCUMENTS)

    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    aligned = map_batches(texts.where(~is_long), align, _DOCUMENTS).unionByName(
        _align_long(texts.where(is_long), ranks_file, model_file, chunk, folder)
    )
    found = keep(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    return _with_counts(found, folder).withColumnRenamed("id", id_col)


def _align_long(texts: DataFrame, ranks_file: str, model_file: str, size: int, folder: str) -> DataFrame:
    """Long texts: tokenize their chunks wherever there is room, then compose neighbours as a tree."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(row, doc, i, piece) for row, doc, text in _rows(batch) for i, piece in enumerate(chunks(text, size))]
        return _batch(rows, _CHUNKS)

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        both, rows = TokenPair.load(ranks_file, model_file), []
        for *key, piece in _rows(batch):
            tokens = both.tokens(piece)
            rows.append((*key, *_packed(tokens is not None, EDGE if tokens is None else fragment(tokens))))
        return _batch(rows, _FRAGMENTS)

    def composed(table: pa.Table) -> tuple[int, int, int, bool, Fragment]:
        rows = list(_rows(table.sort_by("part")))
        return *rows[0][:3], all(r[3] for r in rows), reduce(compose, (_unpacked(*r[4:]) for r in rows))

    def join(table: pa.Table) -> pa.Table:
        row, doc, part, exact, whole = composed(table)
        return pa.Table.from_batches([_batch([(row, doc, part // FAN_IN, *_packed(exact, whole))], _FRAGMENTS)])

    def finish(table: pa.Table) -> pa.Table:
        _, doc, _, exact, whole = composed(table)
        return pa.Table.from_batches([_batch([_finished(doc, exact, whole)], _DOCUMENTS)])

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    pieces = map_batches(numbered, cut, _CHUNKS, LONG_ROWS).repartition("row", "part")
    fragments = keep(map_batches(pieces, align, _FRAGMENTS, LONG_ROWS), f"{folder}/fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last >= FAN_IN:
        fragments = fragments.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInArrow(join, _FRAGMENTS)
        last //= FAN_IN
    return fragments.groupBy("row").applyInArrow(finish, _DOCUMENTS)


def _with_counts(found: DataFrame, folder: str) -> DataFrame:
    """Add what the links' id pairs count over all documents."""
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times")
    )
    counted = keep(links.groupBy("pair").agg(F.sum("times").alias("count")), f"{folder}/pairs")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counted.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    judged = counted.join(highest, b == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )
    if counted.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    sums = links.join(judged, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256"
    )
