"""Encode texts into SentencePiece ids, each piece traced to its bytes in the original text.

The model's normaliser rewrites a text by the longest matching prefix in its
compiled character map and reports, for every character it writes, the source
character it came from.  The pieces' lengths are projected through that
alignment onto the UTF-8 bytes of the original.  Words are remembered with
their ids and spans, so a worker takes each word through this only once.

Defined results: a null or empty text has no pieces; repeated rows are encoded
alike; columns beside the id and the text are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import map_batches

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 400_000

MARK = "▁"

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceEncoder:
    """Ids and source spans of texts under one model.

    Where the model only turns spaces into marks, and no piece reaches from a
    letter over a mark, the ids of a text are those of its words (each with the
    space before it) one after the other.
    """

    def __init__(self, model_file: str) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self.sizes = np.array([1 if model.is_unknown(i) else len(p) for i, p in zip(ids, pieces, strict=True)])
        self.byte = np.array([int(p[3:5], 16) if model.is_byte(i) else -1 for i, p in zip(ids, pieces, strict=True)])
        probe = "a \u00a0\t\ufb01  \u2163\n A "
        plain = model.normalize(probe) == MARK + probe.replace(" ", MARK)
        self.by_word = plain and not any(MARK in p.lstrip(MARK) for p in pieces)
        self.words: dict[str, tuple[bytes, bytes]] = {}

    @staticmethod
    @lru_cache(maxsize=2)
    def load(model_file: str) -> PieceEncoder:
        return PieceEncoder(model_file)

    def encode(self, text: str) -> Spans:
        """The ids, and where each piece starts and ends in the text's UTF-8 bytes."""
        outer_space = text[:1] == " " or text[-1:] == " "
        if not self.by_word or not text or outer_space or "  " in text or MARK in text or "\0" in text:
            return self.encode_whole(text)
        words = f" {text}".replace(" ", "\0 ").split("\0")[1:]
        try:
            found = [self.words[w] for w in words]
        except KeyError:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            self._learn([w for w in dict.fromkeys(words) if w not in self.words])
            found = [self.words[w] for w in words]
        ids = np.frombuffer(b"".join([x[0] for x in found]), "<i4")
        # The space put before the first word is not in the text.
        ends = np.cumsum(np.frombuffer(b"".join([x[1] for x in found]), "<i4")) - 1
        return ids, np.concatenate([[0], ends[:-1]]), ends

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut the result at their ends."""
        ids, _, ends = self.encode_whole("".join(words)[1:])
        ends = ends + 1
        sizes = np.diff(ends, prepend=0).astype("<i4")
        cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words]), "right").tolist()
        ids = ids.astype("<i4")
        for word, a, b in zip(words, [0, *cuts], cuts, strict=False):
            self.words[word] = ids[a:b].tobytes(), sizes[a:b].tobytes()

    def encode_whole(self, text: str) -> Spans:
        """As :meth:`encode`, through the alignment of the whole normalised text."""
        ids = np.array(self.model.encode(text), int)
        source = np.array(self.model.normalize(text, with_offsets=True)[1], int)
        # A character outside the vocabulary becomes a piece per byte; the last of them covers it.
        byte = self.byte[ids]
        follows = np.append((byte[1:] >= 0x80) & (byte[1:] < 0xC0), False)[: len(ids)]
        ends = np.cumsum(np.where(byte < 0, self.sizes[ids], ~follows))
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        to_byte = np.concatenate([[0], np.cumsum(widths)])[source]
        return ids, to_byte[np.concatenate([[0], ends[:-1]]).astype(int)][: len(ids)], to_byte[ends]


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``ids``, the byte spans ``starts`` and ``ends``, and the text ``decoded`` from the ids."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = PieceEncoder.load(model_file)
        found = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
        cuts = pa.array(np.cumsum([0, *(len(x[0]) for x in found)]), pa.int32())
        lists = [
            pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([x[k] for x in found]).astype(np.int32)))
            for k in range(3)
        ]
        decoded = pa.array([encoder.model.decode(x[0].tolist()) if len(x[0]) else "" for x in found], pa.string())
        return pa.record_batch([batch.column(0), *lists, decoded], ["id", "ids", "starts", "ends", "decoded"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    schema = "id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return map_batches(texts, encode, schema).withColumnRenamed("id", id_col)
