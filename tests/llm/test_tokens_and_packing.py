"""Token ids against the tokenizer libraries, and packed sequences against their documents."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from garpscan.llm import packing, piece_spans
from garpscan.llm.queries import tokenizer_file
from garpscan.llm.tokens import ChunkTokenizer
from tests.llm.texts import documents, odd_texts, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")

TEXTS = [*odd_texts(), "it's  two   spaces", " lead", "end ", "a\u00a0b \x00 c", "<|endoftext|> ok", "\n \n x", "▁▁ ▁a"]


def expected_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def test_packed_pieces_make_up_every_document(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(documents(spark, TEXTS), ranks, length=256).collect()
    of, at = defaultdict(list), defaultdict(list)
    for p in pieces:
        of[p["doc_id"]].append(p)
        at[p["sequence_id"]].append(p)
    for doc, ids in enumerate(expected_ids()):
        start = 0
        for p in sorted(of[doc], key=lambda p: p["start"]):
            piece = np.array(ids[start : start + p["length"]], "<u4")
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (start, len(ids), zlib.crc32(piece.tobytes()))
            start += p["length"]
        assert start == len(ids)
    for inside in at.values():
        end = 0
        for p in sorted(inside, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256


def test_patterns_place_every_piece_with_little_waste():
    draw = np.random.default_rng(2)
    sizes, counts = np.unique(np.minimum(128, 1 + draw.exponential(50, 20_000).astype(int)), return_counts=True)
    placed, total = defaultdict(int), 0
    for pattern, times in packing.solve_patterns(dict(zip(sizes.tolist(), counts.tolist(), strict=True)), 128):
        assert sum(size * n for size, n in pattern) <= 128
        total += times
        for size, n in pattern:
            placed[size] += n * times
    assert all(placed[s] >= n for s, n in zip(sizes.tolist(), counts.tolist(), strict=True))
    assert total <= 1.02 * (sizes @ counts) / 128 + 1


def test_no_documents_need_no_sequence(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_chunks_are_forgotten_without_changing_ids(monkeypatch):
    monkeypatch.setattr("garpscan.llm.tokens.REMEMBERED", 5)
    tokenizer = ChunkTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text, ids in zip(TEXTS, expected_ids(), strict=True):
        assert np.frombuffer(tokenizer.encode(text or ""), "<u4").tolist() == ids[:-1]


def test_pieces_ids_spans_and_round_trip_equal_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*TEXTS, " ".join(words(7, 300))]
    got = {r["doc_id"]: r for r in piece_spans.encode_documents(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        pieces = model.encode(text or "", return_type="proto").pieces
        assert got[i]["ids"] == [p.id for p in pieces]
        assert list(zip(got[i]["starts"], got[i]["ends"], strict=True)) == [(p.begin, p.end) for p in pieces]
        assert got[i]["decoded"] == model.decode([p.id for p in pieces])


def test_a_space_at_the_end_is_kept_when_all_words_are_known():
    encoder = piece_spans.PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
    for text in ("two words", "two words "):
        assert encoder.encode(text)[0].tolist() == encoder.model.encode(text)
