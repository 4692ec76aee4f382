"""Token groups and links against a plain walk over bytes, and fragments under any cuts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from garpscan.llm import token_alignment as ta
from garpscan.llm.queries import tokenizer_file
from tests.llm.texts import documents, odd_texts, words

Side = list[tuple[int, int]]  # ids with their sizes in bytes


def walk(a: Side, b: Side) -> tuple[str, Counter[tuple[int, int]]]:
    """Groups as text, and the links, from the tokens' byte ranges."""

    def spans(side: Side) -> list[tuple[int, int, int]]:
        ends = np.cumsum([size for _, size in side]).tolist()
        return [(i, end - size, end) for (i, size), end in zip(side, ends, strict=True)]

    a_spans, b_spans = spans(a), spans(b)
    common = sorted({e for *_, e in a_spans} & {e for *_, e in b_spans})
    groups, low = [], 0
    for high in common:
        sides = (",".join(str(i) for i, s, e in side if s >= low and e <= high) for side in (a_spans, b_spans))
        groups.append("|".join(sides))
        low = high
    links = Counter((i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e)
    return ";".join(groups), links


def random_sides(draw: random.Random, n: int) -> tuple[Side, Side]:
    """Two ways to cut the same ``n`` bytes into tokens."""
    sides = []
    for _ in range(2):
        ends = sorted({*(draw.randrange(1, n) for _ in range(n // 3)), n})
        sides.append([(draw.randrange(40), b - a) for a, b in zip([0, *ends], ends, strict=False)])
    return sides[0], sides[1]


@pytest.mark.parametrize("seed", range(40))
def test_fragments_of_any_byte_ranges_compose_to_the_whole(seed):
    draw = random.Random(seed)
    sides = random_sides(draw, draw.randrange(2, 60))
    starts = [np.cumsum([0, *(size for _, size in side)]) for side in sides]
    cuts = [0, *sorted(draw.randrange(starts[0][-1]) for _ in range(6)), int(starts[0][-1]) + 1]
    parts = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        # A range has the tokens that start in it; its sides may start and end at different bytes.
        picked = [[k for k in range(len(s)) if low <= at[k] < high] for s, at in zip(sides, starts, strict=True)]
        rows = [(x, *sides[x][k]) for x in (0, 1) for k in picked[x]]
        first = tuple(int(at[p[0]]) if p else 0 for at, p in zip(starts, picked, strict=True))
        parts.append(ta.fragment(np.array(rows, np.int64).reshape(-1, 3), first))
    parts = [ta.EDGE, *parts, ta.EDGE]
    text, links = walk(*sides)
    while len(parts) > 1:
        # Any order of composition gives the same whole.
        i = draw.randrange(len(parts) - 1)
        parts[i : i + 2] = [ta.compose(*parts[i : i + 2])]
    assert parts[0].closed.decode() == text
    assert Counter((int(x) >> 32, int(x) & 0xFFFFFFFF) for x in parts[0].links) == links
    assert parts[0].sizes.tolist() == [len(sides[0]), len(sides[1]), text.count(";") + 1]
    assert not len(parts[0].head) and not len(parts[0].tail)


def test_chunks_make_up_the_text_and_start_with_a_space():
    texts = ["a", " a  b c", "one two  three ▁ four\n five six", " ".join(words(3, 200))]
    for text in texts:
        for size in (1, 7, 1000):
            pieces = ta.chunks(text, size)
            assert "".join(pieces) == f" {text}" and all(p[0] == " " for p in pieces)
    assert len(ta.chunks(texts[-1], 7)) > 50


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")
@pytest.mark.parametrize("chunk", [30, ta.CHUNK])
def test_documents_equal_the_libraries_tokens(spark, chunk):
    texts = [*odd_texts()[:-6], "two  spaces <|endoftext|> <s> naïve x", "mark ▁ inside", "İ ÄÖ ﬁ x 𝔸", *odd_texts()[-6:]]
    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    alphabet = {c: i for i in range(256) if len(c := _shown(i)) == 1}
    expected, counts = {}, Counter()
    for doc, text in enumerate(texts):
        a = [(t, bytes(alphabet[c] for c in a_model.id_to_token(t))) for t in a_model.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [
            (t, bytes([int(p[3:5], 16)]) if b_model.is_byte(t) else p.replace("▁", " ").encode())
            for t in b_model.encode(text or "") for p in [b_model.id_to_piece(t)]
        ]
        spelled = f" {text}".encode()
        if not text or any(b"".join(x for _, x in side) != spelled for side in (a, b)):
            a, b = [], []
        groups, links = walk(*([(t, len(x)) for t, x in side] for side in (a, b)))
        expected[doc] = [len(a), len(b), groups.count(";") + 1 if groups else 0, groups, links]
        counts.update(links)
    highest: dict[int, int] = defaultdict(int)
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    found = ta.align_documents(
        documents(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), chunk=chunk
    ).collect()
    assert len(found) == len(texts)
    for row in found:
        n_a, n_b, n_groups, groups, links = expected[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, n_groups, links.total())
        assert row["n_best"] == sum(n for pair, n in links.items() if counts[pair] == highest[pair[1]])
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in links.items())
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def _shown(byte: int) -> str:
    """The character that stands for a byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in kept else chr(256 + [i for i in range(256) if i not in kept].index(byte))


def test_no_documents_align_to_nothing(spark):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    assert ta.align_documents(documents(spark, ["x"]).limit(0), *files).count() == 0
