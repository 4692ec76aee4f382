"""Measurements against a plain count, policies and ablations."""

from __future__ import annotations

import re
from collections import Counter

from garpscan.llm import quality_rules as rules
from tests.llm.texts import documents, odd_texts, words


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_plain_count(spark):
    passage = " ".join(words(3, 9))
    texts = [*odd_texts(), f"{passage}\n{passage}\nx # * |\n{passage}", "a a a a a a a a", " ".join(words(4, 80))]
    got = {r["doc_id"]: r for r in rules.judge_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert plain(text) == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert got[len(texts) - 1]["kept"]


def test_policies_and_ablations_come_from_the_ledger(spark):
    texts = ["short", " ".join(words(5, 50)), " # ".join(words(6, 50)), "# # #"]
    ledger = rules.rule_ledger(documents(spark, texts))
    policy = rules.Policy("two-rules", ("few_words", "symbols"))
    kept = {r["doc_id"] for r in rules.apply_policy(ledger, policy).where("kept").collect()}
    assert kept == {1}
    found = {r["rule"]: tuple(r)[1:] for r in rules.ablations(ledger, policy).collect()}
    assert found == {"few_words": (2, 1, 1), "symbols": (2, 1, 1)}


def test_passing_documents_keep_their_rows(spark):
    docs = documents(spark, ["short", " ".join(words(5, 50))])
    passed = rules.passing_documents(docs)
    assert passed.columns == docs.columns
    assert [r["doc_id"] for r in passed.collect()] == [1]
    assert rules.passing_documents(docs.limit(0)).count() == 0
