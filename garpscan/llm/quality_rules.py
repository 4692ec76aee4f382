"""Quality rules as a ledger: measure once, judge as often as policies change.

:func:`rule_ledger` reads every text once and stores the measurements and one
failure bit per rule.  :func:`apply_policy` turns the bits into a verdict for a
versioned choice of rules, and :func:`ablations` shows what each rule of a
policy costs, both from the ledger alone.  Everything is built-in column
functions.

Defined results: a null or empty text has no words and fails ``few_words``;
repeated rows are judged alike, each on its own; columns beside the id and the
text are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]+"
WORD_CHAR = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
CAPS_PAIR = r"\p{Lu}\p{Lu}"
WINDOW = 5

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_caps_pairs",
)


@dataclass(frozen=True)
class Rule:
    """A rule's failure condition over the measurements, in SQL."""

    name: str
    fails: str


RULES: tuple[Rule, ...] = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "5 * n_caps_pairs > word_chars"),
    Rule("word_length", "word_chars > 20 * n_words OR word_chars < 2 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version that results can cite."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(name) for name in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
DEFAULT_POLICY = Policy("full-1", tuple(r.name for r in RULES))


def rule_ledger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a bit per failed rule."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    ledger = _measure(texts).select(id_col, *MEASURES)
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return ledger.withColumn("failures", bits)


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``kept`` and ``policy``: kept when no rule of the policy failed."""
    return ledger.withColumns({"kept": ~_failed(policy, rules), "policy": F.lit(policy.version)})


def passing_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the policy."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    judged = apply_policy(rule_ledger(whole, "row", "text"), policy)
    # The row number keeps the optimizer from moving the filter below the
    # measurements, where it would work each of them out anew for every use.
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.where("kept AND number >= 0").select("row.*")


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only it rejects.

    The ledger is first counted by its failure bits, so what follows handles
    one row per combination of rules, whatever the corpus size.
    """
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask(rules))).alias("bits")).agg(
        F.count("*").alias("n")
    )
    names = [r.name for r in rules]
    each = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).alias("bit")) for n in policy.rules])
    )
    return (
        combos.select("bits", "n", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
            F.sum(F.when(F.col("bits") == 0, F.col("n")).otherwise(0)).alias("n_kept_by_policy"),
        )
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document with its measurements, whether the base rules fail it, and the default policy's verdict."""
    judged = apply_policy(rule_ledger(docs))
    return judged.withColumn("base_failed", _failed(BASE_POLICY, RULES)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failures", "policy",
    )


def _failed(policy: Policy, rules: Sequence[Rule]) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules))) != 0


def _measure(texts: DataFrame) -> DataFrame:
    """All measurements of ``_text``; arrays used inside lambdas are columns of an earlier step."""
    words = F.array_remove(F.split("_text", WHITE), "")
    lines = F.filter(F.split("_text", "\n"), lambda x: F.rlike(x, F.lit(WORD_CHAR)))
    split = texts.withColumns({"_words": words, "_lines": lines})
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_caps_pairs": F.regexp_count("_text", F.lit(CAPS_PAIR)).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
        )),
    })
    # Most texts repeat no window; only the others sort theirs to find the repeated places.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = counted.withColumn("_ordered", F.when(repeats, F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    )))
    same = lambda s, k: F.coalesce(F.get("_ordered", k)["h"] == s["h"], F.lit(False))
    places = ordered.withColumn("_places", F.array_sort(F.transform(
        F.filter("_ordered", lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s["i"]
    )))
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW))
        )),
        F.lit(0), lambda a, n: a + n,
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
