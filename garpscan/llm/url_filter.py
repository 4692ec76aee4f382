"""Allow or block pages by their url: listed rules first, learned words for the rest.

Rules name a host (with its subdomains) and a path prefix; the longest that
fits decides.  Urls without a rule are judged by their words: the host's
labels, often several words run together, are split by unigram Viterbi over
word counts from the pages' titles, and multinomial naive Bayes, trained on
the urls that rules decide, scores the words of host and path.

Every word counts, however rare.  Neither vocabulary has to fit one task: a
label is joined with the known words inside it, and a url with the odds of its
rare words, while the few common ones go along with the tasks.

Defined results: a null url, or one without ``://``, has an empty host and path
and gets the verdict of the class frequencies; repeated rows are judged alike;
columns beside id, url and html are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, map_batches, run_folder

#: Words with this share of all occurrences go along with the tasks, at most 1 / share of them; others are joined.
COMMON_SHARE = 1e-5
#: Hosts that share a label before it counts as a word of its own.
SHARED_LABEL = 5
#: Letters of the longest host label that the domain name system allows, and so of the longest word in one.
LONGEST_WORD = 63
#: A run of letters or of digits.
PART = r"(\p{L}+|\p{Nd}+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``where`` is a host and a path prefix, like ``example.org/en/``."""

    where: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.where.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)


RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def split_words(text: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split run-together words into the likeliest sequence of known words.

    ``counts`` holds the known words that occur in ``text``, ``total`` the count of all words.
    """
    # An unknown stretch costs more than any word, and more with every letter.
    unknown = math.log(total) + 1
    cost = {word: math.log(total / n) for word, n in counts.items()}
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(min(
            (best[start][0] + cost.get(text[start:end], unknown * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ))
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def with_url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` in lower case and ``path``; empty where there is none."""
    part = lambda i: F.coalesce(F.regexp_extract(url_col, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def known_words(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Counts ``n`` of each ``word`` in all titles, and of the labels that several hosts share."""
    title = F.lower(F.regexp_extract(html_col, r"(?is)<title[^>]*>(.*?)</title", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"(?<![&\p{L}])(\p{L}+)"))).alias("word"))
    hosts = with_url_parts(pages.select(F.col(url_col).alias("url"))).select("host").distinct()
    labels = hosts.select(F.explode(F.regexp_extract_all("host", F.lit(r"(\p{L}+)"))).alias("word"))
    shared = labels.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED_LABEL)
    counts = words.groupBy("word").agg(F.count("*").alias("n")).unionByName(shared)
    return counts.where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n"))


def host_words(hosts: DataFrame, known: DataFrame) -> DataFrame:
    """The words of every distinct ``host`` in order; hosts without a letter or digit are left out."""
    total = (known.agg(F.sum("n")).first()[0] or 0) + 1
    parts = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(PART))).alias("place", "label"))
    labels = parts.select("label").distinct()
    starts = labels.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("start") + 1))
    pieces = starts.select("label", F.explode(F.transform(sizes, lambda n: F.substr("label", F.col("start"), n))).alias("word"))
    inside = pieces.join(known, "word").groupBy("label").agg(F.collect_set(F.struct("word", "n")).alias("known"))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            split_words(label, {x["word"]: x["n"] for x in words or ()}, total)
            for label, words in zip(batch.column("label").to_pylist(), batch.column("known").to_pylist(), strict=True)
        ]
        return pa.record_batch([batch.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "words"])

    segmented = map_batches(labels.join(inside, "label", "left"), split, "label string, words array<string>")
    in_order = F.array_sort(F.collect_list(F.struct("place", "words")))
    return parts.join(segmented, "label").groupBy("host").agg(
        F.flatten(F.transform(in_order, lambda x: x["words"])).alias("words")
    )


def path_words() -> Column:
    """The path's words, told from the host's by a slash; a number counts by its length."""
    return F.transform(F.regexp_extract_all("path", F.lit(PART)), lambda w: F.concat(
        F.lit("/"), F.when(w.rlike(r"^\p{Nd}"), F.repeat(F.lit("0"), F.length(w))).otherwise(F.lower(w))
    ))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Per page: host, path, the deciding rule or null, the verdict, the url's words and its chance to be blocked."""
    folder = run_folder(pages.sparkSession, "url-filter")
    first = F.coalesce(*[
        F.when(r.fits(), F.struct(F.lit(r.where).alias("rule"), F.lit(r.verdict).alias("ruled")))
        for r in sorted(rules, key=lambda r: -len(r.where))
    ])
    urls = with_url_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    urls = urls.withColumn("first", first).select("id", "host", "path", "first.rule", "first.ruled")
    known = keep(known_words(pages, url_col, html_col), f"{folder}/known")
    of_hosts = host_words(urls.select("host").distinct(), known)
    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), path_words())
    # Repeated ids are told apart by their place in the stored table.
    worded = keep(urls.join(of_hosts, "host", "left").select(
        F.monotonically_increasing_id().alias("row"), "id", "host", "path", "rule", "ruled", words.alias("words")
    ), f"{folder}/words")
    log_odds = block_log_odds(worded, folder)
    learned = F.when(log_odds["log_odds"] > 0, "block").otherwise("allow")
    return worded.join(log_odds, "row").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"),
        "words", (1 / (1 + F.exp(-F.col("log_odds")))).alias("block_chance"),
    )


def block_log_odds(worded: DataFrame, folder: str) -> DataFrame:
    """Per ``row``: the log odds of ``block`` by naive Bayes over the words of the urls that rules decide."""
    blocked = F.col("ruled") == "block"
    ruled = worded.agg(F.count("ruled").alias("pages"), F.count_if(blocked).alias("blocked")).first()
    prior = math.log((ruled["blocked"] + 1) / (ruled["pages"] - ruled["blocked"] + 1))
    counts = keep(worded.select("ruled", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("seen"), F.count("ruled").alias("n"), F.count_if(blocked).alias("blocked")
    ), f"{folder}/counts")
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("seen", "n", "blocked")],
                       F.count_if(F.col("n") > 0).alias("words")).first()
    # A word that no rule has decided says nothing.
    odds = counts.where(F.col("n") > 0).select(
        "word", "seen",
        (F.log((F.col("blocked") + 1) / (total["blocked"] + total["words"]))
         - F.log((F.col("n") - F.col("blocked") + 1) / (total["n"] - total["blocked"] + total["words"]))).alias("odds"),
    )
    is_common = F.col("seen") >= COMMON_SHARE * total["seen"]
    common = dict.fromkeys((r["word"] for r in counts.where(is_common).select("word").collect()), 0.0)
    common.update((r["word"], r["odds"]) for r in odds.where(is_common).collect())

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = batch.column("words").to_pylist()
        sums = [prior + sum(common.get(w, 0.0) for w in words) for words in found]
        rare = [[w for w in words if w not in common] for words in found]
        return pa.record_batch(
            [batch.column("row"), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.string()))], ["row", "log_odds", "rare"]
        )

    scored = map_batches(worded.select("row", "words"), score, "row long, log_odds double, rare array<string>")
    rare = scored.select("row", F.explode("rare").alias("word")).join(odds.where(~is_common), "word")
    both = scored.select("row", "log_odds").unionByName(rare.select("row", F.col("odds").alias("log_odds")))
    return both.groupBy("row").agg(F.sum("log_odds").alias("log_odds"))
