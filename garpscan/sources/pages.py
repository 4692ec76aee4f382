"""Landed API pages: parse bodies, judge page chains, unpack accepted records.

A *fetch* is the pages of one ``(endpoint, request_date, attempt)``; a null
``request_date`` (the master is fetched without a date) counts as one value.
A fetch is complete when every page has ``status < 400`` and a body that
parses as a JSON object, its ``page_no`` runs 1..n without gaps, and page n
ends the chain: it has no list, or an empty or missing ``pagination_key``.
Per endpoint and day, the complete fetch with the highest attempt is accepted.

Bodies are parsed once into ``map<string, variant>``; the list is the value of
the first key, in document order, that holds a JSON array (a string such as
``"[x]"`` is not one).  Judging a fetch needs only a few flags per page, so
the heavy bodies are never shuffled: the per-fetch verdicts are aggregated
from the flags, and the accepted fetches -- one row per endpoint and request
day, a calendar-bounded table -- are broadcast back to the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FETCH_KEYS = ("endpoint", "request_date", "attempt")
DAY_KEYS = ("endpoint", "request_date")

FINS_ENDPOINT = "/fins/summary"
BARS_ENDPOINT = "/equities/bars/daily"
MASTER_ENDPOINT = "/listed/info"

# A JSON text up to and including its next number outside of strings.
_NEXT_NUMBER = r'\G((?:[^"\-\d]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+\-]*+)'
# How a number is carried through the JSON parser: as a string behind a null character.
_CARRIED_NUMBER = r'"\\u0000([^"]*)"'

# Reasons a fetch is not complete, in the order they are checked.
REASONS = ("http_error", "bad_json", "page_gap", "unfinished")


def _matches(pages: DataFrame, other: DataFrame, prefix: str) -> Column:
    """Null-safe equality of the fetch keys with ``other``'s prefixed copies."""
    cond = pages[FETCH_KEYS[0]].eqNullSafe(other[prefix + FETCH_KEYS[0]])
    for k in FETCH_KEYS[1:]:
        cond = cond & pages[k].eqNullSafe(other[prefix + k])
    return cond


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``json_ok``, ``list_key``, ``items`` (array<variant>) and ``pagination_key``.

    ``json_ok`` is true when the body parses as a JSON object.  ``items`` is
    null when the page has no list.
    """
    parsed = pages.withColumns({
        "_map": F.from_json("body", "map<string,variant>"),
        "_keys": F.json_object_keys("body"),
    })
    def is_list(key: Column) -> Column:
        return F.try_variant_get(F.col("_map")[key], "$", "array<variant>").isNotNull()

    keyed = parsed.withColumns({
        "json_ok": F.col("_map").isNotNull() & F.col("_keys").isNotNull(),
        "list_key": F.get(F.filter("_keys", is_list), 0),
    })
    return keyed.withColumns({
        "items": F.try_variant_get(F.col("_map")[F.col("list_key")], "$", "array<variant>"),
        "pagination_key": F.try_variant_get(F.col("_map")["pagination_key"], "$", "string"),
    }).drop("_map", "_keys")


def page_flags(pages: DataFrame) -> DataFrame:
    """Per page: the few flags a chain verdict needs (no body, no records)."""
    p = parse_pages(pages.select(*FETCH_KEYS, "page_no", "status", "body", "fetched_at"))
    return p.select(
        *FETCH_KEYS, "page_no", "fetched_at",
        (F.col("status") >= 400).alias("http_error"),
        (~F.coalesce(F.col("json_ok"), F.lit(False))).alias("bad_json"),
        F.col("items").isNotNull().alias("has_list"),
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
        (F.coalesce(F.col("pagination_key"), F.lit("")) != "").alias("has_more"),
    )


def judge_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch: ``pages``, ``records``, ``ready_at``, ``complete``, ``reason``, ``accepted``.

    ``ready_at`` is when the fetch's last page landed.

    ``reason`` is null for a complete fetch, else the first failing check of
    'http_error', 'bad_json', 'page_gap', 'unfinished'.  ``accepted`` marks the
    complete fetch with the highest attempt per endpoint and request day.
    """
    return judge_flags(page_flags(pages))


def judge_flags(flags: DataFrame) -> DataFrame:
    """``judge_fetches`` from precomputed ``page_flags`` (a few bytes per page)."""
    per_fetch = flags.groupBy(*FETCH_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_items").cast("bigint").alias("records"),
        F.max("fetched_at").alias("ready_at"),
        F.max("http_error").alias("any_http_error"),
        F.max("bad_json").alias("any_bad_json"),
        F.min("page_no").alias("first_page"),
        F.count_distinct("page_no").alias("distinct_pages"),
        # The last page and whether it points to a next one.  If a page number
        # was landed twice, any copy that continues makes the chain unfinished
        # (the struct maximum orders true after false), so ties never decide
        # arbitrarily.
        F.max(F.struct(
            F.col("page_no"), (F.col("has_list") & F.col("has_more")).alias("continues")
        )).alias("last"),
    )
    last_page, last_continues = F.col("last")["page_no"], F.col("last")["continues"]
    gap = ~((F.col("first_page") == 1) & (last_page == F.col("distinct_pages")))
    reason = (
        F.when(F.col("any_http_error"), F.lit("http_error"))
        .when(F.col("any_bad_json"), F.lit("bad_json"))
        .when(gap, F.lit("page_gap"))
        .when(last_continues, F.lit("unfinished"))
    )
    judged = per_fetch.withColumn("reason", reason).withColumn("complete", F.col("reason").isNull())
    best = F.max(F.when(F.col("complete"), F.col("attempt"))).over(Window.partitionBy(*DAY_KEYS))
    return judged.withColumn(
        "accepted", F.coalesce(F.col("complete") & (F.col("attempt") == best), F.lit(False))
    ).select(*FETCH_KEYS, "pages", "records", "ready_at", "complete", "reason", "accepted")


def accepted_fetches(verdicts: DataFrame) -> DataFrame:
    """The accepted ``(endpoint, request_date, attempt)`` triples, one per endpoint and day."""
    return verdicts.where("accepted").select(*FETCH_KEYS)


def select_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pages belonging to ``fetches``, matched null-safely.

    ``fetches`` holds at most one row per endpoint and request day, so it is
    bounded by the calendar and broadcast; the bodies stay where they are.
    """
    f = F.broadcast(fetches.select(*[F.col(k).alias(f"_f_{k}") for k in FETCH_KEYS]))
    return pages.join(f, _matches(pages, f, "_f_"), "left_semi")


def unpack_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each page's list: ``pos`` (0-based) and ``record`` (JSON text).

    ``record`` keeps the element's keys in delivered order, written compactly:
    the list is taken as raw text and split into its elements' texts.  The
    parser would respell numbers ('1.50' as '1.5'), so they pass it as strings
    and get their own text back.
    """
    p = parse_pages(pages)
    carried = F.regexp_replace("body", _NEXT_NUMBER, r'$1"\\u0000$2"')
    raw_list = F.from_json(carried, "map<string,string>")[F.col("list_key")]
    return p.select(
        "response_id", "endpoint", "request_date", "attempt", "page_no", *keep,
        F.posexplode(F.from_json(raw_list, "array<string>")).alias("pos", "record"),
    ).withColumns({
        "pos": F.col("pos").cast("int"),
        "record": F.regexp_replace("record", _CARRIED_NUMBER, "$1"),
    })


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Every landed page's records, whatever the fetch's outcome."""
    return unpack_records(pages).select(
        "response_id", "endpoint", "request_date", "attempt", "page_no", "pos", "record"
    )


def with_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``record`` into text fields: strings unchanged, numbers as written, null as null.

    An absent field is null.  Fields are read with a declared all-text
    schema, so a close delivered as the JSON number ``1234.5`` gives '1234.5'.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    as_text = F.regexp_replace("record", _NEXT_NUMBER, '$1"$2"')
    return records.withColumn("rec", F.from_json(as_text, f"struct<{schema}>"))


def record_field(name: str) -> Column:
    """A field of the parsed record (see ``with_fields``)."""
    return F.col("rec")[name]


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else is null."""
    return F.try_to_date(text, "yyyy-MM-dd")


def accepted_records(
    pages: DataFrame, endpoint: str, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Records of the accepted fetch of every day of one endpoint, with parsed ``fields``."""
    ep = pages.where(F.col("endpoint") == endpoint)
    verdicts = judge_fetches(ep)
    return with_fields(unpack_records(select_pages(ep, accepted_fetches(verdicts)), keep), fields)


def batch_counts(pages: DataFrame) -> DataFrame:
    """Records per endpoint and request day among accepted fetches (days with records only)."""
    v = judge_fetches(pages)
    return (
        v.where(F.col("accepted") & (F.col("records") > 0))
        .select("endpoint", "request_date", "attempt", "records")
    )


def rejected_pages(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Pages of fetches that were not accepted, with the reason (or 'superseded')."""
    r = verdicts.where(~F.col("accepted")).select(
        *[F.col(k).alias(f"_r_{k}") for k in FETCH_KEYS],
        F.coalesce(F.col("reason"), F.lit("superseded")).alias("reason"),
    )
    # One row per rejected fetch: usually small, but attempts are not bounded,
    # so the join strategy is left to the planner and AQE.
    return pages.join(r, _matches(pages, r, "_r_"), "inner").drop(*[f"_r_{k}" for k in FETCH_KEYS])
