"""Extract the main text of web pages, with repeated boilerplate found by host suffix arrays.

Each page is read into text blocks: those in its article, those in page
furniture (menus, footers, forms and the like), those in slots whose class or
id only sounds like furniture, and those that the markup leaves open.  For every
host, the words outside articles are joined into one stream per group of pages,
whose sorted suffixes show the long runs that different pages share.  Runs that
only pages of different groups share are found by their hashes.  Shared runs are
cut from the open blocks and what is unique stays.  Articles are never cut, as
real texts are quoted and copied.

A class like "header-fixed" may also sit on the element around a whole page.  So
a named slot counts as open text on pages without an article, if on most such
pages of its host it holds what is left when shared runs are gone.

Defined results: a null or empty html has an empty text; repeated rows are pages
of their own only under different ids; columns beside id, url and html are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, map_batches, run_folder
from garpscan.llm.url_filter import with_url_parts
from garpscan.llm.word_hashes import window_hashes, word_hashes

#: Words that two pages must share in a row for the run to count as boilerplate (a power of two).
RUN = 8
#: Pages whose words one suffix array holds at most, about.
GROUP_PAGES = 2000
#: Pages of a host that must have their own text in a slot before it is taken for main text against its name.
SLOT_PAGES = 3

ARTICLE, OPEN, FURNITURE = "article", "open", "furniture"
#: Begins the kind of text in a slot, before the slot's name.
NAMED = "named "
BLOCKS = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))

SKIPPED_TAGS = frozenset("script style noscript template svg head title iframe object canvas".split())
FURNITURE_TAGS = frozenset("nav header footer aside form button select textarea dialog menu".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Readers' comments are new on every page, so only their name tells them from main text.
COMMENT_NAMES = frozenset(("comment", "comments"))
FURNITURE_ROLES = frozenset("banner navigation contentinfo complementary search dialog alert form".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())


class BlockParser(HTMLParser):
    """Collects (kind, text) blocks in page order; end tags close whatever was left open inside them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.open: list[tuple[str, str]] = [("", OPEN)]
        self.words: list[str] = []
        self.has_article = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        elif tag == "br":
            self.words.append(" ")
        if tag not in VOID_TAGS:
            self.open.append((tag, self._kind(tag, dict(attrs))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][1]:
            self.words.append(data)

    def flush(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((self.open[-1][1] or OPEN, text))
        self.words.clear()

    def _kind(self, tag: str, attrs: dict[str, str | None]) -> str:
        """The kind of text inside a tag; empty if it is never shown."""
        above = self.open[-1][1]
        if not above or tag in SKIPPED_TAGS or "hidden" in attrs:
            return ""
        names = re.split(r"\s+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
        if above == ARTICLE and tag == "header":
            return ARTICLE  # An article's own head: its title and what introduces it.
        # What an article's paragraph is about ("share-price") does not make it furniture; being an "advert" does.
        named = FURNITURE_NAMES.__contains__ if above == ARTICLE and tag in TEXT_TAGS else _names_furniture
        if above == FURNITURE or tag in FURNITURE_TAGS or (attrs.get("role") or "").lower() in FURNITURE_ROLES:
            return FURNITURE
        if name := next(filter(named, names), None):
            return FURNITURE if above == ARTICLE or COMMENT_NAMES & set(re.split(r"[-_]+", name)) else NAMED + name
        if tag in ("article", "main") and not above.startswith(NAMED):
            self.has_article = True
            return ARTICLE
        return above


def _names_furniture(name: str) -> bool:
    parts = re.split(r"[-_]+", name)
    return parts[0] in FURNITURE_NAMES or parts[-1] in FURNITURE_NAMES and parts[0] not in ("no", "has", "with")


def read_page(html: str) -> BlockParser:
    """The parser after it has read a whole page."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The (kind, text) blocks of a page."""
    return read_page(html).blocks


def shared_runs(tokens: np.ndarray, pages: np.ndarray, run: int = RUN) -> np.ndarray:
    """Which tokens lie in a run of at least ``run`` tokens that another page holds too.

    ``tokens`` are word numbers from 1 and ``pages`` the number of each one's
    page.  Suffixes are ordered by their first ``run`` tokens, by doubling the
    compared length; neighbours that tie share at least that much.
    """
    n = len(tokens)
    rank, length = tokens.astype(np.int64), 1
    last = np.searchsorted(pages, pages, "right")
    while length < run:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - length)] = rank[length:]
        pairs = rank * (int(rank.max(initial=0)) + 1) + ahead
        rank = np.unique(pairs, return_inverse=True)[1] + 1
        length *= 2
    starts = np.flatnonzero(np.arange(n) + length <= last)
    order = starts[np.lexsort((pages[starts], rank[starts]))]
    new = np.append(True, rank[order][1:] != rank[order][:-1])[: len(order)]
    group = np.cumsum(new) - 1
    first_page = pages[order][new]
    last_page = pages[order][np.append(np.flatnonzero(new)[1:], len(order)) - 1] if len(order) else first_page
    shared = order[(first_page != last_page)[group]]
    change = np.zeros(n + 1, int)
    np.add.at(change, shared, 1)
    np.add.at(change, shared + length, -1)
    return np.cumsum(change[:n]) > 0


def run_hashes(blocks: list[dict[str, str]]) -> np.ndarray:
    """A hash for every run of ``RUN`` words in a page's blocks, in order of their starts."""
    return window_hashes(word_hashes(" ".join(b["text"] for b in blocks).encode()), RUN)


def _group_runs(table: pa.Table) -> pa.Table:
    """Every run of a group once, with the page's key if a single page has it.

    What more pages of the group have is found there anyway.
    """
    runs = [np.unique(run_hashes(page)) for page in table.column("blocks").to_pylist()]
    found, first, counts = np.unique(np.concatenate(runs), return_index=True, return_counts=True)
    page = pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs])[first])
    column = lambda name: table.column(name).combine_chunks().take(page)
    alone = pc.if_else(pa.array(counts == 1), column("key"), pa.scalar(None, pa.int64()))
    return pa.table({"host": column("host"), "part": column("part"), "run": found.view(np.int64), "key": alone})


def _clean_group(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """Cut the runs that pages of a group share, or that other groups have too, from all blocks but furniture.

    Pages without an article also tell their ``slots`` and in which one, if any, their ``own`` text is.
    """
    keys, blocks = table.column("key").to_pylist(), table.column("blocks").to_pylist()
    words = [[b["text"].split() for b in page] for page in blocks]
    sizes = [sum(map(len, page)) for page in words]
    numbers: dict[str, int] = {}
    tokens = np.array([numbers.setdefault(w, len(numbers) + 1) for page in words for b in page for w in b], int)
    covered = shared_runs(tokens, np.repeat(np.arange(len(keys)), sizes))
    known: dict[int, list[int]] = {}
    for key, run in zip(elsewhere.column("key").to_pylist(), elsewhere.column("run").to_pylist(), strict=True):
        known.setdefault(key, []).append(run)
    rows, at = [], 0
    for key, page, texts, size, has_article in zip(
        keys, blocks, words, sizes, table.column("has_article").to_pylist(), strict=True
    ):
        gone = covered[at : at + size]
        at += size
        if key in known:
            hits = np.flatnonzero(np.isin(run_hashes(page).view(np.int64), known[key]))
            gone[(hits[:, None] + np.arange(RUN)).ravel()] = True
        cleaned, left, begin = [], Counter(), 0
        for block, text in zip(page, texts, strict=True):
            own = [w for w, g in zip(text, gone[begin : begin + len(text)], strict=True) if not g]
            begin += len(text)
            cleaned.append({"kind": block["kind"], "text": "" if block["kind"] == FURNITURE else " ".join(own)})
            left[block["kind"]] += len(own)
        slots = [] if has_article else [kind for kind in left if kind.startswith(NAMED)]
        most = max(slots, key=lambda kind: (left[kind], kind), default=None)
        rows.append({
            "host": table.column("host")[0].as_py(), "key": key, "cleaned": cleaned, "n_repeated": int(gone.sum()),
            "slots": slots, "own": most if most and left[OPEN] < RUN <= left[most] else None,
        })
    return pa.Table.from_pylist(rows, pa.schema([
        ("host", pa.string()), ("key", pa.int64()), ("cleaned", BLOCKS), ("n_repeated", pa.int64()),
        ("slots", pa.list_(pa.string())), ("own", pa.string()),
    ]))


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: its id, url and main text, blocks parted by an empty line.

    ``n_repeated`` counts its words outside articles that lie in runs which other pages of the host have too.
    """

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = [read_page(html or "") for html in batch.column("html").to_pylist()]
        blocks = [[{"kind": k, "text": t} for k, t in page.blocks] for page in read]
        return pa.record_batch(
            [*batch.columns[:3], pa.array([page.has_article for page in read], pa.bool_()), pa.array(blocks, BLOCKS)],
            ["id", "url", "host", "has_article", "blocks"],
        )

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    source = with_url_parts(source).select("id", "url", "host", "html")
    schema = "id long, url string, host string, has_article boolean, blocks array<struct<kind:string,text:string>>"
    # Pages are parsed again at the end: that takes less room than to keep all their text meanwhile.
    parsed = map_batches(source, parse, schema).withColumn("key", F.xxhash64("id", "blocks"))
    folder = run_folder(pages.sparkSession, "page-text")

    is_article = lambda b: b["kind"] == ARTICLE
    emptied = F.transform("blocks", lambda b: F.when(is_article(b), b.withField("text", F.lit(""))).otherwise(b))
    outside = parsed.select("host", "key", "has_article", emptied.alias("blocks")).dropDuplicates(["host", "key"])
    outside = keep(outside, folder + "/outside")
    sizes = outside.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
    part = F.pmod("key", F.col("groups"))
    grouped = outside.join(sizes, "host").withColumn("part", part)

    # A run has one row per group here, however many pages share it.  Hosts of several groups are few.
    several = F.broadcast(sizes.where("groups > 1"))
    runs = outside.join(several, "host").withColumn("part", part).groupBy("host", "part").applyInArrow(
        _group_runs, "host string, part long, run long, key long"
    )
    alone = F.when(F.col("key").isNotNull(), F.struct("part", "key"))
    shared = runs.groupBy("host", "run").agg(F.count("*").alias("n"), F.collect_list(alone).alias("alone"))
    elsewhere = shared.where("n > 1").select("host", "run", F.inline("alone"))
    cleaned = keep(grouped.groupBy("host", "part").cogroup(elsewhere.groupBy("host", "part")).applyInArrow(
        _clean_group,
        "host string, key long, cleaned array<struct<kind:string,text:string>>, n_repeated long, slots array<string>, "
        "own string",
    ), folder + "/cleaned")

    slots = cleaned.select("host", "own", F.explode("slots").alias("slot")).groupBy("host", "slot").agg(
        F.count("*").alias("n"), F.count_if(F.col("own") == F.col("slot")).alias("n_own")
    )
    slots = slots.where((F.col("n_own") >= SLOT_PAGES) & (2 * F.col("n_own") > F.col("n")))
    open_slots = slots.groupBy("host").agg(F.collect_list("slot").alias("open_slots"))
    is_shown = lambda b: (b["kind"] == OPEN) | F.array_contains(F.array_intersect("slots", "open_slots"), b["kind"])
    shown = F.transform("cleaned", lambda b: F.when(is_shown(b), b["text"]).otherwise(""))
    found = cleaned.join(open_slots, "host", "left").select("host", "key", shown.alias("shown"), "n_repeated")

    # Only article texts move with the pages: the rest comes cleaned, block by block.
    articles = F.transform("blocks", lambda b: F.when(is_article(b), b["text"]))
    moved = parsed.select("id", "url", "host", "key", articles.alias("articles"))
    texts = F.filter(F.zip_with("articles", "shown", lambda a, b: F.coalesce(a, b)), lambda t: t != "")
    return moved.join(found.hint("merge"), ["host", "key"]).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(texts, "\n\n").alias("text"), "n_repeated"
    )
