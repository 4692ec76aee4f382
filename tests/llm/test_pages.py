"""Url verdicts and page texts on hand-made pages."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np

from garpscan.llm import page_text, url_filter
from tests.llm.texts import words

SCHEMA = "page_id long, url string, html string, host string, blocks int, id string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, None, 1, "x") for i, (url, html) in enumerate(rows)], SCHEMA)


def test_rules_and_parts_of_urls(spark):
    cases = {
        "http://A.Example.ORG/en/1?x": ("a.example.org", "/en/1", "example.org/en/1", "block"),
        "x://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com/de/#top": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://b.org": ("b.org", "", None, None),
        "http://b.net/q://c/d": ("b.net", "/q://c/d", None, None),
        "no scheme/at all": ("", "", None, None),
        None: ("", "", None, None),
    }
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages(spark, [(u, None) for u in cases])).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")


def test_words_of_blocked_hosts_decide_urls_without_a_rule(spark):
    titles = "<title>cheap pills green garden news</title>"
    rows = [(f"http://cheappills{x}.com/de/{i}", titles) for i, x in enumerate("abcdefghijklmnopqrst")]
    rows += [(f"http://greengarden{x}.com/fr/{i}", titles) for i, x in enumerate("abcdefghijklmnopqrst")]
    rows += [("http://pillscheap.net/", titles), ("http://gardennews.net/", titles)]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages(spark, rows)).collect()}
    assert (got[40]["words"][:2], got[40]["verdict"]) == (["pills", "cheap"], "block")
    assert (got[41]["words"][:2], got[41]["verdict"]) == (["garden", "news"], "allow")


def test_article_text_without_furniture(spark):
    html = (
        "<title>no</title><nav><li>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1>"
        "<p>one<b>two</b> \n three<br>four<p>five<script>var x='</p>'</script><ul><li>six</ul>"
        "<div class='comment-list'>me too</div><form>name</form></article><aside>side</aside><footer>&copy;"
    )
    rows = [("http://a.b/", html), ("http://a.b/", None), (None, ""), ("http://a.b/", "<p>bare <i>text"), ("x", html)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages(spark, rows)).collect()}
    article = "A & B\n\nonetwo three four\n\nfive\n\nsix"
    assert got == {0: article, 1: "", 2: "", 3: "bare text", 4: article}


def test_runs_shared_by_pages_of_a_host_are_cut_from_open_blocks(spark):
    banner = " ".join(words(60, 12))
    own = [" ".join(words(61 + i, 15)) for i in range(4)]
    rows = [("http://host.a/", f"<div>{banner}</div><div>{text} {banner}</div><p>{i} end") for i, text in enumerate(own)]
    rows += [("http://other.a/", f"<div>{banner}</div>"), ("http://host.a/", f"<article>{banner}</article>")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert got == {**{i: f"{text}\n\n{i} end" for i, text in enumerate(own)}, 4: banner, 5: banner}


def test_repeated_text_decides_what_a_named_slot_holds(spark):
    banner = " ".join(words(100, 12))
    own = [" ".join(words(101 + i, 15)) for i in range(4)]
    # Made-up pages: the class of the outer element sounds like a header, but everything is in it.
    page = "<body class='header-fixed'><p>{}</p><p>{}</p><div class='ad'>buy {}</div><div class='comments'>{}</div>"
    said = [" ".join(words(110 + i, 40)) for i in range(4)]
    rows = [("http://host.a/", page.format(banner, own[i], i, said[i])) for i in range(4)]
    rows += [("http://host.a/", f"<div class='header-fixed'>{' '.join(words(120, 20))}</div><article>A</article>")]
    rows += [("http://lone.a/", f"<div class='ad'>{' '.join(words(121, 20))}</div>")]
    rows += [("http://menu.a/", f"<div class='menu'>{banner}</div><p>{i}</p>") for i in range(4)]
    got = {r["page_id"]: (r["text"], r["n_repeated"]) for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert [got[i] for i in range(10)] == [
        *((text, 12) for text in own), ("A", 0), ("", 0), *((str(i), 12) for i in range(4))
    ]


def test_repeated_text_is_found_on_pages_with_an_article(spark):
    banner = " ".join(words(130, 12))
    rows = [("http://host.a/", f"<nav>{banner}</nav><article>{banner} {i}</article>") for i in range(3)]
    got = {r["page_id"]: (r["text"], r["n_repeated"]) for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert got == {i: (f"{banner} {i}", 12) for i in range(3)}


def test_a_page_delivered_twice_does_not_repeat_itself(spark):
    table = pages(spark, [("http://host.a/", f"<p>{' '.join(words(131, 12))}</p>")])
    got = [r["text"] for r in page_text.extract_text(table.union(table)).collect()]
    assert got == [" ".join(words(131, 12))] * 2


def test_runs_are_cut_however_many_groups_a_host_has(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP_PAGES", 2)
    banner = " ".join(words(80, 12))
    own = [" ".join(words(81 + i, 15)) for i in range(12)]
    rows = [("http://host.a/", f"<p>{text} {banner if i in (2, 5, 7) else ''}</p>") for i, text in enumerate(own)]
    rows += [("http://host.a/", f"<nav>{own[0]}</nav>"), ("http://other.a/", f"<div>{banner}</div>")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert got == {**dict(enumerate(own)), 0: "", 12: "", 13: banner}


def test_shared_runs_equal_a_plain_search():
    draw = np.random.default_rng(3)
    tokens, pages_of = draw.integers(1, 4, 400), np.sort(draw.integers(0, 9, 400))
    windows = {}
    starts = [i for i in range(393) if pages_of[i] == pages_of[i + 7]]
    for i in starts:
        windows.setdefault(tuple(tokens[i : i + 8]), set()).add(int(pages_of[i]))
    expected = np.zeros(400, bool)
    for i in starts:
        if len(windows[tuple(tokens[i : i + 8])]) > 1:
            expected[i : i + 8] = True
    assert expected.any() and (page_text.shared_runs(tokens, pages_of) == expected).all()


def test_empty_tables(spark):
    none = pages(spark, [("x", "y")]).limit(0)
    assert url_filter.judge_urls(none).count() == 0
    assert page_text.extract_text(none).count() == 0


def test_article_heads_and_paragraphs_stay_whatever_they_are_about():
    html = (
        "<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header>"
        "<p class='share-price'>Prices rose.</p><h2 id='related-work'>Earlier work</h2><p class='advert'>Buy now</p>"
        "<div class='related-links'><p>More</p></div><footer>Imprint</footer></article></body>"
    )
    kept = [text for kind, text in page_text.page_blocks(html) if kind == page_text.ARTICLE]
    assert kept == ["Title", "Prices rose.", "Earlier work"]


def test_words_split_like_the_best_of_all_splits():
    counts = {"a": 5, "ab": 2, "b": 1, "bc": 4, "abc": 1, "cc": 3}
    total = sum(counts.values()) + 1
    cost = lambda w: math.log(total / counts[w]) if w in counts else (math.log(total) + 1) * len(w)
    for text in map("".join, itertools.product("abcx", repeat=5)):
        splits = [
            [text[i:j] for i, j in itertools.pairwise((0, *cuts, len(text)))]
            for n in range(len(text)) for cuts in itertools.combinations(range(1, len(text)), n)
        ]
        found = url_filter.split_words(text, counts, total)
        assert "".join(found) == text
        assert math.isclose(sum(map(cost, found)), min(sum(map(cost, s)) for s in splits))


def test_rare_words_count_like_common_ones(spark, monkeypatch):
    hosts = ["http://ab{}.com/de/x{}y", "http://cd{}.com/fr/{}z", "http://abcd.net/{}z/{}", "://{}", ""]
    rows = [(h.format(i % 7, i % 5), "<title>ab cd AB x</title>") for i, h in enumerate(hosts * 9)] + [(None, None)]
    table = pages(spark, rows * 2)
    table = table.withColumn("page_id", table.page_id % 50)
    by_page = lambda: sorted((r["page_id"], r["verdict"], round(r["block_chance"], 9)) for r in url_filter.judge_urls(table).collect())
    usual = by_page()
    # Now every word but the most frequent is joined.
    monkeypatch.setattr(url_filter, "COMMON_SHARE", 0.2)
    assert by_page() == usual
    judged = url_filter.judge_urls(table).collect()
    ruled = [(r["verdict"], r["words"]) for r in judged if r["rule"]]
    seen = {v: Counter(w for verdict, found in ruled if verdict == v for w in found) for v in ("allow", "block")}
    size = len(seen["allow"] | seen["block"])
    pages_of = Counter(v for v, _ in ruled)
    for row in judged:
        odds = math.log((pages_of["block"] + 1) / (pages_of["allow"] + 1)) + sum(
            math.log((seen["block"][w] + 1) / (seen["block"].total() + size))
            - math.log((seen["allow"][w] + 1) / (seen["allow"].total() + size))
            for w in row["words"] if seen["block"][w] + seen["allow"][w]
        )
        assert math.isclose(row["block_chance"], 1 / (1 + math.exp(-odds)), rel_tol=1e-9)
