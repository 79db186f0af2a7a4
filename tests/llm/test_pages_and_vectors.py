"""Page, url and vector operators: held-out pages and urls, and exact cosines."""

from __future__ import annotations

import time

import numpy as np

from ledgerloom.llm import main_text, url_filter, vector_neighbours
from ledgerloom.llm.labelled_pages import PAGES


def test_held_out_pages():
    right = 0
    for i, page in enumerate(PAGES):
        model = main_text.Model(PAGES[:i] + PAGES[i + 1 :])
        nodes, _ = main_text.parse(page)
        model.marginals(nodes)
        right += np.mean([(n.belief[1] > 0.5) == n.main for n in nodes if n.chars and not n.silent])
    assert right / len(PAGES) > 0.9


def test_page_text(spark):
    # Made-up page: unclosed elements, character references, a comment form and a menu.
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First  line<br>goes on<p>Second</article><footer>&copy; me</footer>"
    got = main_text.extract_main_text(spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", "z")], "page_id long, html string, TEXT string"))
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in got.collect()} == {1: ("A & B\nFirst line goes on\nSecond", 31), 2: ("", 0), 3: ("", 0)}


STORY = "".join(f"<p>The river rose by {i} metres overnight, and the mayor asked everyone in the lower town to move uphill.</p>" for i in range(5))
STORY_TEXT = "\n".join(f"The river rose by {i} metres overnight, and the mayor asked everyone in the lower town to move uphill." for i in range(5))


def test_page_in_a_form():
    # Made-up page: the whole body in one form, and an icon without closing tag.
    page = f'<body><form id="aspnetForm" method="post"><nav>Home</nav><svg width="9"/><div class="content"><select><option>One</select>{STORY}</div></form></body>'
    assert main_text.trained().text(page) == STORY_TEXT


def test_reader_comments():
    # Made-up pages: comments after and inside the article.
    said = "".join(f"<div class='comment'><p>I live there, and it was {x} worse than they say it was.</p></div>" for x in ("much", "far", "even"))
    for tag in ("section", "div"):
        comments = f'<{tag} class="comments"><h3>What readers say</h3>{said}</{tag}>'
        for page in (f"<article>{STORY}</article>{comments}", f"<article>{STORY}{comments}</article>"):
            assert main_text.trained().text(f"<body>{page}<footer>Imprint</footer></body>") == STORY_TEXT


def test_pages_with_careless_markup():
    # Made-up pages: a head that is never closed, an apostrophe in a value, a quote left open.
    text = main_text.trained().text
    assert text(f"<html><head><title>Flood</title><meta name=x><body><article>{STORY}</article>") == STORY_TEXT
    assert text(f"<head><title>Flood</title><article>{STORY}</article>") == STORY_TEXT
    for mark in ("data-x=it's", "title='open"):
        assert text(f"<article><p {mark}>Water is still rising.</p>{STORY}</article>") == f"Water is still rising.\n{STORY_TEXT}"


def test_sources_of_an_article():
    # Made-up pages: a list of links belongs to the text in an article, not in a menu.
    names = [f"Report number {i} of the river office" for i in range(4)]
    links = "<ul>" + "".join(f'<li><a href="/r">{n}</a></li>' for n in names) + "</ul>"
    for before, after in (("", ""), ('<section class="sources">', "</section>"), ('<div class="references">', "</div>")):
        page = f"<body><nav class='menu'>{links}</nav><div class='menu'>{links}</div><article>{STORY}{before}<h2>Sources</h2>{links}{after}</article><footer>Imprint</footer></body>"
        assert main_text.trained().text(page) == "\n".join([STORY_TEXT, "Sources", *names])


def test_deeply_nested_page():
    # Made-up page of 50,000 unclosed elements; a walk up from each would take minutes.
    started = time.process_time()
    assert main_text.trained().text("<article>" + "<font>word " * 50_000).split() == ["word"] * 50_000
    assert time.process_time() - started < 30


def test_urls(spark):
    urls = ["http://a.Example.com/en/1", "https://www.example.com/en/", "http://x.net/es/?q", "http://x.com", None, "no url",
            "https://best-casino-slots.example.org/en/1", "https://city-museum.example.org/en/1"]
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r["url"]: r for r in url_filter.judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, rule int"), model).collect()}
    assert [got[u]["rule"] for u in urls] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None]
    assert [got[u]["verdict"] for u in urls] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert got[urls[0]]["host"] == "a.example.com" and got[urls[3]]["path"] == ""


def test_telling_paths(spark):
    # Invented urls: hosts that are not in the labelled table and say nothing, so only the path tells.
    bad = ["https://media.plain.org/casino/free-slots.html", "https://a.b-host.net/en/cheap-viagra-pills/5", "https://x.plain.com/porn/videos/7"]
    good = ["https://media.plain.org/museum/history.html", "https://a.b-host.net/en/city-weather-news/5", "https://x.plain.com/gardening/books/7"]
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in bad + good], "url string"), model, rules=()).collect()
    assert {r["url"] for r in got if r["verdict"] == "block"} == set(bad)


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    x = np.concatenate([base, base[:30] + rng.normal(size=(30, 32)) * 0.1, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None, 1.0])]
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903))
    assert got[90]["component_id"] == 0 and not got[90]["kept"]
