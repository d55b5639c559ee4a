"""Page text, vector search and chat formatting on small invented tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlane.llm.chat_format import ChatWindows, chat_digests, format_chats
from cartlane.llm.html_text import extract_pages, main_text, trained_tree
from cartlane.llm.nearest import SearchSettings, nearest_by_product

# A made-up page with the usual furniture around an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies on this site for many good reasons.</div>
<article><h1>A &amp; B</h1><p>First   paragraph with <b>bold</b>ness,<br>and a <a href="x">link</a> in it.
<p>Short.</p><script>var t = "</p>";</script><div class="ad">Buy this splendid thing now, it is cheap.</div>
<p>Last words &#8364;5.</p></article>
<section id="comments"><p>A reader wrote this long comment about the article.</p></section>
<form><p>Sign up here for more news.</p></form><footer>&copy; someone</footer></body></html>"""


def test_article_text_without_furniture(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", PAGE[:PAGE.index("<script>")])]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    blocks = ["A & B", "First paragraph with boldness, and a link in it.", "Short."]
    assert got[1].text == "\n\n".join([*blocks, "Last words €5."])
    assert got[1].n_chars == len(got[1].text)
    assert got[4].text == "\n\n".join(blocks)
    assert got[2].text == got[3].text == ""


@pytest.mark.parametrize("old, new", [
    ("</head><body>", "<body>"), ("</head><body>", ""), ("</style></head>", "</style><meta charset=utf-8>"),
    ("<article>", '<article><svg class="icon" viewBox="0 0 1 1"/>'), ("<article>", "<article><math/>"),
    ("<article>", "<article><video src=v>"), ("<p>Short.", "<svg/><p>Short.<svg><text>No</text></svg>")])
def test_unclosed_elements_leave_the_article(old, new):
    assert old in PAGE
    tree = trained_tree()
    assert main_text(PAGE.replace(old, new), tree) == main_text(PAGE, tree) != ""


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(pivots=5, block_rows=40, query_rows=4)])
def test_search_matches_brute_force(spark, settings):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(400, 8)).round(1)]
    vectors[7], vectors[8], vectors[9], vectors[20] = None, [float("nan")] * 8, [None] * 8, vectors[40]
    rows = [(i, v) for i, v in enumerate(vectors)]
    got = nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                             F.col("vec_id") % 20 == 0, 5, settings).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows if i not in (7, 8, 9)}
    want = []
    for q in range(0, 400, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(pivots=4, block_rows=5, query_rows=2)])
def test_repeated_queries_ask_once(spark, settings):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-9, 9, (40, 4)).astype(float))]
    rows += [rows[0]] * 4 + [rows[3]] * 2 + [(20, [1.0, 2.0, 3.0, 4.0])]
    got = nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                             F.col("vec_id") % 20 == 0, 5, settings).collect()
    want = []
    for q, vector in {(i, tuple(v)) for i, v in rows if i % 20 == 0}:
        best = sorted((-int(256 * 256 * np.dot(v, vector)), i) for i, v in rows if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_by_product(empty, F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("rule", [ChatWindows(), ChatWindows(span_tokens=40, history_tokens=20)])
def test_windows_give_every_turn_back(spark, rule):
    rng = random.Random(6)
    # Made-up turns, some with text that looks like the template's markers.
    pieces = ["hello", "</turn>", "<turn assistant>", r"</\turn>", "\\", "\n", "é漢", "<turn", ">", " "]
    rows = [(c, t if c else None, "system" if t == 0 and c % 2 else ["user", "assistant", None, "a>b"][rng.randrange(4)],
             "".join(rng.choices(pieces, k=rng.randrange(60))) or None) for c in range(12) for t in range(c + 1)]
    windows = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), rule)
    got = {r.conv_id: r for r in chat_digests(windows).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn or 0, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, own in turns.items():
        loss = "".join(text for _, role, text in sorted(own) if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
