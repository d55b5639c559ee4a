"""Main text of web pages.

A page is flattened into text blocks. Each block has its word count and link density, those
of the blocks before and after it, and where it stands (heading, article, page furniture).
A decision tree trained on the labelled blocks below tells article text from the rest.

Defined cases: NULL or empty html gives an empty text; pages cut off in the middle and
unclosed tags are read as far as they go; repeated rows are treated alike; extra columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlane.llm.batches import map_batches

# Comments, declarations and elements whose content is never text. A head needs no rule of its
# own: it may end without a tag, and all that it can hold is dropped or empty.
_DROPPED = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>"
    r"|<(script|style|title|noscript|template|svg|math|iframe|object|canvas|audio|video|select|textarea|button)"
    r"(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>",
    re.S | re.I)
# Those that hold plain characters up to their closing tag, or to the end of the page.
_RAW = frozenset("script style title noscript iframe textarea".split())
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that group blocks, and those of them that hold page furniture.
GROUPS = frozenset("div section article main aside nav header footer form ul ol dl table figure "
                   "details dialog menu body".split())
FURNITURE = frozenset("aside nav header footer form menu dialog".split())
# Words in class, id or role names that tell of page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup promo promotion promoted recommended related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split())


@dataclass
class Block:
    text: str
    words: int
    linked: int      # words inside links
    heading: bool
    article: bool    # inside article or main
    furniture: bool  # inside page furniture


def without_dropped(html: str) -> str:
    """The page without elements that hold no text; where one is never closed, only its tag goes."""
    kept, at, unclosed = [], 0, set()
    while found := _DROPPED.search(html, at):
        kept.append(html[at:found.start()])
        at = found.end()
        name = (found[1] or "").lower()
        if not name or name in unclosed or name in ("svg", "math") and found[0].endswith("/>"):
            continue
        if closing := re.compile(rf"</{name}\s*>", re.I).search(html, at):
            at = closing.end()
        elif name in _RAW:
            at = len(html)
        else:
            unclosed.add(name)
    return " ".join([*kept, html[at:]])


def text_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, white space collapsed."""
    html = without_dropped(html)
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    in_link = heading = False
    open_groups: list[tuple[str, bool, bool]] = []  # name, in article, in furniture

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            article, furniture = open_groups[-1][1:] if open_groups else (False, False)
            blocks.append(Block(text, len(text.split()), linked, heading, article, furniture))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            pieces.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    for tag in _TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        closing, name = bool(tag[1]), tag[2].lower()
        if name == "a":
            in_link = not closing
        elif name in ("br", "img", "wbr"):
            pieces.append(" " if name == "br" else "")
        elif name not in INLINE:
            close_block()
            in_link = False
            heading = not closing and re.fullmatch("h[1-6]", name) is not None
            if name in GROUPS and not closing:
                article, furniture = open_groups[-1][1:] if open_groups else (False, False)
                if name in ("article", "main"):
                    article = True
                elif name != "body":
                    named = {word.lower() for found in _NAMED.findall(tag[3])
                             for word in _WORD_IN_NAME.findall("".join(found))}
                    # The header of an article holds its title.
                    furniture |= (name in FURNITURE and not (name == "header" and article)
                                  or bool(named & FURNITURE_NAMES) and not (
                                      article and named & FURNITURE_NAMES == {"header"}))
                open_groups.append((name, article, furniture))
            elif name in GROUPS:
                names = [group[0] for group in open_groups]
                if name in names:
                    del open_groups[len(names) - 1 - names[::-1].index(name):]
    add(html[at:].split("<", 1)[0] if re.match(r"[^<]*<[/a-zA-Z]", html[at:]) else html[at:])
    close_block()
    return blocks


FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after",
            "heading", "article", "furniture")

# Hand-labelled blocks: the features in order, then 1 for article text and 0 for the rest.
LABELLED_BLOCKS = """
9 0.0 0 0.0 45 0.0 1 1 0 1
45 0.0 9 0.0 60 0.0 0 1 0 1
60 0.05 45 0.0 3 0.0 0 1 0 1
3 0.0 60 0.05 38 0.0 0 1 0 1
1 0.0 38 0.0 52 0.0 0 1 0 1
52 0.3 1 0.0 27 0.0 0 1 0 1
2 0.0 27 0.0 4 0.0 0 1 0 1
6 0.0 12 0.0 80 0.0 1 1 0 1
80 0.1 6 0.0 5 1.0 0 1 0 1
30 0.0 80 0.1 0 0.0 0 1 0 1
12 0.5 30 0.0 44 0.0 0 1 0 1
4 1.0 70 0.0 60 0.0 0 1 0 1
5 1.0 6 0.0 20 0.0 0 1 0 1
7 0.9 9 1.0 8 0.8 0 1 0 1
6 0.0 30 0.0 5 1.0 0 1 0 1
3 0.0 20 0.0 4 0.9 1 1 0 1
2 0.0 4 1.0 6 0.8 0 1 0 1
1 1.0 0 0.0 1 1.0 0 0 1 0
1 1.0 1 1.0 1 1.0 0 0 1 0
2 1.0 1 1.0 9 0.0 0 0 1 0
14 0.0 1 1.0 9 0.0 0 0 1 0
60 0.0 30 0.0 12 0.0 0 1 1 0
25 0.0 60 0.0 8 0.0 0 0 1 0
8 0.0 40 0.0 0 0.0 0 0 1 0
5 0.2 35 0.0 0 0.0 0 0 1 0
3 0.0 20 0.0 2 1.0 1 0 1 0
40 0.1 3 0.0 22 0.0 0 1 1 0
7 0.0 4 0.0 60 0.0 1 1 1 0
50 0.0 0 0.0 55 0.0 0 0 0 1
55 0.1 50 0.0 70 0.0 0 0 0 1
70 0.0 55 0.1 33 0.0 0 0 0 1
33 0.0 70 0.0 2 1.0 0 0 0 1
8 0.0 2 1.0 50 0.0 1 0 0 1
15 0.0 8 0.0 40 0.0 0 0 0 1
5 0.0 60 0.0 48 0.0 0 0 0 1
12 0.0 0 0.0 0 0.0 0 0 0 1
6 0.0 0 0.0 14 0.0 1 0 0 1
2 1.0 0 0.0 2 1.0 0 0 0 0
3 1.0 2 1.0 3 1.0 0 0 0 0
4 0.9 3 1.0 40 0.0 0 0 0 0
6 0.8 33 0.0 5 1.0 0 0 0 0
10 0.9 5 1.0 6 0.7 0 0 0 0
3 0.0 2 1.0 4 1.0 1 0 0 0
4 0.0 3 1.0 2 1.0 0 0 0 0
"""


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a label, or (feature, cut, tree below, tree above)."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(part.size * part.mean() * (1 - part.mean())
                           for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, cut, low)
    if best is None:
        return int(share >= 0.5)
    _, feature, cut, low = best
    return (feature, float(cut), grow_tree(rows[low], labels[low], depth - 1),
            grow_tree(rows[~low], labels[~low], depth - 1))


def trained_tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(tree, features: tuple) -> int:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if features[feature] <= cut else high
    return tree


def main_text(html: str, tree) -> str:
    """The article blocks of a page, joined by an empty line."""
    blocks = text_blocks(html)
    sizes = [(0, 0.0), *((b.words, b.linked / b.words if b.words else 0.0) for b in blocks), (0, 0.0)]
    return "\n\n".join(
        b.text for i, b in enumerate(blocks)
        if classify(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], b.heading, b.article, b.furniture)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    tree = trained_tree()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(html.as_py() or "", tree) for html in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
             pa.array([len(text) for text in found], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])
    return map_batches(pages.select("page_id", "url", "html"), run,
                       "page_id long, url string, text string, n_chars long")
