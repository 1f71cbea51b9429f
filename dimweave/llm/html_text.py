"""The main text of web pages: a page is cut into flat text blocks, and a decision tree picks those to keep.

The tree looks at a block's words and link density, at those of its neighbours, and at whether
it stands in an article, in a heading, or in a part named as a menu, advert, comment and so on. Of
parts with vague names, long texts are kept; of comments, notices, adverts and footers nothing is.
It is trained on the small table ``labelled_blocks.csv`` beside this module.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.text import extended

#: A comment, a declaration, or a tag with its attributes; each alternative is read once, without retries.
_MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
                         |<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?""", re.S | re.X)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page.
SILENT = frozenset("script style template noscript svg math iframe object select textarea button title head".split())
#: Of these, the ones in which markup is not read.
RAW = frozenset("script style textarea title iframe".split())
#: Elements that do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose names say nothing about the part they are in: those of headings are targets of links.
UNMARKED = HEADINGS | {"html", "body"}
#: Elements, and last words of names, of parts that are never the article, however long their texts are.
OUTSIDE_ELEMENTS = frozenset("nav footer aside menu dialog".split())
OUTSIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising comment commentlist comments consent cookie cookies disqus
    footer gdpr notice notices replies reply sponsored""".split())
#: Words at the end of a name that say nothing about the part, and those at the start that make it a setting.
GENERIC_WORDS = frozenset("""area banner bar block body box container content form inner item list section slot text thread unit
    wrap wrapper""".split())
SETTINGS = frozenset("has no with without".split())
#: Whole names of elements of parts that are mostly not the article.
SIDE_NAMES = frozenset("""ad ad-banner ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comment-body comment-form comment-list comments comments-area consent cookie-banner cookie-notice related-articles
    related-posts search-form share-buttons site-footer site-header contentinfo cookie cookies disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice paywall popup promo promoted promotion recommended related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget""".split())


@dataclass
class Block:
    """Text between two breaks of the page, and where it stands."""

    text: str
    words: int
    links: float
    side: bool
    outside: bool
    article: bool
    heading: bool
    form: int = 0


def part_names(attributes: str) -> set[str]:
    """The names that an element's attributes give it, in lower case; a label of several words is one name."""
    names = set()
    for found in _NAMES.finditer(attributes):
        words = found[found.lastindex].lower().replace("_", "-").split()
        names.update(["-".join(words)] if found[1].lower() == "aria-label" else words)
    return names


def is_outside(name: str) -> bool:
    """Whether a name such as ``user-comments`` or ``cookie-notice-2`` is that of a part outside the article."""
    parts = name.split("-")
    while len(parts) > 1 and (parts[-1] in GENERIC_WORDS or parts[-1].isdigit()):
        parts.pop()
    return parts[-1] in OUTSIDE_WORDS and parts[0] not in SETTINGS


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; broken markup is read as browsers do, roughly."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple] = []  # name, silent, side, outside, article, heading, form
    count: dict[str, int] = {}
    top = state = ("", False, False, False, False, False, 0)
    links = link_depth = forms = at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            inside = len(unescape("".join(linked)).split())
            out.append(Block(text, words, min(1.0, inside / words), *state[2:]))
        parts.clear()
        linked.clear()

    def close(name: str) -> None:
        nonlocal state, links
        if count.get(name):
            while True:
                last = open_elements.pop()[0]
                count[last] -= 1
                if last == name:
                    break
            state = open_elements[-1] if open_elements else top
            if len(open_elements) < link_depth:  # a link ends with the element that it began in
                links = 0

    while True:
        found = _MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not state[1]:
            parts.append(text)
            if links:
                linked.append(text + " ")
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links, link_depth = int(not closing and "href" in attributes.lower()), len(open_elements)
        if name in INLINE:
            if name == "br" and not state[1]:
                parts.append(" ")
            continue
        flush()
        if closing:
            close(name)
            continue
        if open_elements and open_elements[-1][0] == "p" or name == "li" and open_elements and open_elements[-1][0] == "li":
            close(open_elements[-1][0])
        if name in VOID or attributes.endswith("/") and name in ("svg", "math"):
            continue
        names = part_names(attributes) if attributes and name not in UNMARKED else ()
        _, silent, side, outside, article, heading, form = state
        own = name in ("article", "main")
        leaves = name in OUTSIDE_ELEMENTS or any(map(is_outside, names))
        named = leaves or not SIDE_NAMES.isdisjoint(names)
        page_header = name == "header" and not article
        # An article is main text wherever it stands, unless by its own name or as one of the comments or the like.
        side = named if own else side or named or page_header
        outside = leaves or outside and name != "main"
        forms += name == "form"
        state = (name, silent or name in SILENT, side, outside, article or own, heading or name in HEADINGS,
                 forms if name == "form" else 0 if own else form)
        open_elements.append(state)
        count[name] = count.get(name, 0) + 1
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name == "body":  # a head that was never closed ends here
            state = name, False, *state[2:]
            open_elements[-1] = state
    flush()
    return without_forms(out)


def without_forms(found: list[Block]) -> list[Block]:
    """Marks the blocks of forms as beside the article, except where one form holds most of the page's text."""
    words = Counter()
    for block in found:
        if not (block.side or block.outside):
            words[block.form] += block.words
    around_all = {form for form, n in words.items() if 2 * n > words.total()}
    for block in found:
        block.side = block.side or block.outside or block.form > 0 and block.form not in around_all
    return found


def block_features(found: list[Block]) -> np.ndarray:
    """A row for each block, in the columns of the labelled table; outside the page there are 0 words."""
    own = np.array([(b.words, b.links) for b in found], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.side, b.article, b.heading, b.outside) for b in found], dtype=float).reshape(-1, 4)
    return np.hstack([own, around[:-2], around[2:], place])


@dataclass
class Node:
    """A question ``feature <= limit`` with its two answers, or the share of main text at a leaf."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by the least Gini impurity; of equal splits it takes the first."""
    node = Node(float(labels.mean()))
    if depth == 0 or node.share in (0.0, 1.0):
        return node
    best = (np.inf, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            cost = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (round(cost, 9), feature, limit))
    if best[1] < 0:
        return node
    low = rows[:, best[1]] <= best[2]
    node.feature, node.limit = best[1:]
    node.low, node.high = grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)
    return node


def is_main(node: Node, row: np.ndarray) -> bool:
    while node.feature >= 0:
        node = node.low if row[node.feature] <= node.limit else node.high
    return node.share >= 0.5


@cache
def trained_tree() -> Node:
    table = pd.read_csv(Path(__file__).with_name("labelled_blocks.csv"))
    return grow(table.drop(columns="main").to_numpy(float), table["main"].to_numpy(float))


def main_text(html: str, tree: Node) -> str:
    """The kept blocks of a page, joined by spaces."""
    found = blocks(html)
    return " ".join(b.text for b, row in zip(found, block_features(found)) if is_main(tree, row))


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` and the main text ``into``, which replaces a column of that name.

    Character references are decoded and white space within a block becomes one space. NULL and
    empty pages, and pages without main text, give an empty text.
    """
    kept = [c for c in pages.columns if c not in (html, into)]
    rows = pages.select(*kept, pages[html].alias("\0html"))
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [main_text(h or "", tree) for h in part.columns[-1].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())],
                                                 [*part.schema.names[:-1], into])

    return rows.mapInArrow(extract, extended(type(rows.schema)(rows.schema[:-1]), into, "string"))
