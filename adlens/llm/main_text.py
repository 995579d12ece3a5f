"""The main text of web pages, without menus, notices, adverts or comments.

A page is read as a flat list of text blocks.  Each block is described by its number of
words and its share of linked words, by those of the blocks before and behind it, and
by what encloses it.  A decision tree, learned from a small table of labelled blocks,
says which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|object|textarea|title|select"
#: Elements and roles around text that accompanies articles.
SIDE_ELEMENTS = frozenset("nav header footer aside form button dialog menu".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu".split())
#: Classes and ids, whole or a part between hyphens, of adverts, forms, consent notices and readers' comments.
FOREIGN_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr login newsletter replies "
    "reply respond signup sponsor sponsored subscribe subscription".split()
)
#: Those of other side matter.  Within an article some pages also name parts of the text so.
SIDE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs footer menu modal nav navbar navigation notice notices overlay pagination pager popup promo promoted "
    "promotion related share sharing sidebar social toolbar".split()
)
#: Names that only count if they are the whole class or id.
SIDE_WHOLE_NAMES = frozenset("header masthead site-header page-header top-bar".split())
#: Parts of names that only describe a layout or a state, such as no-sidebar.
LAYOUT_PARTS = frozenset("no not has with without".split())
ARTICLE_ELEMENTS = frozenset(["article", "main"])

#: Blocks labelled by hand.  Words and linked share of the block, of the one before and of
#: the one behind; 0.5 if a name within the article says that it is side matter; 1 inside an
#: article, 0 outside one, and 0.5 on pages that mark none, for which 1 follows if there is a
#: long text in an element of the same kind beside it; then 1 if the block belongs to the main
#: text.  Blocks that surely are side matter are not asked about.
LABELLED = [
    # In an article, blocks of any length are text, with or without links.
    (90, 0.0, 12, 0.0, 60, 0.0, 0, 1, 0, 1), (1, 0.0, 90, 0.0, 120, 0.0, 0, 1, 0, 1), (12, 0.0, 6, 1.0, 80, 0.0, 0, 1, 0, 1),
    (3, 0.0, 40, 0.0, 5, 0.0, 0, 1, 0, 1), (6, 0.0, 70, 0.0, 14, 0.1, 0, 1, 0, 1), (40, 0.3, 30, 0.0, 50, 0.1, 0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 1, 0.0, 0, 1, 0, 1), (8, 1.0, 50, 0.0, 60, 0.0, 0, 1, 0, 1), (300, 0.0, 0, 0.0, 0, 0.0, 0, 1, 0, 1),
    (5, 0.5, 80, 0.0, 70, 0.0, 0, 1, 0, 1), (1, 0.0, 0, 0.0, 14, 0.0, 0, 1, 0, 1), (25, 0.0, 25, 0.0, 3, 1.0, 0, 1, 0, 1),
    # A part of an article with the name of side matter is text if it is long and has few links.
    (60, 0.0, 80, 0.0, 70, 0.0, 0.5, 1, 0, 1), (25, 0.0, 60, 0.0, 40, 0.0, 0.5, 1, 0, 1), (35, 0.1, 50, 0.0, 0, 0.0, 0.5, 1, 0, 1),
    (150, 0.1, 6, 0.0, 30, 0.0, 0.5, 1, 0, 1), (40, 0.0, 5, 0.0, 3, 1.0, 0.5, 1, 0, 1), (28, 0.2, 0, 0.0, 90, 0.0, 0.5, 1, 0, 1),
    (3, 0.0, 60, 0.0, 5, 1.0, 0.5, 1, 0, 0), (5, 0.0, 70, 0.0, 0, 0.0, 0.5, 1, 0, 0), (8, 1.0, 60, 0.0, 50, 0.0, 0.5, 1, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0.5, 1, 0, 0), (12, 0.0, 50, 0.0, 70, 0.0, 0.5, 1, 0, 0), (30, 0.9, 80, 0.0, 60, 0.0, 0.5, 1, 0, 0),
    (60, 0.8, 40, 0.0, 30, 0.0, 0.5, 1, 0, 0), (1, 0.0, 90, 0.0, 80, 0.0, 0.5, 1, 0, 0), (14, 0.5, 0, 0.0, 40, 0.0, 0.5, 1, 0, 0),
    # Outside the article of a page that has one, nothing is.
    (6, 0.0, 1, 1.0, 90, 0.0, 0, 0, 0, 0), (20, 0.0, 80, 0.0, 6, 0.3, 0, 0, 0, 0), (70, 0.0, 90, 0.0, 0, 0.0, 0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0), (40, 0.1, 2, 1.0, 12, 0.0, 0, 0, 0, 0), (150, 0.0, 30, 0.0, 30, 0.0, 0, 0, 0, 0),
    # On pages that mark no article, length, links and neighbours tell.
    (85, 0.0, 10, 0.0, 70, 0.0, 0, 0.5, 1, 1), (60, 0.1, 90, 0.0, 2, 1.0, 0, 0.5, 1, 1), (25, 0.0, 60, 0.0, 45, 0.0, 0, 0.5, 1, 1),
    (9, 0.0, 2, 1.0, 80, 0.0, 0, 0.5, 0, 1), (3, 0.0, 70, 0.0, 60, 0.0, 0, 0.5, 0, 1), (1, 0.0, 50, 0.0, 90, 0.0, 0, 0.5, 0, 1),
    (14, 0.0, 40, 0.0, 35, 0.1, 0, 0.5, 0, 1), (45, 0.0, 3, 1.0, 4, 1.0, 0, 0.5, 1, 1), (30, 0.2, 12, 0.0, 30, 0.0, 0, 0.5, 1, 1),
    (4, 0.0, 1, 1.0, 22, 0.0, 0, 0.5, 0, 1), (2, 0.0, 22, 0.0, 23, 0.0, 0, 0.5, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 0.5, 0, 1),
    (3, 0.0, 30, 0.0, 18, 0.0, 0, 0.5, 0, 1), (6, 0.0, 0, 0.0, 30, 0.0, 0, 0.5, 0, 1), (2, 0.0, 3, 1.0, 40, 0.0, 0, 0.5, 0, 1),
    (200, 0.0, 0, 0.0, 0, 0.0, 0, 0.5, 1, 1), (18, 0.0, 0, 0.0, 0, 0.0, 0, 0.5, 1, 1), (16, 0.0, 70, 0.0, 0, 0.0, 0, 0.5, 1, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0.5, 0, 0), (3, 1.0, 90, 0.0, 3, 1.0, 0, 0.5, 0, 0), (6, 0.7, 5, 0.8, 70, 0.0, 0, 0.5, 0, 0),
    (25, 0.9, 4, 1.0, 30, 0.9, 0, 0.5, 0, 0), (5, 0.0, 3, 1.0, 4, 1.0, 0, 0.5, 0, 0), (4, 0.0, 2, 0.0, 3, 0.0, 0, 0.5, 0, 0),
    (6, 0.0, 80, 0.0, 0, 0.0, 0, 0.5, 0, 0), (5, 0.0, 23, 0.0, 0, 0.0, 0, 0.5, 0, 0), (9, 0.0, 45, 0.0, 0, 0.0, 0, 0.5, 0, 0),
    (8, 0.3, 60, 0.0, 0, 0.0, 0, 0.5, 0, 0), (12, 0.8, 70, 0.0, 60, 0.0, 0, 0.5, 0, 0),
    (2, 0.0, 4, 1.0, 3, 0.0, 0, 0.5, 0, 0), (40, 0.8, 50, 0.0, 45, 0.0, 0, 0.5, 0, 0), (7, 0.0, 3, 1.0, 0, 0.0, 0, 0.5, 0, 0),
    # Short blocks beside long ones of the same kind are text, even at the end.
    (5, 0.0, 23, 0.0, 0, 0.0, 0, 0.5, 1, 1), (5, 0.0, 80, 0.0, 0, 0.0, 0, 0.5, 1, 1), (9, 0.0, 45, 0.0, 0, 0.0, 0, 0.5, 1, 1),
    (2, 0.0, 30, 0.0, 0, 0.0, 0, 0.5, 1, 1), (4, 0.0, 2, 0.0, 3, 0.0, 0, 0.5, 1, 1), (7, 0.0, 60, 0.0, 3, 1.0, 0, 0.5, 1, 1),
    (6, 0.0, 4, 0.0, 4, 1.0, 0, 0.5, 1, 1), (1, 0.0, 70, 0.0, 5, 0.0, 0, 0.5, 1, 1), (8, 0.3, 60, 0.0, 0, 0.0, 0, 0.5, 1, 1),
    (2, 1.0, 60, 0.0, 0, 0.0, 0, 0.5, 1, 0), (5, 1.0, 80, 0.0, 3, 1.0, 0, 0.5, 1, 0), (12, 0.8, 70, 0.0, 60, 0.0, 0, 0.5, 1, 0),
]

#: How often a labelled block counts if its page marks the article.
MARKED_WEIGHT = 8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?]?[a-zA-Z\[][^<>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@dataclass
class Block:
    """One run of text: its words, the linked ones among them, and what encloses it."""

    text: str
    linked: int
    side: float
    article: bool
    beside_long: bool = False

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1


@dataclass(eq=False)
class Element:
    """An open element: whether it is side matter by its kind, how surely it is by its name,
    and whether it encloses the page's article, in which case its name does not count."""

    tag: str
    parent: Element | None = None
    side: bool = False
    named: float = 0.0
    main: bool = False
    encloses: bool = False

    def __post_init__(self) -> None:
        above = self.parent
        self.in_side = self.side or bool(above and above.in_side)
        self.in_named = bool(self.named or self.in_side or above and above.in_named)
        self.in_article = self.main or bool(above and above.in_article)
        #: The outermost article element around it, and the words in that.
        self.article = above and above.article or (self if self.tag == "article" else None)
        self.words = 0

    def mark_enclosing(self) -> None:
        one = self
        while one and not one.encloses:
            one.encloses, one = True, one.parent


def _attributes(text: str) -> dict[str, str]:
    """An element's attributes by their names in lower case; the first of a name counts."""
    return {name.lower(): value.strip("\"'").lower() for name, value in reversed(_ATTRIBUTE.findall(text))} if text else {}


def _is_side(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is side matter by its kind, its role or because it is hidden."""
    hidden = "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", ""))
    return tag in SIDE_ELEMENTS or bool(hidden) or attributes.get("role") in SIDE_ROLES


def _named_side(attributes: dict[str, str]) -> float:
    """1 if a class or the id names what never belongs to a text, 0.5 for other side matter."""
    level = 0.0
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = re.split(r"[_-]+", name)
        if not LAYOUT_PARTS.intersection(parts):
            level = max(level, 1.0 * bool(FOREIGN_NAMES.intersection(parts)), 0.5 * bool(SIDE_NAMES.intersection(parts)))
        if name in SIDE_WHOLE_NAMES:
            level = max(level, 0.5)
    return level


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.  Markup may be broken: an end tag closes all
    that was opened since its start tag, and one without a start tag only ends a block."""
    found, text, linked = [], [], []
    elements: list[Element] = []
    open_tags: list[Element] = []
    free = 0  # words without a link in no article element, but in main or outside side matter
    opened: Counter[str] = Counter()

    def finish() -> None:
        nonlocal free
        if joined := " ".join(html.unescape("".join(text)).split()):
            around = open_tags[-1] if open_tags else Element("")
            block = Block(joined, len(html.unescape("".join(linked)).split()), False, around.in_article)
            found.append((block, around))
            if around.article:
                around.article.words += block.words
            elif around.in_article or not around.in_named:
                free += block.words - block.linked
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        text.append(piece)
        if links:
            linked.append(piece)

    at, links = 0, 0
    for match in _TAG.finditer(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.group(2, 3, 4)
        if not name:
            continue
        name, attributes = name.lower(), _attributes("" if closing else attributes)
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name in INLINE and not (attributes and (_is_side(name, attributes) or _named_side(attributes) == 1)):
            if closing and open_tags and open_tags[-1].tag == name:
                finish()
                opened[open_tags.pop().tag] -= 1
        else:
            finish()
            links = 0
            if name == "body":
                open_tags.clear()
                opened.clear()
            if closing:
                left = max(opened[name] - 1, 0)
                while opened[name] > left:
                    opened[open_tags.pop().tag] -= 1
            elif name not in VOID:
                whole = name in ("html", "body")
                main = name in ARTICLE_ELEMENTS or attributes.get("itemprop") == "articlebody" or attributes.get("role") == "main"
                opened[name] += 1
                parent = open_tags[-1] if open_tags else None
                element = Element(name, parent, _is_side(name, attributes), 0.0 if whole else _named_side(attributes), main)
                open_tags.append(element)
                elements.append(element)
                if main and name != "article":
                    element.mark_enclosing()
    add(page[at:])
    finish()
    # Comments and teasers may be article elements too; the page's article is the longest.
    articles = [e for e in elements if e.article is e and not e.in_side]
    longest = max(articles, key=lambda e: e.words, default=None)
    if longest and longest.words > free:
        longest.mark_enclosing()
    sides: dict[Element | None, float] = {None: 0.0}
    for element in elements:  # parents come first
        within = element.parent and element.parent.in_article
        named = 0.0 if element.encloses or not element.named else element.named if within else 1.0
        sides[element] = max(float(element.side), named, sides[element.parent])
    long = {(around.parent, around.tag) for block, around in found if block.words >= 15 and block.linked < 0.3 * block.words}
    for block, around in found:
        block.side, block.beside_long = sides.get(around, 0.0), (around.parent, around.tag) in long
    return [block for block, _ in found]


def features(found: list[Block]) -> np.ndarray:
    """A row for each block, in the order of the columns of ``LABELLED``."""
    own = np.array([(b.words, b.linked / b.words) for b in found], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    marked = any(b.article and b.side < 1 for b in found)
    place = np.array([(b.side, b.article, 0) if marked else (b.side, 0.5, b.beside_long) for b in found], float).reshape(-1, 3)
    return np.hstack([own, around[:-2], around[2:], place])


class DecisionTree:
    """Splits rows at the threshold that leaves the least mixed halves, until pure."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.label, self.column = labels.mean() >= 0.5, None
        if labels.min() == labels.max():
            return
        best = (np.inf, 0, 0.0)
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for threshold in (values[1:] + values[:-1]) / 2:
                under = rows[:, column] < threshold
                mixed = sum(half.sum() * (1 - half.mean()) for half in (labels[under], labels[~under]))
                best = min(best, (mixed, column, threshold))
        if best[0] < np.inf:
            _, self.column, self.threshold = best
            under = rows[:, self.column] < self.threshold
            self.halves = [DecisionTree(rows[part], labels[part]) for part in (~under, under)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.label)
        under = rows[:, self.column] < self.threshold
        return np.where(under, self.halves[1].predict(rows), self.halves[0].predict(rows))


@lru_cache(maxsize=1)
def block_classifier() -> DecisionTree:
    table = np.array(LABELLED, float)
    # Pages that mark their article are the most common, so their blocks count more.
    table = np.repeat(table, np.where(table[:, -3] == 0.5, 1, MARKED_WEIGHT), axis=0)
    return DecisionTree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The article's blocks, joined by empty lines; '' for null, empty and textless pages.

    Character references are decoded and white space inside a block becomes one space.
    """
    found = blocks(page or "")
    if not found:
        return ""
    return "\n\n".join(b.text for b, kept in zip(found, block_classifier().predict(features(found))) if kept and b.side < 1)


def main_text_column(page: Column | str) -> Column:
    """``main_text`` of each whole page."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return texts(page)
