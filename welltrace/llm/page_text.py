"""Extract the main text of web pages.

A page becomes a flat list of text blocks, cut at block-level tags. A decision
tree labels each block as main text or not by the word counts and link
densities of the block and its neighbours and by the kind of element it stands
in. The tree is trained on the labelled blocks of ``page_blocks.csv``.
"""

from __future__ import annotations

import csv
import html
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import add_text_columns

#: Elements whose content is never text of the page. Without an end tag, code runs to the end of the page; the others count as empty.
_CODE = ("script", "style")
_SILENT = frozenset("template noscript svg math iframe object canvas audio video title textarea select button".split())
#: Elements that stay inside a line of text; all others end the block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text, and words that say the same of any element whose class, id or role is made up of them.
_ASIDE = frozenset("nav header footer aside form menu dialog".split())
_ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banners?|nav\w*|menus?|breadcrumbs?|header|masthead|footer|sidebar|side|aside|related|recommend\w*|share|sharing|social|"
    r"comments?|replies|reply|disqus|cookies?|consent|notices?|alerts?|newsletter|subscribe|signup|login|popup|modal|overlay|widgets?|search|pagination|pager|complementary|contentinfo|hidden")
_MAIN = frozenset(("article", "main"))
_MAIN_WORDS = re.compile(r"article|main|content|post|entry|story|body")
#: Words that go with those above in the name of a page part, such as "site-header". With any other word it names something else, such as "ad-hoc" or "side-effects".
_PART_WORDS = frozenset(
    "site page global primary secondary left right top bottom upper lower inner outer sticky fixed mobile desktop col column row grid box block bar area region panel pane card "
    "leaderboard section container wrapper wrap holder group slot unit list links link items item buttons button icons icon form field input title text message media thread "
    "posts articles stories news js id the".split())
#: Words that also head sections of an article. As an id they leave it to the counts whether a block is main text.
_TITLES = frozenset("side related search notice notices share sharing social alert alerts reply replies consent".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Quotes count only where a value begins; elsewhere they are characters like any other.
_ATTRIBUTES = r"(?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>" + "|".join(_CODE) + r")(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</(?P=code)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>" + _ATTRIBUTES + r")>|<[!?/][^>]*>", re.I | re.S)
_SILENT_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _SILENT}
_MARKED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none", re.I)
#: Layout classes that name what another element holds, such as "with-sidebar".
_LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.I)
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A run of text without block-level tags: its words, the share of them in links, where it stands."""

    text: str
    words: int
    linked: float
    aside: bool
    main: bool


def _standing(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is set apart from the main text, and whether it holds it."""
    if tag in ("html", "head", "body"):
        return False, False
    aside, main = tag in _ASIDE or bool(_HIDDEN.search(attributes)), tag in _MAIN
    for kind, value in _MARKED.findall(attributes):
        is_id = kind.lower() == "id"
        if is_id and tag in _HEADINGS:
            continue
        for name in _LAYOUT.sub("", value.strip("\"'")).split():
            parts = [p.lower() for p in _NAME_PARTS.findall(name)]
            asides, mains = ([p for p in parts if words.fullmatch(p)] for words in (_ASIDE_WORDS, _MAIN_WORDS))
            whole = all(p in _PART_WORDS or p in asides or p in mains for p in parts)
            aside |= whole and bool(asides) and not (is_id and len(parts) == 1 and parts[0] in _TITLES)
            main |= bool(mains) and (whole or not is_id)
    return aside, main and not aside


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, white space collapsed and character references decoded."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []
    in_link = 0

    def close_block() -> None:
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            words = text.count(" ") + 1
            aside, main = (any(t[k] for t in open_tags) for k in (1, 2))
            blocks.append(Block(text, words, min(1.0, len("".join(linked).split()) / words), aside, main))
        parts.clear()
        linked.clear()

    def read(raw: str) -> None:
        if raw:
            parts.append(html.unescape(raw))
            if in_link:
                linked.append(parts[-1] + " ")

    at = 0
    unended: set[str] = set()
    while token := _TOKEN.search(page, at):
        read(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _SILENT:
            empty = token["close"] or tag in unended or tag in ("svg", "math") and token["attributes"].endswith("/")
            if not empty and (end := _SILENT_END[tag].search(page, at)):
                at = end.end()
            elif not empty:
                unended.add(tag)
            continue
        if tag not in _INLINE:
            close_block()
        if tag == "a":
            in_link = int(not token["close"])
        if token["close"]:
            places = [k for k, t in enumerate(open_tags) if t[0] == tag]
            if places:
                close_block()
                del open_tags[places[-1] :]
        elif tag not in _VOID:
            if tag in ("p", "li"):  # an open one ends where the next begins
                while open_tags and open_tags[-1][0] == tag:
                    open_tags.pop()
            aside, main = _standing(tag, token["attributes"])
            if tag == "header" and any(t[2] for t in open_tags):  # that of the article, with its title
                aside = bool(_HIDDEN.search(token["attributes"]))
            if tag not in _INLINE or aside:
                close_block()
                open_tags.append((tag, aside, main))
    read(page[at:])
    close_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: words and link density of it, the one before and the one after, whether it is set apart, and ``in_main``.

    That is 1 in an element for the main text, otherwise 0, or 0.5 if the page
    has no such element, so that counts and link densities have to tell.
    """
    elsewhere = 0.0 if any(b.main and not b.aside for b in blocks) else 0.5
    base = np.array([[b.words, b.linked] for b in blocks], float).reshape(-1, 2)
    around = np.pad(base, ((1, 1), (0, 0)))
    place = np.array([[b.aside, 1.0 if b.main else elsewhere] for b in blocks], float).reshape(-1, 2)
    return np.hstack([base, around[:-2], around[2:], place])


FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "aside", "in_main")


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it) or a share of ones."""
    if depth == 0 or len(set(y.tolist())) < 2:
        return float(y.mean()) if len(y) else 0.0
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            impurity = sum(m.sum() * y[m].mean() * (1 - y[m].mean()) for m in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, k, cut, low
    if best is None:
        return float(y.mean())
    _, k, cut, low = best
    return k, float(cut), fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def apply_tree(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """The share of ones in the leaf of each row."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    k, cut, low, high = tree
    return np.where(x[:, k] <= cut, apply_tree(low, x), apply_tree(high, x))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The training table: features and label of each block."""
    with open(os.path.join(os.path.dirname(__file__), "page_blocks.csv"), newline="") as file:
        rows = list(csv.DictReader(file))
    return np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([float(r["main_text"]) for r in rows])


def main_text(page: str, tree: tuple | float) -> str:
    """The blocks of a page that the tree takes for main text, joined by one space."""
    blocks = text_blocks(page)
    chosen = apply_tree(tree, features(blocks)) >= 0.5 if blocks else []
    return " ".join(b.text for b, main in zip(blocks, chosen) if main)


def extract_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``main_text``: the page's main blocks in order, joined by one space.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts,
    styles and readers' comments are left out; nothing else is, however long
    the page. Null and empty pages, and pages without main text, give an
    empty text. An input column ``main_text`` is replaced.
    """
    tree = fit_tree(*labelled_blocks())

    def make():
        def extract(pages: pa.Array) -> list[pa.Array]:
            return [pa.array([main_text(page, tree) for page in pages.to_pylist()], pa.string())]

        return extract

    return add_text_columns(pages, html_col, make, "main_text string", keep)
