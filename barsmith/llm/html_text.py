"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides blocks by
link density, length and the share of stop words; short ones stay undecided. The
second pass gives those the label of the nearest decided block. Elements that
never hold main text, such as menus, forms and comments, are left out before,
unless they turn out to wrap the article or most of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.scratch import read

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was "
    "were what which will with you "
    "aber als auch auf aus bei das dem den der des die ein eine einen einer er es für hat im in ist mit nicht sich sie sind und von "
    "war wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui se son sur un une "
    "al como con de del el en es esta ha la las lo los más no para pero por que se sin su sus un una y".split()
)
DROPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|"
    r"<(script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b.*?(?:</\1\s*+>|\Z)",
    re.I | re.S,
)
#: Quotes count only after an equals sign. A tag that is never closed reaches to the end of
#: the page, so that each character is looked at once.
TAG = re.compile(
    r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)"
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_ELEMENTS = frozenset("nav footer aside form header dialog menu".split())
_TALK = "comments?|disqus|replies|respond"
_SIDE = (
    rf"(?:{_TALK}|ads?|advert[a-z0-9]*|banner|breadcrumbs?|consent|cookies?|footer|header|masthead|menu|modal|nav[a-z0-9]*|newsletter|notice|popup|"
    r"promo[a-z0-9]*|related|share|sharing|sidebar|social|sponsor[a-z0-9]*|subscribe|toolbar|widget)"
)
_PLAIN = "(?:area|bar|bottom|box|buttons?|container|content|form|inner|left|links?|list|main|page|posts?|primary|right|section|site|top|wrap|wrapper|[0-9]+)"
#: Whole names made of side words and words that say nothing else, such as site-footer but not has-sidebar.
SIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLAIN}[_-]+)*{_SIDE}(?:[_-]+(?:{_SIDE}|{_PLAIN}))*(?!\S)", re.I)
TALK_NAMES = re.compile(rf"(?<![^\s_-])(?:{_TALK})(?![^\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SHORT, LONG = 70, 200
MANY_STOPS, FEW_STOPS, HARDLY_ANY, LINKED = 0.30, 0.15, 0.10, 0.5


class Element:
    """An open or closed element: its parent, whether it looks like side matter or a discussion, and its text outside links."""

    __slots__ = ("name", "parent", "side", "talk", "size", "in_article")

    def __init__(self, name: str, parent: Element | None, side: bool = False, talk: bool = False):
        self.name, self.parent, self.side, self.size = name, parent, side, 0
        self.talk = talk or bool(parent and parent.talk)
        self.in_article = name in ("article", "main") or bool(parent and parent.in_article)


def mark_side(elements: list[Element], found: list[tuple[str, int, Element]]) -> None:
    """Settle ``side`` for all elements, given in the order in which they open.

    An element that holds the main element, the article or most of the page's
    text is no side matter. The article is the longest one outside discussions,
    if no more text than it has lies outside all that looks like side matter.
    """
    looks = {}
    for e in elements:
        looks[e] = e.side or bool(e.parent and looks[e.parent])
    rest = 0
    for text, linked, e in found:
        e.size += max(0, len(text) - linked)
        rest += 0 if looks[e] else max(0, len(text) - linked)
    for e in reversed(elements[1:]):
        e.parent.size += e.size
    articles = [e for e in elements if e.name == "article" and not e.talk]
    longest = max(articles, key=lambda e: e.size, default=None)
    held = [e for e in elements if e.name == "main"] or ([longest] if longest and looks[longest] and longest.size >= rest else [])
    wraps = set()
    for e in held:
        while e and e not in wraps:
            wraps.add(e)
            e = e.parent
    for e in elements:
        most = not e.talk and 2 * e.size > elements[0].size
        e.side = e.side and e not in wraps and not most or bool(e.parent and e.parent.side)


def blocks(page: str) -> list[tuple[str, int, bool]]:
    """Text, characters inside links and whether in an article, for each block with text outside side elements."""
    page = DROPPED.sub(" ", page)
    found: list[tuple[str, int, Element]] = []
    parts: list[str] = []
    elements = [Element("", None)]
    open_tags = elements[:]
    opened = Counter()
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, linked, open_tags[-1]))
        parts.clear()
        linked = 0

    def leave() -> None:
        opened[open_tags.pop().name] -= 1

    for tag in [*TAG.finditer(page), None]:
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if not name or name in INLINE:
            continue
        close()
        if name in VOID:
            continue
        if tag[1]:
            if opened[name]:
                while open_tags[-1].name != name:
                    leave()
                leave()
            continue
        if open_tags[-1].name == "p":
            leave()
        named = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3]))
        by_name = name not in ("html", "body") and bool(SIDE_NAMES.search(named))
        parent = open_tags[-1]
        is_side = name in SIDE_ELEMENTS and not (name == "header" and parent.in_article) or by_name
        open_tags.append(Element(name, parent, is_side, by_name and bool(TALK_NAMES.search(named))))
        elements.append(open_tags[-1])
        opened[name] += 1
    close()
    mark_side(elements, found)
    return [(text, linked, e.in_article) for text, linked, e in found if not e.side]


def stop_share(text: str) -> float:
    """Share of a text's words that are known stop words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(text: str, linked: int, in_article: bool, known: bool = True) -> bool | None:
    """Whether a block is main text, or None if it is too short to tell.

    Stop words only count if the page's language is ``known``. Links tell nothing
    inside an article, which may link its headings and the items of its lists.
    """
    if linked > LINKED * len(text):
        return None if in_article else False
    if not known:
        return True if len(text) >= SHORT else None
    stops = stop_share(text)
    if len(text) >= SHORT and (stops >= MANY_STOPS or stops >= FEW_STOPS and len(text) >= LONG):
        return True
    return None if in_article or len(text) < SHORT or stops >= FEW_STOPS else False


def main_text(page: str | None) -> str:
    """The main text of a page, blocks joined by one space; empty if there is none.

    If a page marks its article, only that counts, unless more text than it has, and over
    ``LONG`` characters, is surely main text outside: then only a teaser is marked, and all
    blocks are judged alike. An
    undecided block takes the label of the nearest decided one, of two equally near ones
    the main text's; an article without a decided block is kept whole.
    Where hardly any word is a known stop word, length and links alone decide.
    """
    found = blocks(page or "")
    known = stop_share(" ".join(text for text, linked, _ in found if linked <= LINKED * len(text))) >= HARDLY_ANY
    inside = sum(len(text) for text, _, in_article in found if in_article)
    outside = sum(len(b[0]) for b in found if not b[2] and first_pass(*b, known))
    if inside:
        found = [b for b in found if b[2]] if outside <= max(inside, LONG) else [(text, linked, False) for text, linked, _ in found]
    labels = [first_pass(*b, known) for b in found]
    near: list[list[tuple[int, bool]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            last = i if labels[i] is not None else last
            if last is not None:
                near[i].append((abs(i - last), not labels[last]))
    kept = [not min(n)[1] if n else b[2] for n, b in zip(near, found)]
    return " ".join(b[0] for b, keep in zip(found, kept) if keep)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, their main text, in place of ``html_col``.

    A null or empty page has an empty text. A column of the name ``text`` is replaced.
    """
    return pages.withColumn("_main", _main_text(F.col(html_col))).drop(html_col, "text").withColumnRenamed("_main", "text")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
