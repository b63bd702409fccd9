"""The main text of web pages, from the distribution of text over their lines.

Markup is stripped so that each block of text is one line. Elements that never hold an
article (menus, footers, forms, adverts, comments and the like) go with their content;
page furniture and the borders of an article leave blank lines. Text lengths are then
summed over a sliding window of lines: the text surges where the sum leaves zero and
dives where it returns. Names that would rule out a whole page are not believed. Every part between a surge and a dive belongs to the main text,
as an aside or a list of links may interrupt it anywhere. Outside an article element,
lines that are mostly links count as blank, so a list of them ends a part.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, prepare_workers

#: Lines in the sliding window, and blank lines left by a border.
WINDOW = 3
#: Share of a line's text in links from which it counts as a menu entry.
LINK_SHARE = 0.6

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|"""
                  r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_FURNITURE = {"nav", "header", "footer", "aside"}
_REMOVED = {"head", "form", "button", "select", "svg", "object", "dialog", "menu"} | _FURNITURE
_ARTICLE = {"article", "main"}
# Elements that stand within a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
           "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements without content, which therefore never end.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track",
         "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HEADING = re.compile(r"\s*<(h[1-6])\b[^>]*>(.*?)</\1\s*>", re.IGNORECASE | re.DOTALL)
# A paragraph without an end tag ends where one of these begins, or where one around it ends.
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div",
                   "dl", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr",
                   "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul"} | _HEADINGS
_AROUND_PARAGRAPH = _ENDS_PARAGRAPH - {"p"} | {"li", "dd", "td", "th", "body", "html"}
_LISTS = {"ul", "ol", "menu"}
# Parts of class, id and role names that mark what is not the article.
_BOILERPLATE = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "disqus",
                "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "notices", "popup", "promo", "related", "replies", "search", "share", "sharing",
                "sidebar", "social", "sponsor", "sponsored", "subscribe"}
# Words that only say what kind of part a name like "comment-list" stands for.
_KINDS = {"area", "bar", "block", "body", "box", "button", "buttons", "container", "content", "entry", "form",
          "group", "holder", "icons", "inner", "item", "items", "link", "links", "list", "module", "panel",
          "post", "posts", "section", "thread", "tools", "user", "widget", "wrap", "wrapper"}
# Names like "has-sidebar" tell what a page holds, not what the element is.
_LAYOUT = {"has", "no", "with", "without", "hide", "show"}
# Parts that hold articles of their own: readers' comments and teasers.
_OTHER_ARTICLES = {"comment", "comments", "disqus", "related", "replies", "sidebar", "sponsored"}


def _boilerplate(name: str, attributes: str, in_article: bool, following: str = "") -> set[str]:
    """Words in the names of an element that mark it as no part of the article.

    Inside an article a name counts only if it says nothing else, as its other words may
    belong to the article's subject. An id made from a heading, the element's own or that of
    the section it begins, never counts there. ``following`` is the page behind the tag.
    """
    found: set[str] = set()
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        for words in (set(re.findall("[a-z]+", part)) for part in value.split()):
            if words.isdisjoint(_LAYOUT) and (not in_article or words <= _BOILERPLATE | _KINDS):
                marks = words & _BOILERPLATE
                if marks and in_article and kind.lower() == "id":
                    heading = _HEADING.match(following)
                    if name in _HEADINGS or heading and _TAG.sub("", heading[2]).strip().lower() == value:
                        continue
                found |= marks
    return found


def _closes(page: str, at: int, name: str, depth: int) -> bool:
    """Whether ``depth`` open elements called ``name`` all end behind ``at``."""
    for tag in re.finditer(rf"<(/?){re.escape(name)}\b", page[at:], re.IGNORECASE):
        depth += -1 if tag[1] else 1
        if not depth:
            return True
    return False


def _ends_unclosed(skipped: str, name: str, closing: str, lists: int) -> bool:
    """Whether a tag ends the open p or li ``skipped``, in which ``lists`` lists are open."""
    if skipped == "p":
        return name in (_AROUND_PARAGRAPH if closing else _ENDS_PARAGRAPH)
    return skipped == "li" and not lists and (name in _LISTS if closing else name == "li")


def text_lines(page: str, trust_names: bool = True) -> list[tuple[str, int, bool]]:
    """Lines of text with the length of their link text, and whether in an article element.

    Without ``trust_names`` the names of elements say nothing, and forms are part of the text.
    """
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = articles = at = 0
    in_link = False
    skipped, depth = "", 0  # the removed element that is open, and how often it is nested
    lists = 0  # lists open in it
    sealed: bool | None = False  # whether articles in it go as well; None if not yet known

    def end_line(border: bool = False) -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, linked, articles > 0))
        if border:
            lines.extend([("", 0, articles > 0)] * WINDOW)
        text.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at)
        if not skipped:
            part = page[at:tag.start() if tag else len(page)]
            text.append(part)
            linked += len(part) * in_link
        if not tag:
            end_line()
            return lines
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        begins = name in _ARTICLE and not closing and not articles
        if skipped and begins and sealed is None:
            sealed = _closes(page, at, skipped, depth)
        if skipped and not (begins and not sealed
                            or _ends_unclosed(skipped, name, closing, lists)):
            # An article that begins ends whatever was left open before it, unless that
            # holds comments or teasers and ends later.
            if name in _LISTS:
                lists += -1 if closing else 1
            if name == skipped and not (name == "li" and lists):
                depth += -1 if closing else not attributes.endswith("/")
                skipped = skipped if depth else ""
            continue
        skipped = ""
        if name in _INLINE:
            in_link = (not closing) if name == "a" else in_link
            if name == "br":
                text.append(" ")
        if name in _ARTICLE:
            if closing:
                end_line(border=articles == 1)
                articles = max(0, articles - 1)
            else:
                end_line(border=articles == 0)
                articles += not (trust_names and _boilerplate(name, attributes, articles > 0))
            continue
        marks = _boilerplate(name, attributes, articles > 0, page[at:at + 1000]) if (
            trust_names and not closing and name not in _VOID and name not in ("body", "html")) else set()
        if marks or not closing and name in _REMOVED and not (
                name == "header" and articles or name == "form" and not trust_names):
            end_line(border=name in _FURNITURE and not articles)
            skipped, depth, lists = name, 1, 0
            sealed = None if name in ("aside", "nav", "footer") or marks & _OTHER_ARTICLES else False
        elif name not in _INLINE:
            end_line()
            in_link = False


def main_text(page: str) -> str:
    """The main text of an HTML page: its blocks, one a line; empty if there is none."""
    lines = text_lines(page)
    if not any(line for line, _, _ in lines):
        # Everything lay in a part that its name or a form around the page had ruled out.
        lines = text_lines(page, trust_names=False)
    if any(inside and line for line, _, inside in lines):
        lines = [(line, 0, True) if inside else ("", 0, False) for line, _, inside in lines]
    size = np.array([len(line) * (linked < LINK_SHARE * len(line)) for line, linked, _ in lines] or [0])
    sums = np.convolve(size, np.ones(WINDOW, int))[:len(size)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    kept = []
    for surge, dive in zip(edges[::2], edges[1::2]):
        # A linked line or two between others are part of the text, but not those that end it.
        last = surge + int(np.flatnonzero(size[surge:dive])[-1])
        kept += [line for line, _, _ in lines[surge:last + 1] if line]
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; other columns are ignored.

    ``pages`` needs ``page_id``, ``url`` and ``html``. A null page, and one without an
    article, has an empty text.
    """
    prepare_workers(pages.sparkSession)

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"],
                                "text": [main_text(page or "") for page in batch["html"]]})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string")


def extraction_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages, with its number of characters."""
    return extract_text(corpus_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
