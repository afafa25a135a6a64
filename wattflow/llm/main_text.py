"""The main text of a web page, by the distribution of text over its lines.

Markup is stripped, which leaves one line per block of text.  Blocks that are
page furniture (menus, adverts, forms, reader comments and the like) become
empty lines, unless they stand inside a text.  The lengths of the lines are
summed over a sliding window.  Where the sums surge from nothing a text begins,
and where they dive to nothing it ends.  Of the texts found, those are kept that
the page marks as its article, if the marks cover most of its text; otherwise
those that are dense enough for an article or go on with it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from wattflow.llm.batches import annotate

#: Lines summed at a time: so many empty lines end a text.
WINDOW = 3
#: Share of the page's largest sum that a text must reach somewhere.
DENSE = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
    .split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next block element closes.
OPEN_ENDED = frozenset("p li dd dt td th tr option".split())
#: Blocks that belong to the text of the element around them.
FLOW = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
FURNITURE = frozenset("nav aside footer button dialog menu".split())
#: Classes, ids and roles that mark an element as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promoted related reply replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those that are furniture even if they are the longest text of a page.
ALWAYS = frozenset("ad ads advert adverts advertisement advertising comment comments disqus replies sponsored".split())
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


@dataclass
class Element:
    name: str
    parent: Element | None
    start: int  # its first line
    end: int = 0
    furniture: int = 0  # 1: unless it holds most of the page's text, 2: whatever its length
    marked: bool = False  # an article or main element, or inside one

    def around(self) -> Element:
        """The element whose text this one belongs to."""
        found = self
        while found.parent and (found.name in FLOW or found.name not in BLOCKS):
            found = found.parent
        return found


@dataclass
class Line:
    text: str
    element: Element | None = None


def _furniture(name: str, attributes: str, in_article: bool) -> int:
    if name in FURNITURE:
        return 2
    if name == "form" or (name == "header" and not in_article):
        return 1
    if not attributes or name in ("html", "body", "main", "article"):
        return 0
    own = {key.lower(): value.strip("\"'").lower() for key, value in ATTRIBUTE.findall(attributes)}
    hidden = "hidden" in own or own.get("aria-hidden") == "true" or NOT_SHOWN.search(own.get("style", ""))
    words = {w for key in ("class", "id", "role") for w in own.get(key, "").split()}
    if in_article:  # its own heading
        words.discard("header")
    return 2 if words & ALWAYS else int(bool(words & FURNITURE_NAMES or hidden))


def _parse(page: str) -> tuple[list[Line], list[Element]]:
    """One line per block of text, and the elements that are marked or may be furniture."""
    lines: list[Line] = []
    block: list[str] = []
    stack = [Element("html", None, 0)]
    noted: list[Element] = []

    def end_block() -> None:
        if block:
            text = " ".join(html.unescape("".join(block)).split())
            if text:
                lines.append(Line(text, stack[-1]))
            block.clear()

    def close(at: int) -> None:
        if any(e.furniture for e in stack[at:]):
            end_block()
        for e in stack[at:]:
            e.end = len(lines)
        del stack[at:]

    for token in TOKEN.finditer(page):
        name = (token[3] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                block.append(token[0])
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            block.append(" ")
        if name in VOID or name in ("html", "body", "head"):
            continue
        if token[2]:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].name == name:
                    close(at)
                    break
                if name not in BLOCKS and stack[at].name in BLOCKS:
                    break
            continue
        if name in BLOCKS:  # ends an open paragraph, and an open item of the same list or row
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].name == "p" or (stack[at].name in OPEN_ENDED and name in OPEN_ENDED and name != "p"
                                             and (name != "tr" or stack[at].name == "tr")):
                    close(at)
                    break
                if stack[at].name in BLOCKS and not (name == "tr" and stack[at].name in ("td", "th")):
                    break
        parent = stack[-1]
        element = Element(name, parent, len(lines), 0, _furniture(name, token[4], parent.marked),
                          parent.marked or name in ("article", "main"))
        if element.furniture:
            end_block()
            element.start = len(lines)
        if element.furniture or name in ("article", "main"):
            noted.append(element)
        stack.append(element)
    end_block()
    close(0)
    return lines, noted


def page_lines(page: str) -> list[Line]:
    """One line per block, empty for furniture between texts and around articles."""
    lines, noted = _parse(page)
    upto = [0, *accumulate(len(line.text) for line in lines)]
    length = lambda e: upto[e.end] - upto[e.start]
    articles = [e for e in noted if e.name in ("article", "main") and length(e)]
    holders: set[int] = set()  # elements around the main element and the longest article
    for e in [e for e in articles if e.name == "main"] + sorted(articles, key=length)[-1:]:
        while e := e.parent:
            holders.add(id(e))
    gaps = [0] * (len(lines) + 1)
    removed = [False] * len(lines)
    for e in noted:
        if not e.furniture:
            if not e.parent.marked:
                gaps[e.start], gaps[e.end] = WINDOW, WINDOW
        elif id(e) not in holders and (e.furniture == 2 or articles or 2 * length(e) <= upto[-1]):
            removed[e.start:e.end] = [True] * (e.end - e.start)
            if e.parent.around().parent is None:
                gaps[e.start] += e.end - e.start
    out: list[Line] = []
    for i, gap in enumerate(gaps):
        out += [Line("")] * gap
        if i < len(lines) and not removed[i]:
            out.append(lines[i])
    return out


def text_runs(lines: list[Line], window: int = WINDOW) -> list[tuple[int, list[Line]]]:
    """The lines between each surge and dive of the window sums, with the largest sum among them."""
    sums = [sum(len(line.text) for line in lines[i:i + window]) for i in range(len(lines))]
    found, start = [], None
    for i in range(len(lines) + 1):
        if i < len(lines) and sums[i]:
            start = i if start is None else start
        elif start is not None:
            found.append((max(sums[start:i]), [line for line in lines[start:i] if line.text]))
            start = None
    return found


def main_text(page: str) -> str:
    """The article of a page as one string, its blocks joined by blanks; empty if there is none."""
    runs = text_runs(page_lines(page))
    if not runs:
        return ""
    lines = [line for _, run in runs for line in run]
    marked = [line for line in lines if line.element.marked]
    if 2 * sum(len(line.text) for line in marked) >= sum(len(line.text) for line in lines):
        return " ".join(line.text for line in marked)
    most, main = max(runs, key=lambda run: run[0])
    parents = {id(line.element.around()) for line in main}
    return " ".join(line.text for largest, run in runs for line in run
                    if largest >= DENSE * most or id(line.element.around()) in parents)


def extract_main_text(pages: DataFrame, into: str, *, page: str = "html") -> DataFrame:
    """``pages`` with a struct column ``into``: the main ``text`` and ``n_chars``, its code points.

    A null or empty page has an empty text.  Where marked articles hold most
    of the text, all of their blocks are kept however short; elsewhere the line
    lengths decide.
    """

    def start():
        def extract(found: list[bytes]) -> dict[str, list]:
            texts = [main_text(p.decode("utf-8", "replace")) for p in found]
            return {"text": texts, "n_chars": [len(t) for t in texts]}

        return extract

    return annotate(pages, page, into, [("text", pa.string()), ("n_chars", pa.int64())], start)
