"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes the tags that HTML lets authors leave out, visibility
rules drop what a browser does not show, and the layout keeps blocks apart,
marks list items and lines up the cells of tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never shown.
UNSEEN = frozenset("head title script style template noscript iframe object svg math datalist audio video canvas".split())
#: May stand in a head; any other tag ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Stand on lines of their own; the first ones also have an empty line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body details dd div dt fieldset figcaption footer form header html li main nav section summary caption tr".split()
)
#: For a new tag, the open tags that it ends, and the tags beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")


class _Flow:
    """Text of one block context: lines, and the spacing due before the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def word(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks or " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def text(self) -> str:
        return "".join(self.parts)


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, and whether its content is shown
        self.flows = [_Flow()]
        self.lists: list[int | None] = []  # the next number of each open list; None for bullets
        self.tables: list[list[list[str]]] = []
        self.marker = ""
        self.code = False  # whether the open pre has shown text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(attrs)
        if tag not in IN_HEAD:
            self._end_head()
        self._imply_ends(tag)
        shown = self._shown() and tag not in UNSEEN and "hidden" not in given and not HIDING.search(given.get("style") or "")
        if tag not in VOID:
            self.open.append((tag, shown))
        if not shown:
            return
        if tag == "pre":
            self.code = False
        if tag == "br" and self._in_pre():
            self.handle_data("\n")
        elif tag == "br":
            self.flows[-1].breaks = min(self.flows[-1].breaks + 1, 2)
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.lists
            self.flows[-1].line(2 if tag in SPACED and not nested else 1)
        if tag in ("ul", "ol"):
            start = given.get("start") or ""
            self.lists.append((int(start) if start.isascii() and start.isdigit() and len(start) < 9 else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.marker = "  " * max(len(self.lists) - 1, 0) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
            self.flows.append(_Flow())  # the caption and stray text
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(_Flow())

    def _shown(self) -> bool:
        return not self.open or self.open[-1][1]

    def _in_pre(self) -> bool:
        return any(tag == "pre" for tag, _ in self.open)

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _imply_ends(self, tag: str) -> None:
        ends, beyond = ENDS.get(tag, ((), ()))
        if tag in BLOCKS:
            ends, beyond = {*ends, "p"}, {*beyond, "td", "th", "table"}
        if tag in ("td", "th", "tr", "li", "dt", "dd", "thead", "tbody", "tfoot"):
            beyond = set(beyond) - {"td", "th"}
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ends:
                self._close(at)
            elif self.open[at][0] in beyond:
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)
            if self.open[at][0] in ("td", "th", "table") and tag not in ("td", "th", "tr", "tbody", "thead", "tfoot", "table", "body", "html"):
                return None
        return None

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, shown = self.open.pop()
            if not shown:
                continue
            if tag in ("td", "th") and self.tables:
                cell = SPACE.sub(" ", self.flows.pop().text())
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append(cell)
            elif tag == "table":
                self._lay_out(self.tables.pop())
            elif tag in ("ul", "ol"):
                self.lists.pop()
                self.marker = ""
            elif tag == "pre":
                self.flows[-1].breaks = 0  # empty lines at its end
            if tag in BLOCKS:
                self.flows[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def _lay_out(self, rows: list[list[str]]) -> None:
        outside = self.flows.pop().text()
        flow = self.flows[-1]
        if outside:
            flow.word(outside)
            flow.line(1)
        widths = [max(len(r[i]) for r in rows if len(r) > i) for i in range(max(map(len, rows), default=0))]
        for row in rows:
            line = "  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip()
            if line:
                flow.word(line)
                flow.line(1)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if not self._shown():
            return
        flow = self.flows[-1]
        if self._in_pre():
            data = data.replace("\r\n", "\n").replace("\r", "\n")
            text = data.lstrip("\n")
            if self.code:
                flow.breaks += len(data) - len(text)
            if text:
                flow.word(text.rstrip("\n"))
                flow.breaks = len(text) - len(text.rstrip("\n"))
                self.code = True
            return
        text = SPACE.sub(" ", data)
        flow.space |= text.startswith(" ")
        if text.strip(" "):
            flow.word(self.marker + text.strip(" "))
            self.marker = ""
            flow.space = text.endswith(" ")


def visible_text(html: str | None) -> str | None:
    """The text a reader sees; null for null."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    page._close(0)
    return page.flows[0].text()


def render_pages(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the visible text of each page as column ``into``, replacing one of that name."""
    kept = pages.drop(into) if into != html else pages
    at = kept.columns.index(html)
    schema = kept.select("*", F.lit("").cast("string").alias(into)).schema if into != html else kept.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([visible_text(h) for h in batch.column(at).to_pylist()], pa.string())
            columns = [text if into == html and i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns + [text] * (into != html), [f.name for f in schema])

    for field in schema:
        field.nullable = True
    return kept.mapInArrow(run, schema)
