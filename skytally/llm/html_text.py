"""Render web pages as the text a reader sees.

A stack of open elements is kept as the tags arrive, with the closing tags that
HTML lets authors leave out put in. Each element hands its text to its parent
when it closes: blocks on lines of their own, list items behind their marks and
numbers, table cells padded to columns. What browsers hide is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import whole_text

#: Elements without content, elements never shown, and elements that start a line of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head script style template noscript title datalist iframe object audio video canvas defs desc metadata symbol".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody text "
    "textarea tfoot thead tr caption ul".split()
)
#: Elements that hold rows or cells. Other text in them stands above the table, as in browsers.
TABLE = frozenset("table tbody tfoot thead tr".split())
#: Blocks with a blank line above and below.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
#: A start tag closes an open element of these names, unless one of the second set stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class _Element:
    """An open element and what its closed children have left in it."""

    def __init__(self, tag: str, hidden: bool, pre: bool, start: int = 1):
        self.tag, self.hidden, self.pre, self.count = tag, hidden, pre, start
        self.lines: list[str] = []
        self.run: list[str] = []
        self.rows: list[list[str]] = []

    def end_line(self) -> None:
        text = "".join(self.run)
        self.run.clear()
        if not self.pre:
            text = "\n".join(_SPACE.sub(" ", line).strip(" ") for line in text.split("\v"))
        if text.strip():
            if self.tag not in TABLE:
                self.end_rows()
            self.lines.extend(text.strip("\n").split("\n"))

    def end_rows(self) -> None:
        if self.rows:
            widths = [max(map(len, column)) for column in _columns(self.rows)]
            self.lines += ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in self.rows]
            self.rows = []

    def gap(self) -> None:
        if self.lines and self.lines[-1]:
            self.lines.append("")


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("#page", False, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED:
            self._close_any(*IMPLIED[tag])
        elif tag in BLOCKS:
            self._close_any({"p"}, {"td", "th", "li", "div", "button", "table"})
        if tag == "body":
            self._close_any({"head"}, set())
        top, given = self.open[-1], dict(attrs)
        if tag in VOID:
            if tag == "br" and not top.hidden:
                top.run.append("\n" if top.pre else "\v")
            elif tag == "hr" and not top.hidden:
                top.end_line()
            return
        hidden = top.hidden or tag in HIDDEN or "hidden" in given or bool(_UNSEEN.search(given.get("style") or ""))
        hidden |= tag == "dialog" and "open" not in given
        hidden |= top.tag == "details" and top.count == 0 and tag != "summary"
        first = 0 if tag == "details" and "open" not in given else 1
        if tag == "ol" and re.fullmatch(r"-?\d{1,9}", given.get("start") or ""):
            first = int(given["start"])
        self.open.append(_Element(tag, hidden, top.pre or tag in ("pre", "textarea"), first))

    def handle_endtag(self, tag: str) -> None:
        limit = {"table"} if tag not in ("table", "body", "html") else set()
        self._close_any({tag}, limit - {tag})

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.hidden and not (top.tag == "details" and top.count == 0):
            top.run.append(data if top.pre else data.replace("\v", " "))

    def _close_any(self, tags: set[str], stops: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._close()
                return
            if self.open[depth].tag in stops:
                return

    def _close(self) -> None:
        done, top = self.open.pop(), self.open[-1]
        if done.hidden:
            return
        if done.tag not in BLOCKS and done.tag not in ("td", "th") and not done.lines and not done.rows:
            top.run.extend(done.run)
            return
        done.end_line()
        while done.lines and not done.lines[-1]:
            done.lines.pop()
        if done.tag in ("td", "th"):
            if top.tag not in TABLE:
                top.end_line()
            top.rows = top.rows or [[]]
            top.rows[-1].append(" ".join(line for line in done.lines if line))
            return
        if done.rows and done.tag != "table" and (done.tag in TABLE or top.tag in TABLE):
            top.end_line()
            if done.lines and top.tag not in TABLE:
                top.end_rows()
            top.lines += done.lines
            if top.tag == "tr" and top.rows:  # cells of one row, some of them inside another element
                top.rows[-1] += done.rows.pop(0)
            top.rows += done.rows
            return
        done.end_rows()
        if done.tag == "li":
            mark = "- "
            if top.tag == "ol":
                mark, top.count = f"{top.count}. ", top.count + 1
            rest = " " * len(mark)
            done.lines = [(rest if k else mark) + line if line else "" for k, line in enumerate(done.lines or [""])]
        top.end_line()
        if done.lines:
            if top.tag not in TABLE:
                top.end_rows()
            if done.tag in SPACED and top.tag != "li":
                top.gap()
            top.lines += done.lines
            if done.tag in SPACED and top.tag != "li":
                top.gap()

    def text(self) -> str:
        while len(self.open) > 1:
            self._close()
        self.open[0].end_line()
        self.open[0].end_rows()
        return "\n".join(self.open[0].lines).strip("\n")


def _columns(rows: list[list[str]]) -> list[list[str]]:
    """Cells by column; rows may differ in length."""
    columns: list[list[str]] = [[] for _ in range(max(map(len, rows)))]
    for row in rows:
        for column, cell in zip(columns, row):
            column.append(cell)
    return columns


def visible_text(html: str) -> str:
    """The visible text of one page. Broken markup is read as far as it makes sense."""
    page = _Page()
    page.feed(html)
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every row of ``pages`` (``page_id``, ``url``, ``html``), whole.

    A null or empty page gives an empty text. Repeated rows give the same text.
    Other columns are ignored.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["page_id", "url"]].astype({"page_id": "Int64"})
            yield out.assign(text=[visible_text(html) for html in batch["html"]])

    named = pages.select("page_id", "url", whole_text("html").alias("html"))
    return named.mapInPandas(render, "page_id long, url string, text string")
