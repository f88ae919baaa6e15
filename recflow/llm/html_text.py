"""Visible text of HTML pages, laid out as a reader sees it.

Tags are matched to a stack of open elements, closing those whose end tag HTML
lets authors leave out.  Hidden elements are skipped, everything else is kept:
blocks start new lines, headings and paragraphs stand apart, list items carry
their marks, and table cells line up in columns.  Padding never makes a text more
than a few times longer than its page, and the time grows with the page alone.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = set("title script style template noscript head iframe object canvas audio video datalist".split())
IN_HEAD = set("title meta link base script style template noscript".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset".split())
BLOCKS = SPACED | set("address article aside body center dd details dialog div dt fieldset figcaption "
                      "footer header hgroup hr html legend li main menu nav option section summary "
                      "caption".split())
# An opening tag ends the open elements named here, but not past the borders beside them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tr", "tbody", "thead", "tfoot", "caption"},
                                                  {"table"})),
    **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "option", "caption", "html", "body"},
                    ({"p"}, {"td", "th", "table", "li", "button", "object"})),
}
_CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")
TABLE_PARTS = ("tr", "tbody", "thead", "tfoot")
MOST_COLUMNS_SPANNED, MOST_ROWS_SPANNED = 1000, 65534  # as in the HTML standard
MOST_COLUMNS = 100  # cells further right follow the one before
WIDEST_COLUMN = 60  # longer cells run over into the next column
MOST_PADDING = 4  # times a table's own text; beyond it cells just follow one another
DEEPEST_INDENT = 20  # levels of lists
DEEPEST_TABLE = 20  # cells of tables further inside others are plain text


def _span(given: dict[str, str | None], name: str, most: int) -> int:
    """A cell's ``colspan`` or ``rowspan``; one if it is missing or no number."""
    text = given.get(name) or ""
    return min(int(text), most) if re.fullmatch("[0-9]{1,9}", text) else 1


class _Flow:
    """Text with white space collapsed and blank lines between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0  # line feeds due before the next text
        self.space = False
        self.mark = ""  # of a list item that has no text yet

    def write(self, text: str, indent: str, keep: bool = False) -> None:
        if not keep:
            space = _SPACE.match(text) is not None
            body = _SPACE.sub(" ", text).strip(" ")
            self.space |= space
            if not body:
                return
        else:
            body, space = text, False
        if self.breaks or not self.parts:
            # An item's mark stands in the indent of its own text.
            start = indent[:-2] + self.mark if self.mark else indent
            self.parts.append("\n" * self.breaks * bool(self.parts) + start)
            self.mark = ""
        elif self.space and not keep:
            self.parts.append(" ")
        self.parts.append(body.replace("\n", "\n" + indent) if keep else body)
        self.breaks, self.space = 0, not keep and _SPACE.fullmatch(text[-1]) is not None

    def line(self, feeds: int) -> None:
        self.breaks, self.space = max(self.breaks, feeds), False

    def text(self) -> str:
        return "".join(self.parts)


class _Table:
    def __init__(self):
        self.rows: list[list[tuple[int, str]]] = []  # column and text of each cell
        self.next = 0  # the first column right of the row's last cell
        self.covered = [-1] * MOST_COLUMNS  # the last row that a cell above reaches, by column

    def start_row(self) -> None:
        self.rows.append([])
        self.next = 0

    def end_group(self) -> None:
        """No cell reaches out of its group of rows."""
        self.covered = [-1] * MOST_COLUMNS

    def add(self, text: str, across: int, down: int) -> None:
        if not self.rows:
            self.start_row()
        row = len(self.rows) - 1
        while self.next < MOST_COLUMNS and self.covered[self.next] >= row:
            self.next += 1
        if text := _SPACE.sub(" ", text).strip(" "):
            self.rows[-1].append((self.next, text))
        last = row + (down or MOST_ROWS_SPANNED) - 1
        for column in range(self.next, min(self.next + across, MOST_COLUMNS)):
            self.covered[column] = max(self.covered[column], last)
        self.next += across

    def lines(self) -> list[str]:
        widths = [0] * MOST_COLUMNS
        for row in self.rows:
            for column, cell in row:
                if column < MOST_COLUMNS and len(cell) <= WIDEST_COLUMN:
                    widths[column] = max(widths[column], len(cell))
        starts = [0]
        for width in widths:
            starts.append(starts[-1] + (width and width + 2))
        text = sum(len(cell) + 2 for row in self.rows for _, cell in row)
        aligned = sum(starts[min(row[-1][0], MOST_COLUMNS)] for row in self.rows if row) <= MOST_PADDING * text
        lines = []
        for row in filter(None, self.rows):
            parts, length = [], 0
            for column, cell in row:
                start = starts[min(column, MOST_COLUMNS)] if aligned else 0
                gap = max(start - length, 2 if parts else 0)
                parts.append(" " * gap + cell)
                length += gap + len(cell)
            lines.append("".join(parts))
        return lines


class PageRenderer(HTMLParser):
    """Feeds on one page; :meth:`result` gives its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements
        self.concealed = 0  # how many open elements hide their content
        self.hides: list[bool] = []
        self.flows = [_Flow()]  # the page's, then one for every open table cell
        self.tables: list[_Table] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []  # the next number, or none for bullets

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of ``tags``, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _flat(self, tag: str) -> bool:
        """Whether ``tag`` belongs to a table too deep inside others to be laid out."""
        return tag in ("table", "tr", "td", "th") and len(self.places["table"]) > DEEPEST_TABLE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.places["head"]:
            self._close_to(self.places["head"][0])
        if tag in ENDS:
            ended, borders = ENDS[tag]
            while (at := self._last(ended)) > self._last(borders):
                self._close_to(at)
                if tag not in TABLE_PARTS:
                    break
        flow = self.flows[-1]
        if tag == "br" and not self.concealed:
            flow.breaks, flow.space = flow.breaks + 1 if flow.parts else 0, False
        if tag in BLOCKS and not self.concealed:
            nested = tag in ("ul", "ol") and self.lists
            flow.line(2 if tag in SPACED and not nested and not flow.mark else 1)
        if tag in VOID:
            return
        given = dict(attrs)
        hides = (tag in HIDDEN or "hidden" in given
                 or bool(_CONCEALED.search(given.get("style") or "")))
        self.places[tag].append(len(self.open))
        self.open.append(tag)
        self.hides.append(hides)
        self.concealed += hides
        if self.concealed:
            return
        if self._flat(tag):
            flow.space = True
        elif tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].start_row()
        elif tag in ("td", "th") and self.tables:
            self.spans.append((max(_span(given, "colspan", MOST_COLUMNS_SPANNED), 1),
                               _span(given, "rowspan", MOST_ROWS_SPANNED)))
            self.flows.append(_Flow())

    def handle_endtag(self, tag: str) -> None:
        at = self._last([tag])
        # An end tag does not reach out of its table cell.
        if at >= 0 and (tag in (*TABLE_PARTS, "table", "body", "html") or at >= self._last(("td", "th", "table"))):
            self._close_to(at)

    def _close_to(self, at: int) -> None:
        while len(self.open) > at:
            tag, hid = self.open.pop(), self.hides.pop()
            flat = self._flat(tag)
            self.places[tag].pop()
            if self.concealed:
                self.concealed -= hid
                continue
            if flat:
                self.flows[-1].space = True
            elif tag in ("ul", "ol", "menu"):
                self.lists.pop()
            elif tag == "li":
                self.flows[-1].mark = ""
            elif tag in ("td", "th") and len(self.flows) > 1:
                self.tables[-1].add(self.flows.pop().text(), *self.spans.pop())
            elif tag in ("tbody", "thead", "tfoot") and self.tables:
                self.tables[-1].end_group()
            elif tag == "table":
                for line in self.tables.pop().lines():
                    self.flows[-1].write(line, self._indent(), keep=True)
                    self.flows[-1].line(1)
            if tag in BLOCKS:
                self.flows[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def _indent(self) -> str:
        return "  " * min(len(self.lists), DEEPEST_INDENT)

    def handle_data(self, data: str) -> None:
        if not self.concealed:
            self.flows[-1].write(data, self._indent(), keep=bool(self.places["pre"]))

    def result(self) -> str:
        self.close()
        self._close_to(0)
        return self.flows[0].text().strip("\n")


def page_text(html: str | None) -> str:
    """Visible text of one page; null and empty pages give an empty text."""
    if not html:
        return ""
    renderer = PageRenderer()
    renderer.feed(html)
    return renderer.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``text`` and ``n_chars`` of every row; only ``html`` is read besides.

    Rows are rendered one by one, so repeated ones agree.
    """
    @F.pandas_udf("string")
    def render(html: pd.Series) -> pd.Series:
        return html.map(page_text, na_action=None)

    return (pages.select("page_id", render("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every page of ``pages``."""
    return extract_text(spark.read.parquet(os.path.join(tables, "pages.parquet")))
