"""Render HTML pages as the text a reader sees, keeping the layout.

Tags are read leniently, as browsers do: a second ``<p>`` or ``<li>`` closes the first,
a bare ``<td>`` opens its row, and stray end tags are ignored. The resulting element
tree is walked once. Scripts, page heads and hidden elements are left out; paragraphs
and headings stand apart, list items get their marker and indentation, preformatted
text keeps its spaces, and the columns of a table line up.
"""

from __future__ import annotations

import html
import re
import textwrap
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: An attribute. A quote opens a value only straight after the equals sign; one that never closes is a plain character.
_ATTRIBUTE = r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*=[ \t\n\r\f]*("[^"]*"|'[^']*'|[^ \t\n\r\f>]*+))?+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[ \t\n\r\f/]++|{_ATTRIBUTE})*+)(?:>|\Z)""",
    re.S | re.X,
)
_SPACES = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_MATTERS = re.compile(r"hidden|style", re.I)
_NO_DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*([a-z]+)", re.I)
_WHOLE = re.compile(r"\s*(-?\d{1,9})")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset(
    "head script style title template noscript iframe noembed noframes datalist object canvas video audio".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer main nav address form fieldset legend li dt dd tr caption "
    "details summary figcaption option menu center".split()
)
#: What a start tag closes first, and the elements beyond which it closes nothing.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "td", "th", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "td", "th", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "td", "th", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"body"}),
}
#: Elements whose attributes matter for the layout.
MEASURED = frozenset("ol li td th dialog".split())
#: The most columns and rows that a cell can span, as HTML defines them.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Cells with others to their right are wrapped at this width.
WIDEST_CELL = 80
#: A cell beyond many empty columns is set apart by so many blanks at most.
WIDEST_GAP = 400
_PARAGRAPH_END = ({"p"}, {"td", "th", "table", "caption", "button", "object"})


def _values(attributes: str) -> dict[str, str]:
    """Attributes by lower-case name; of a repeated one the first counts."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTES.findall(attributes):
        values.setdefault(name.lower(), value[1:-1] if value[:1] in ('"', "'") and value[-1] == value[0] else value)
    return values


def _whole(values: dict[str, str], name: str, default: int) -> int:
    found = _WHOLE.match(values.get(name, ""))
    return int(found[1]) if found else default


class _Tree:
    """The open elements; yields the walk over the finished tree as it grows."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.count: Counter = Counter()

    def _pop(self) -> tuple[str, str, str]:
        tag = self.open.pop()
        self.count[tag] -= 1
        return ("leave", tag, "")

    def _close(self, tags: set[str], within: set[str]) -> Iterator[tuple[str, str, str]]:
        """Close up to the outermost of ``tags`` that no element of ``within`` shields."""
        if not any(self.count[tag] for tag in tags):
            return
        depth = None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k] in tags:
                depth = k
                break
            if self.open[k] in within:
                break
        while depth is not None and len(self.open) > depth:
            yield self._pop()

    def start(self, tag: str, attributes: str) -> Iterator[tuple[str, str, str]]:
        if tag in IMPLIED_ENDS:
            yield from self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            yield from self._close({"head"}, set())
        if tag in BLOCKS:
            yield from self._close(*_PARAGRAPH_END)
        if tag in ("td", "th") and self.count["table"] and self.open[-1] != "tr":
            yield from self.start("tr", "")
        yield ("enter", tag, attributes)
        self.open.append(tag)
        self.count[tag] += 1
        if tag in VOID:
            yield self._pop()

    def end(self, tag: str) -> Iterator[tuple[str, str, str]]:
        if tag in ("table", "html", "body"):
            shields = set()
        elif tag in ("td", "th", "tr", "thead", "tbody", "tfoot", "caption"):
            shields = {"table"}
        else:
            shields = {"table", "td", "th"}
        yield from self._close({tag}, shields)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        while self.open:
            yield self._pop()


def walk(page: str) -> Iterator[tuple[str, str, str]]:
    """Steps (``enter``, tag, attributes), (``text``, "", text) and (``leave``, tag, "")."""
    tree, at = _Tree(), 0
    while True:
        markup = _MARKUP.search(page, at)
        if markup is None or markup.start() > at:
            yield ("text", "", page[at : markup.start() if markup else len(page)])
        if markup is None:
            break
        at = markup.end()
        if markup["tag"] is None:
            continue
        tag = markup["tag"].lower()
        if markup["end"]:
            yield from tree.end(tag)
            continue
        yield from tree.start(tag, markup["attributes"])
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            stop = closing.start() if closing else len(page)
            yield ("text", "", page[at:stop])
            at = stop
    yield from tree.finish()


class _Lines:
    """Text being laid out: finished lines and the one being written."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.indent, self.marker = "", ""

    def add(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        if not self.words or self.words[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.words.append(text)

    def end_line(self) -> None:
        """Finish the line. The marker of a list item waits for the first line with text."""
        line = "".join(self.words).rstrip(" ")
        self.words = []
        if line:
            self.lines.append(self.indent + self.marker + line)
            self.marker = ""

    def end_marker(self) -> None:
        """Finish the line, and let a marker that found no text stand alone."""
        self.end_line()
        if self.marker:
            self.lines.append((self.indent + self.marker).rstrip(" "))
            self.marker = ""

    def space(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1] and not self.marker:
            self.lines.append("")

    def add_lines(self, lines: list[str]) -> None:
        self.end_marker()
        self.lines.extend(self.indent + line if line else "" for line in lines)

    def result(self) -> list[str]:
        self.end_marker()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _placed(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, list[str]]]]:
    """Each row as (column, lines), leaving out the columns that cells of earlier rows reach into."""
    taken: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    for number, row in enumerate(rows):
        taken = [span for span in taken if span[2] > number]
        column, k, placed, added = 0, 0, [], []
        for cell in row:
            while k < len(taken) and taken[k][0] <= column:
                column = max(column, taken[k][1])
                k += 1
            placed.append((column, cell.lines))
            if cell.rows > 1:
                if added and added[-1][1:] == (column, number + cell.rows):
                    added[-1] = (added[-1][0], column + cell.columns, number + cell.rows)
                else:
                    added.append((column, column + cell.columns, number + cell.rows))
            column += cell.columns
        if added:
            taken = sorted(taken + added)
        yield placed


def _aligned(rows: list[list[_Cell]]) -> list[str]:
    """Table rows as lines, each cell with all its lines within its column."""
    table, widths = [], {}
    for row in _placed(rows):
        filled = [(column, lines) for column, lines in row if lines]
        for k, (column, lines) in enumerate(filled[:-1]):
            if any(len(line) > WIDEST_CELL for line in lines):
                lines = [part for line in lines for part in _wrapped(line)]
                filled[k] = (column, lines)
            widths[column] = max(widths.get(column, 0), min(WIDEST_CELL, max(map(len, lines))))
        for column, _ in filled[-1:]:
            widths.setdefault(column, 0)
        table.append(filled)
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    out: list[str] = []
    for filled in table:
        height = max((len(lines) for _, lines in filled), default=0)
        texts: list[list[str]] = [[] for _ in range(height)]
        ends = [0] * height
        for column, lines in filled:
            for k, line in enumerate(lines):
                if line:
                    gap = min(WIDEST_GAP, max(starts[column] - ends[k], 2 if texts[k] else 0))
                    texts[k] += [" " * gap, line]
                    ends[k] = max(starts[column], ends[k]) + len(line)
        out.extend("".join(parts) for parts in texts)
    return out


def _wrapped(line: str) -> list[str]:
    return textwrap.wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False) or [""]


def render(page: str | None) -> str:
    """The visible text of one page; empty for a null or empty page."""
    out, outer = _Lines(), []  # ``outer``: layouts interrupted by a table cell
    tables: list[list[list[_Cell]]] = []
    lists: list[int | None] = []
    visibility = [(0, True)]  # depth of the elements that set it, and what they set
    hidden = depth = preformatted = 0
    for step, tag, value in walk(page or ""):
        if step == "text":
            if hidden or not visibility[-1][1]:
                continue
            text = html.unescape(value) if "&" in value else value
            if preformatted:
                first, *rest = text.split("\n")
                out.words.append(first)
                for line in rest:
                    out.lines.append(out.indent + "".join(out.words).rstrip())
                    out.words = [line]
            else:
                out.add(text)
            continue
        if step == "enter":
            depth += 1
            if hidden:
                continue
            values = _values(value) if value and (tag in MEASURED or _MATTERS.search(value)) else {}
            style = values.get("style", "")
            if tag in UNSEEN or "hidden" in values or _NO_DISPLAY.search(style) or (tag == "dialog" and "open" not in values):
                hidden = depth
                continue
            if style and (settings := _VISIBILITY.findall(style)):
                visibility.append((depth, settings[-1].lower() not in ("hidden", "collapse")))
            if tag in SPACED and not (tag in ("ul", "ol") and lists):
                out.space()
            elif tag in BLOCKS:
                out.end_line()
            if tag == "br":
                if out.words:
                    out.end_line()
                else:
                    out.space()
            elif tag in ("ul", "ol", "menu"):
                out.end_marker()
                lists.append(_whole(values, "start", 1) if tag == "ol" else None)
                out.indent = "  " * (len(lists) - 1)
            elif tag == "li":
                out.end_marker()
                number = lists[-1] if lists else None
                if number is not None:
                    number = _whole(values, "value", number)
                    lists[-1] = number + 1
                if visibility[-1][1]:
                    out.marker = "- " if number is None else f"{number}. "
            elif tag == "pre":
                out.end_marker()
                preformatted += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                columns = min(max(_whole(values, "colspan", 1), 1), MOST_COLUMNS)
                rows = min(_whole(values, "rowspan", 1), MOST_ROWS) or MOST_ROWS  # 0: down to the last row
                outer.append((out, lists, columns, rows))
                out, lists = _Lines(), []
            elif tag in ("td", "th"):
                out.add(" ")
            continue
        depth -= 1
        if hidden:
            hidden = 0 if depth < hidden else hidden
            continue
        if visibility[-1][0] > depth:
            visibility.pop()
        if tag in ("td", "th") and tables and outer:
            lines = out.result()
            out, lists, columns, rows = outer.pop()
            tables[-1][-1].append(_Cell(lines, columns, rows))
        elif tag == "table" and tables:
            out.add_lines(_aligned(tables.pop()))
        elif tag == "pre":
            preformatted -= 1
        elif tag == "li":
            out.end_marker()
        elif tag in ("ul", "ol", "menu") and lists:
            out.end_marker()
            lists.pop()
            out.indent = "  " * max(0, len(lists) - 1)
        if tag in SPACED and not (tag in ("ul", "ol") and lists):
            out.space()
        elif tag in BLOCKS:
            out.end_line()
    return "\n".join(out.result()).lstrip("\n")


@F.pandas_udf(StringType())
def _render_pages(pages: pd.Series) -> pd.Series:
    return pages.map(render)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of ``page`` as column ``text``, one row per row of ``pages``.

    A null, empty or invisible page gives empty text. Broken markup never fails: what is
    not a tag is text. Rows are rendered one by one, so repeated rows give equal texts
    and an empty table gives an empty result; other columns pass through, and an older
    column called ``text`` is replaced.
    """
    return pages.withColumn(text, _render_pages(F.col(page)))
