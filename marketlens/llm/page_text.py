"""The visible text of web pages, laid out as a reader sees it.

Markup is built into a tree first, closing the tags that HTML lets authors
leave out.  The tree is then rendered: invisible elements vanish, blocks stand
on lines of their own with blank lines where a browser leaves a gap, list items
get markers and indentation, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "aside", "header", "footer", "nav", "main", "address", "form",
                   "fieldset", "details", "summary", "li", "dt", "dd", "figcaption", "caption", "tr", "option", "center"}
#: Start tags that end an open element: the elements they end, and those that shield it from outside.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Elements that a page's head may hold, and those whose content says nothing about where the head ends.
HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "style", "script", "noscript", "noframes", "template"}
HEAD_SHIELDS = {"title", "noscript", "noframes", "template"}
#: Elements that a browser looks through when it puts rows and cells together.
SEE_THROUGH = {"thead", "tbody", "tfoot", "colgroup", "form"}
SHIELDS = {"table", "td", "th", "button", "object"}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
#: Cells are padded to the widest of their column, but never beyond this width.
COLUMN_WIDTH = 40
#: The most columns and rows that browsers let a cell span.
MOST_ACROSS, MOST_DOWN = 1000, 65534


class Node:
    """An element: its tag, its children (nodes and strings) and whether a reader sees it.

    ``across`` and ``down`` are the columns and rows that a cell spans; ``lines`` holds a table once it is laid out.
    """

    __slots__ = ("across", "children", "down", "lines", "start", "tag", "visible")

    def __init__(self, tag: str, visible: bool = True, start: int = 1, across: int = 1, down: int = 1):
        self.tag, self.visible, self.start, self.children = tag, visible, start, []
        self.across, self.down, self.lines = across, down, None


def _spanned(value: str | None, most: int, zero: int) -> int:
    """How many columns or rows a cell's attribute asks for; ``zero`` is what 0 stands for."""
    value = (value or "").strip()
    return min(int(value) or zero, most) if re.fullmatch(r"[0-9]{1,9}", value) else 1


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing elements whose end tags are implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}
        self.tables: list[Node] = []

    def _innermost(self, tags: set[str]) -> int:
        """Where in ``open`` the innermost element with one of these tags stands; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _cut(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        for node in self.open[place:]:
            self.places[node.tag].pop()
        del self.open[place:]

    def _close(self, tags: set[str], shields: set[str]) -> None:
        outer = self._innermost(tags)
        if outer > self._innermost(shields):
            while outer > 1 and self.open[outer - 1].tag in tags:
                outer -= 1
            self._cut(outer)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._close({"head"}, HEAD_SHIELDS)
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in BLOCKS:
            self._close({"p"}, SHIELDS)
        given = dict(attrs)
        hidden = tag in UNSEEN or "hidden" in given or HIDING.search(given.get("style") or "") \
            or tag == "input" and (given.get("type") or "").lower() == "hidden"
        first = given.get("start") or ""
        node = Node(tag, not hidden, int(first) if re.fullmatch(r"-?\d{1,9}", first) else 1,
                    _spanned(given.get("colspan"), MOST_ACROSS, 1), _spanned(given.get("rowspan"), MOST_DOWN, MOST_DOWN))
        self.open[-1].children.append(node)
        if tag == "table":
            self.tables.append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        place = self._innermost({tag})
        if place > (0 if tag in SHIELDS else self._innermost(SHIELDS)):
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._cut(len(self.open) - 1)
        self.open[-1].children.append(data)

    def unknown_decl(self, data: str) -> None:
        pass


class Layout:
    """Lines of text with collapsed white space, indentation and pending gaps."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent: list[str] = []
        self.marker = ""
        self.gap = False

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *rest = data.split("\n")
            self.line.append(first)
            for part in rest:
                self.end_line(force=True)
                self.line.append(part)
            return
        if data:
            self.line.append(re.sub(r"[ \t\n\r\f]+", " ", data))

    def end_line(self, force: bool = False, keep: bool = False) -> None:
        text = "".join(self.line)
        text = text.rstrip() if force else re.sub(r" {2,}", " ", text).strip() if not keep else text.rstrip()
        self.line = []
        if not text and not force:
            return
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        margin = "".join(self.indent)
        if self.marker:
            margin = margin[:-len(self.marker)] + self.marker
            self.marker = ""
        self.lines.append((margin + text).rstrip())


def _in_columns(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, str]]]:
    """``(first column, end column, text)`` of cells ``(text, across, down)``, which make room for those that reach down from above."""
    placed, above = [], []
    for row in rows:
        cells, reaching, column, k = [], [], 0, 0
        for text, across, down in row:
            while k < len(above) and above[k][0] <= column:
                column = max(column, above[k][1])
                k += 1
            cells.append((column, column + across, text))
            if down > 1 and reaching and reaching[-1][1:] == (column, down):
                reaching[-1] = (reaching[-1][0], column + across, down)
            elif down > 1:
                reaching.append((column, column + across, down))
            column += across
        placed.append(cells)
        above = sorted((a, b, left - 1) for a, b, left in above + reaching if left > 1)
    return placed


def _aligned(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines in which cells that begin in the same column stand below each other; rows without text vanish."""
    begins = sorted({first for row in rows for first, _, _ in row})
    spans = [[(bisect_left(begins, first), bisect_left(begins, end), text) for first, end, text in row] for row in rows]
    widths = [0] * len(begins)
    for row in spans:
        for first, end, text in row:
            if end == first + 1:
                widths[first] = max(widths[first], min(len(text), COLUMN_WIDTH))
    left = [0, *accumulate(w + 2 for w in widths)]
    lines = []
    for row in spans:
        parts, at = [], 0
        for first, end, text in row:
            parts.append(" " * (left[first] - left[at]) + text.ljust(left[end] - left[first] - 2))
            at = end
        if any(text for _, _, text in row):
            lines.append("  ".join(parts).rstrip())
    return lines


def _table_lines(table: Node) -> list[str]:
    """The rows of a table with their cells in columns, after what stands outside its cells, as in a browser."""
    rows, outside = [], Node("div")
    stack: list[tuple[Node | str, list[tuple[str, int, int]] | None]] = [(table, None)]
    while stack:
        node, row = stack.pop()
        if isinstance(node, str):
            outside.children.append(node)
        elif not node.visible:
            continue
        elif node is table or node.tag in SEE_THROUGH:
            stack.extend((child, row) for child in reversed(node.children))
        elif node.tag == "tr":
            rows.append([])
            stack.extend((child, rows[-1]) for child in reversed(node.children))
        elif node.tag in ("td", "th") and row is not None:
            row.append((" ".join(render(node).split()), node.across, node.down))
        elif node.tag in ("td", "th", "caption"):
            rows.append([(" ".join(render(node).split()), 1, 1)])
        else:
            outside.children.append(node)
    return [line for line in render(outside).split("\n") if line] + _aligned(_in_columns(rows))


def render(root: Node) -> str:
    """The visible text under a node whose inner tables are laid out."""
    out = Layout()
    stack: list[tuple] = [("in", root, False, 0)]
    while stack:
        step, node, keep, number = stack.pop()
        if isinstance(node, str):
            out.text(node, keep)
            continue
        tag = node.tag
        if step == "out":
            out.end_line(keep=keep)
            out.gap |= tag in SPACED
            if tag in ("li", "dd", "blockquote"):
                out.indent.pop()
                out.marker = ""
            continue
        if not node.visible:
            continue
        if tag == "br":
            out.end_line(force=bool(out.line))
            continue
        if tag in BLOCKS:
            out.end_line()
            out.gap |= tag in SPACED and not (tag in ("ul", "ol") and out.indent)
            if tag == "table" and node is not root:
                for line in node.lines:
                    out.line.append(line)
                    out.end_line(keep=True)
                out.gap = True
                continue
            if tag == "li":
                out.marker = f"{number}. " if number else "- "
                out.indent.append(" " * len(out.marker))
            elif tag in ("dd", "blockquote"):
                out.indent.append("  ")
            stack.append(("out", node, keep or tag == "pre", 0))
        elif tag in ("td", "th"):
            out.line.append(" ")
        count = node.start
        steps = []
        for child in node.children:
            at = 0
            if tag == "ol" and isinstance(child, Node) and child.tag == "li":
                at, count = count, count + 1
            steps.append(("in", child, keep or tag == "pre", at))
        stack.extend(reversed(steps))
    out.end_line()
    return "\n".join(out.lines)


def visible_text(html: str) -> str:
    """The text a reader of the page sees."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in reversed(builder.tables):  # inner tables first
        table.lines = _table_lines(table)
    return render(builder.root)


def _extractor():
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(v.as_py()) if v.is_valid else None for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return extract


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)`` per page; a null page has a null text, an empty or invisible one an empty text."""
    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(_extractor(), "id long, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).withColumnRenamed("id", "page_id")
