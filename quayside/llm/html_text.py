"""Visible text of web pages, laid out as a browser would.

Pages are parsed leniently: end tags that HTML lets authors leave out are
implied, stray ones ignored. What a browser hides (scripts, styles, the head,
``hidden`` elements and ``display: none``) is left out, everything else kept.
Blocks start on new lines, paragraphs and headings stand apart, lists keep
their markers and nesting, ``pre`` and ``textarea`` keep their spacing, and the
cells of a table are padded so that its columns line up.

Defined results: null and empty pages give an empty text. Elements may be
nested to any depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.common import map_batches
from quayside.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = frozenset("head script style template noscript title datalist iframe object audio video "
                      "canvas".split())
INVISIBLE_IN_SVG = frozenset("defs desc metadata symbol".split())
# Anything else that stands in a head, text too, ends it: authors may omit </head> and <body>.
HEAD_TAGS = frozenset("html head title base basefont bgsound link meta noframes noscript script style "
                      "template".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form "
    "header html legend li main menu nav optgroup option section summary tbody td text textarea tfoot th "
    "thead tr".split())
# A start tag ends open elements of these kinds, up to the nearest element that bounds them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "tfoot", "thead", "html", "body", "option", "optgroup",
                           "text", "textarea"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Canvas:
    """Lines of text under construction; a table cell has a canvas of its own."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0  # line breaks owed before the next text
        self.prefix = ""  # list marker owed to the next text
        self.indent = ""

    def text(self, words: str) -> None:
        if self.line.endswith(" ") or not self.line:
            words = words.lstrip(" ")
        if not words:
            return
        if not self.line:
            if self.lines and self.gap > 1:
                self.lines.append("")
            self.line = self.prefix or self.indent
            self.gap, self.prefix = 0, ""
        self.line += words

    def end_line(self, gap: int = 1) -> None:
        if self.line:
            self.lines.append(self.line.rstrip(" "))
            self.line = ""
        self.gap = max(self.gap, gap)

    def verbatim(self, lines: list[str]) -> None:
        for line in lines:
            if line.strip():
                self.text("\0")
                self.line = self.line[:-1] + line
                self.end_line()
            elif self.lines and self.lines[-1]:
                self.lines.append("")

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


class _Page(HTMLParser):
    """Keeps the path of open elements and draws text as the elements end."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, bool]] = []  # tag, hidden
        self.open: Counter[str] = Counter()  # how often each tag is in the path
        self.typed: list[str] = []  # content of the open textarea
        self.canvases = [_Canvas()]
        self.tables: list[list[list[str]]] = []  # rows of cell texts of each open table
        self.lists: list[list] = []  # [tag, next number, indent outside]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["textarea"]:  # holds no elements, so a tag in it is text
            self.handle_data(self.get_starttag_text() or "")
            return
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in IMPLIED_END:
            self._end_open(*IMPLIED_END[tag])
        if tag in ENDS_PARAGRAPH:
            self._end_open({"p"}, {"table", "td", "th", "li", "div", "article", "section", "body"})
        given = dict(attrs)
        hidden = (bool(self.path) and self.path[-1][1] or tag in INVISIBLE or "hidden" in given
                  or tag in INVISIBLE_IN_SVG and self.open["svg"] > 0
                  or bool(_HIDDEN_STYLE.search(given.get("style") or "")))
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                self.canvases[-1].end_line(1 if tag == "br" else 2)
            return
        self.path.append((tag, hidden))
        self.open[tag] += 1
        if not hidden:
            self._open(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open["svg"] and self.path[-1][0] == tag:  # only there does "/>" end an element
            self._close_to(len(self.path) - 1)

    def handle_comment(self, data: str) -> None:
        if self.open["textarea"]:
            self.handle_data(f"<!--{data}-->")

    def handle_endtag(self, tag: str) -> None:
        if self.open["textarea"] and tag != "textarea":
            self.handle_data(f"</{tag}>")
            return
        # A cell keeps end tags of elements outside its table from ending it.
        bounds = {"table"} if tag not in ("table", "body", "html") else set()
        self._end_open({tag}, bounds, once=True)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if self.path and self.path[-1][1]:
            return
        if self.open["textarea"]:
            self.typed.append(data)
            return
        canvas = self.canvases[-1]
        if self.open["pre"]:
            canvas.verbatim(data.expandtabs().splitlines())
        else:
            canvas.text(_SPACE.sub(" ", data))

    def _end_head(self) -> None:
        """End the head if it is the innermost open element."""
        if self.path and self.path[-1][0] == "head":
            self._end_open({"head"}, {"html"})

    def _end_open(self, tags: set[str], bounds: set[str], once: bool = False) -> None:
        """Close everything down to the outermost open element of ``tags`` within ``bounds``."""
        if not any(self.open[tag] for tag in tags):
            return
        found = None
        for depth in range(len(self.path) - 1, -1, -1):
            if self.path[depth][0] in tags:
                found = depth
                if once:
                    break
            elif self.path[depth][0] in bounds:
                break
        if found is not None:
            self._close_to(found)

    def _close_to(self, depth: int) -> None:
        while len(self.path) > depth:
            tag, hidden = self.path.pop()
            self.open[tag] -= 1
            if not hidden:
                self._finish(tag)

    def _open(self, tag: str) -> None:
        canvas = self.canvases[-1]
        if tag in BLOCKS:
            canvas.end_line(2 if tag in PARAGRAPHS and not (self.lists and tag in ("ul", "ol")) else 1)
        if tag in ("ul", "ol"):
            self.lists.append([tag, 1, canvas.indent])
        elif tag == "li":
            kind, number, outside = self.lists[-1] if self.lists else ("ul", 1, canvas.indent)
            marker = f"{number}. " if kind == "ol" else "- "
            if self.lists:
                self.lists[-1][1] += 1
            canvas.prefix, canvas.indent = outside + marker, outside + " " * len(marker)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.canvases.append(_Canvas())

    def _finish(self, tag: str) -> None:
        if tag in ("td", "th") and self.tables:
            cell = " ".join(line.strip() for line in self.canvases.pop().finished() if line)
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
            return
        canvas = self.canvases[-1]
        if tag == "textarea":
            canvas.verbatim("".join(self.typed).removeprefix("\n").expandtabs().splitlines())
            self.typed = []
        elif tag == "table":
            canvas.end_line(2)
            canvas.verbatim(_aligned(self.tables.pop()))
        elif tag in ("ul", "ol") and self.lists:
            canvas.indent = self.lists.pop()[2]
            canvas.prefix = ""
        if tag in BLOCKS:
            canvas.end_line(2 if tag in PARAGRAPHS and not (self.lists and tag in ("ul", "ol")) else 1)

    def finished(self) -> str:
        self.close()
        self._close_to(0)
        return "\n".join(self.canvases[0].finished()).strip("\n")


def _aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines, each cell padded to the width of its column."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], len(cell))
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
            for row in rows]


def visible_text(html: str | None) -> str:
    """The text a reader of the page sees, in its layout."""
    page = _Page()
    page.feed(html or "")
    return page.finished()


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())],
            ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of each page: page_id, url and text."""
    return map_batches(pages.select("page_id", "url", "html"), _extract,
                       "page_id long, url string, text string", "page-texts", rows=500)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page of a folder of tables."""
    return extract_text(read_table(spark, folder, "pages"))
