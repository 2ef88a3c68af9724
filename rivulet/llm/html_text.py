"""HTML extraction: the visible text of whole pages, laid out as a browser would.

A tree builder supplies the tags that HTML lets authors leave out; hidden parts are skipped;
blocks keep their spacing, lists their markers and table cells their columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+)))?")
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist"}
# Parts of a drawing that are not drawn themselves.
UNDRAWN = {"desc", "metadata", "defs", "symbol", "clippath", "mask", "marker", "pattern"}
# All that can stand in a head; any other tag, and text, ends it.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title", "head", "html"}
RAW = {"script", "style", "title", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks by the line breaks around them.
BLOCKS = dict.fromkeys(["p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote"], 2)
BLOCKS |= dict.fromkeys(["div", "article", "section", "header", "footer", "nav", "main", "aside", "form", "li", "dt", "dd", "address", "figure", "body", "html"], 1)
# An opening tag ends open ones of these kinds, unless one of the others lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDS |= {"td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "body": ({"head"}, set())}
ENDS |= {name: ({"p"}, {"table", "td", "th", "li"}) for name in BLOCKS if name not in ENDS}
ENDS |= {"option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option"}, {"select"})}
# Choices and a drawing's texts stand apart, but end no paragraph.
BLOCKS |= {"select": 1, "option": 1, "text": 1}
# An end tag reaches no open tag beyond these: a cell, a table or a list holds what it contains.
CELLS = {"td", "th", "caption", "table"}
REACH = dict.fromkeys(["td", "th", "tr", "thead", "tbody", "tfoot", "caption"], {"table"}) | {"table": set(), "li": {"ul", "ol"} | CELLS}
# The end tags of these close no block that was opened inside them.
INLINE = {"a", "abbr", "b", "big", "cite", "code", "em", "font", "i", "label", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "tt", "u"}
# The widest and tallest cells that browsers allow.
SPANS = {"colspan": 1000, "rowspan": 65534}


def read_attributes(attributes: str) -> dict[str, str]:
    """A tag's attributes by lower-case name; of a repeated name, the first counts."""
    given: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), unescape("".join(values)))
    return given


def whole(text: str | None, otherwise: int) -> int:
    """The whole number that an attribute's value begins with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(found[1]) if found else otherwise


def is_hidden(attributes: str) -> bool:
    """Whether a tag's attributes hide it: by the name ``hidden``, or by its own style."""
    if not re.search("hidden|none", attributes, re.I):
        return False
    given = read_attributes(attributes)
    rules = (rule.partition(":") for rule in given.get("style", "").lower().split(";"))
    style = {name.strip(): value.replace("!important", "").strip() for name, _, value in rules}
    return style.get("display", "none" if "hidden" in given else "") == "none" or style.get("visibility") == "hidden"


class Canvas:
    """Text under way: white space is collapsed, and line breaks wait until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False
        self.marker = ""  # of a list item whose text is still to come

    def write(self, text: str, plain: bool = True) -> None:
        words = " ".join(text.split()) if plain else text
        if not words:
            self.space |= bool(text)
            return
        if self.marker:
            self.parts.append(self.marker)
            self.marker = ""
        elif self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or (plain and text[0].isspace())):
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.space = 0, plain and text[-1].isspace()

    def stop(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def end_line(self) -> None:
        """A line break of the author's own; every further one leaves an empty line."""
        self.breaks, self.space = self.breaks + 1, False

    def begin_item(self, marker: str) -> None:
        """Start a list item: its first text, in whatever block, follows the marker on one line."""
        self.end_item()
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        self.marker, self.breaks, self.space = marker, 0, False

    def end_item(self) -> None:
        """Leave the marker of an item without text on a line of its own."""
        if self.marker:
            self.parts.append(self.marker.rstrip())
            self.marker, self.breaks, self.space = "", 1, False

    def text(self) -> str:
        return "".join(self.parts)


class OpenTags:
    """The tags that are open, with the places of each name, so that no look-up walks through them all."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, name: str) -> None:
        self.places.setdefault(name, []).append(len(self.names))
        if name in BLOCKS or name in CELLS:
            self.blocks.append(len(self.names))
        self.names.append(name)

    def last(self, names: set[str]) -> int:
        """Place of the innermost open tag of these names; -1 if none is open."""
        return max((places[-1] for name in names if (places := self.places.get(name))), default=-1)

    def close(self, place: int) -> Iterator[tuple[str, str, str]]:
        """Close all tags from a place on."""
        while len(self.names) > place:
            name = self.names.pop()
            self.places[name].pop()
            if self.blocks and self.blocks[-1] == len(self.names):
                self.blocks.pop()
            yield "close", name, ""

    def in_head(self) -> bool:
        return bool(self.names) and self.names[-1] == "head"


def build(html: str) -> Iterator[tuple[str, str, str]]:
    """The page's tree as events in order: ``open`` (tag, attributes), ``close`` (tag) and ``text``."""
    tags = OpenTags()
    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            if tags.in_head() and text.strip(" \t\n\f\r"):
                yield from tags.close(len(tags.names) - 1)
            yield "text", text, ""
        if found is None:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            fence = tags.last(REACH.get(name, CELLS))
            if name in INLINE and tags.blocks:
                fence = max(fence, tags.blocks[-1])
            place = tags.last({name})
            if place > fence:
                yield from tags.close(place)
            elif name == "br":  # browsers take this end tag for a line break
                yield from (("open", name, ""), ("close", name, ""))
            continue
        if tags.in_head() and name not in HEAD:
            yield from tags.close(len(tags.names) - 1)
        ended, fences = ENDS.get(name, (set(), set()))
        place = tags.last(ended)
        if place > tags.last(fences):
            yield from tags.close(place)
        if name in ("td", "th") and tags.last({"tr"}) <= tags.last({"table"}):
            tags.push("tr")
            yield "open", "tr", ""
        yield "open", name, found[3]
        if name in VOID or (found[3].endswith("/") and (name == "svg" or tags.places.get("svg"))):
            yield "close", name, ""
            continue
        tags.push(name)
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(html, at)
            stop = end.start() if end else len(html)
            yield "text", html[at:stop], ""
            at = stop
    yield from tags.close(0)


class Table:
    """A table under way: rows of (column, columns covered, text)."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, str]]] = []
        self.taken: dict[int, int] = {}  # columns that cells of earlier rows reach into, with the first row below them
        self.next = 0

    def add_row(self) -> None:
        self.rows.append([])
        self.next = 0

    def add_cell(self, text: str, attributes: str) -> None:
        """Put a cell into the row's next free columns."""
        if not self.rows:
            self.add_row()
        wide = tall = 1
        if "span" in attributes.lower():
            given = read_attributes(attributes)
            wide, tall = (min(max(whole(given.get(k), 1), 1), most) for k, most in SPANS.items())
        row = len(self.rows) - 1
        while self.taken.get(self.next, 0) > row:
            self.next += 1
        if tall > 1:
            self.taken |= dict.fromkeys(range(self.next, self.next + wide), row + tall)
        self.rows[-1].append((self.next, wide, text))
        self.next += wide

    def text(self) -> str:
        """The rows as lines; each column starts at one place, two spaces after the one before."""
        cells = [cell for row in self.rows for cell in row if cell[2]]
        ends: dict[int, list[tuple[int, int]]] = {}
        for column, wide, text in cells:
            ends.setdefault(column + wide, []).append((column, len(text) + 2))
        starts = [0]
        for column in range(1, max(ends, default=0) + 1):
            starts.append(max([starts[-1], *(starts[first] + size for first, size in ends.get(column, ()))]))
        lines = []
        for row in self.rows:
            line, width = [], 0
            for column, _, text in row:
                if text:
                    line.append(" " * (starts[column] - width) + text)
                    width = starts[column] + len(text)
            lines += ["".join(line)] if row else []
        return "\n".join(lines)


def render(html: str | None) -> str:
    """All visible text of a page; empty for null, empty and wholly hidden pages."""
    page = [Canvas()]
    tables: list[Table] = []
    cells: list[str] = []
    lists: list[int | None] = []
    hidden, pre, drawings = 0, 0, 0
    for event, name, attributes in build(html or ""):
        if event == "text":
            if not hidden:
                page[-1].write(unescape(name), plain=not pre)
        elif event == "open":
            if hidden or name in UNSEEN or (drawings and name in UNDRAWN) or is_hidden(attributes):
                hidden += 1
                continue
            drawings += name == "svg"
            if name in BLOCKS:
                page[-1].stop(1 if name in ("ul", "ol") and lists else BLOCKS[name])  # a list in a list has no margins
            pre += name == "pre"
            if name == "br":
                page[-1].end_line()
            elif name in ("ul", "ol"):
                lists.append(whole(read_attributes(attributes).get("start"), 1) if name == "ol" else None)
            elif name == "li":
                marker = "- "
                if lists and lists[-1] is not None:
                    number = whole(read_attributes(attributes).get("value"), lists[-1])
                    marker, lists[-1] = f"{number}. ", number + 1
                page[-1].begin_item("  " * (len(lists) - 1) + marker)
            elif name == "table":
                tables.append(Table())
            elif name == "tr" and tables:
                tables[-1].add_row()
            elif name in ("td", "th") and tables:
                page.append(Canvas())
                cells.append(attributes)
        elif hidden:
            hidden -= 1
        else:
            if name in ("td", "th") and cells:
                tables[-1].add_cell(" ".join(page.pop().text().split()), cells.pop())
            elif name == "table" and tables:
                page[-1].write(tables.pop().text(), plain=False)
            elif name in ("ul", "ol") and lists:
                lists.pop()
            elif name == "li":
                page[-1].end_item()
            pre -= name == "pre"
            drawings -= name == "svg"
            if name in BLOCKS:
                page[-1].stop(1 if name in ("ul", "ol") and lists else BLOCKS[name])
    return page[0].text()


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every page with its ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((render(x.as_py()) for x in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), texts], names=["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
