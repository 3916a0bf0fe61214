"""The visible text of web pages, laid out as a browser would show it.

Tags build a tree of open elements.  End tags that HTML lets authors leave out
are implied: a list item ends the one before it, a block ends a paragraph, and
a closing tag closes what is open inside it.  Elements that are never shown, or
are hidden by attribute or inline style, are dropped with all they hold.  Blocks
stand on lines of their own, list items have bullets or numbers, and the cells
of a table are aligned in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gustline.llm.storage import read_table

# Tags with quoted attribute values, comments and declarations; a quote never closed ends at the next >.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
# An attribute's name and its value, in double quotes, in single quotes or in none.
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]*)))?""")
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

# Elements whose content is never shown.
UNSEEN = frozenset("head title style script template noscript iframe object audio video canvas datalist desc metadata defs symbol".split())
# Of these, elements whose content is not markup, up to their own closing tag.
RAW = frozenset("title style script textarea iframe noscript".split())
# What a head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
# Tags that mean nothing outside a table.
IN_TABLE = frozenset("caption colgroup col tbody thead tfoot tr td th".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Blocks and the blank lines around them.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split(), 2)
BLOCKS |= dict.fromkeys("address article aside body caption dd details div dt figcaption footer form header hr html legend li main nav optgroup option section summary text tr".split(), 1)
# What an opening tag ends, if it is open, and the elements at which the search for it stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
} | dict.fromkeys(("tbody", "thead", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"}))
WIDEST = 60  # characters up to which a table cell pads its column


def hides(attributes: str) -> bool:
    """Whether a tag's attributes hide it: one named hidden, or an inline style."""
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "style" and HIDING.search(unescape("".join(values))):
            return True
    return False


@dataclass
class Element:
    """An open element. ``out`` takes its text and line breaks (numbers); inline elements share their parent's."""

    tag: str
    out: list
    hidden: bool = False
    items: int = 0
    rows: list = field(default_factory=list)


def _lines(out: list, preserved: bool = False) -> str:
    """Text pieces as lines: white space runs are one space, breaks side by side do not add up."""
    done, text, breaks = [], [], 0

    def flush() -> None:
        nonlocal breaks
        line = "".join(text) if preserved else SPACE.sub(" ", "".join(text)).strip(" ")
        text.clear()
        if line:
            done.append("\n" * breaks * bool(done) + line)
            breaks = 0

    for piece in out:
        if isinstance(piece, int):
            flush()
            breaks = max(breaks, piece)
        elif isinstance(piece, tuple):  # laid out already
            flush()
            if piece[0]:
                done.append("\n" * max(1, breaks) * bool(done) + piece[0])
                breaks = 0
        else:
            text.append(piece)
    flush()
    return "".join(done)


def _table(rows: list[list[str]]) -> str:
    """Rows of cells in columns two spaces apart; a cell may hold several lines."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths: dict[int, int] = {}
    for row in cells:
        for i, cell in enumerate(row):
            widths[i] = max([widths.get(i, 0), *(len(line) for line in cell if len(line) <= WIDEST)])
    lines = []
    for row in cells:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(part.ljust(widths[i]) for i, part in enumerate(parts)).rstrip())
    return "\n".join(line for line in lines if line)


class Page:
    """Builds the tree of open elements and lays out each element when it closes."""

    def __init__(self) -> None:
        self.open = [Element("", [])]

    def text(self, text: str) -> None:
        text = unescape(text)
        if self.open[-1].tag == "head" and text.strip(" \t\n\r\f"):
            self._close()
        if not self.open[-1].hidden:
            self.open[-1].out.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close()
        if tag in IN_TABLE and not self._nearest("table").tag:
            return
        if attributes.endswith("/") and self._nearest("svg").tag:  # only drawings have elements that close themselves
            return
        if tag in BLOCKS and tag != "body":
            self._end_open({"p"}, {"td", "th", "li", "div", "table", "svg", "select"})
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        top = self.open[-1]
        hidden = top.hidden or tag in UNSEEN or hides(attributes)
        if tag in EMPTY:
            if not hidden and tag in ("br", "hr"):
                top.out.append(1)
            return
        own = tag in ("li", "table", "td", "th", "pre", "textarea", "ul", "ol")
        if tag in BLOCKS and not hidden:
            top.out.append(self._space(tag))
        self.open.append(Element(tag, [] if own or hidden else top.out, hidden))
        if tag == "tr" and not hidden:
            self._nearest("table").rows.append([])

    def end(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].out.append(1)
        elif any(e.tag == tag for e in reversed(self.open)):
            while self._close() != tag:
                pass

    def close(self) -> str:
        while len(self.open) > 1:
            self._close()
        return _lines(self.open[0].out)

    def _space(self, tag: str) -> int:
        """Line breaks around a block; a list within a list item follows its text at once."""
        return 1 if tag in ("ul", "ol") and self.open[-1].tag == "li" else BLOCKS[tag]

    def _nearest(self, *tags: str) -> Element:
        """The innermost open element of these, or the page."""
        return next((e for e in reversed(self.open) if e.tag in tags), self.open[0])

    def _end_open(self, tags: set[str], stop: set[str]) -> None:
        for e in reversed(self.open):
            if e.tag in tags:
                while self._close() != e.tag:
                    pass
                return
            if e.tag in stop:
                return

    def _close(self) -> str:
        e = self.open.pop()
        if e.hidden:
            return e.tag
        out = self.open[-1].out
        if e.tag == "li":
            parent = self._nearest("ul", "ol")
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            body = _lines(e.out)
            out.append((mark + body.replace("\n", "\n" + " " * len(mark)) if body else "",))
        elif e.tag in ("td", "th"):
            table = self._nearest("table")
            if not table.rows:
                table.rows.append([])
            table.rows[-1].append(_lines(e.out))
        elif e.tag == "table":
            out.extend([(_lines(e.out),), (_table(e.rows),)])
        elif e.tag in ("pre", "textarea"):
            out.append((_lines(e.out, preserved=True).strip("\n"),))
        elif e.tag in ("ul", "ol"):
            out.append((_lines(e.out),))
        if e.tag in BLOCKS:
            out.append(self._space(e.tag))
        return e.tag


def render(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty one. Text without markup comes back as it would be shown."""
    html, page, at = html or "", Page(), 0
    while m := MARKUP.search(html, at):
        if m.start() > at:
            page.text(html[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            page.end(tag)
            continue
        page.start(tag, m[3] or m[6] or "")
        if tag in RAW and page.open[-1].tag == tag:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            begin, at = at, end.start() if end else len(html)
            page.text(html[begin:at])
    if at < len(html):
        page.text(html[at:])
    return page.close()


@F.pandas_udf(StringType())
def visible_text(html: pd.Series) -> pd.Series:
    """``render`` for a column."""
    return pd.Series([render(h) for h in html], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Pages (page_id, html) with their visible text and its length; rows stay as they are, repeated ones too."""
    return pages.select("page_id", visible_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_pages(read_table(spark, folder, "pages"))
