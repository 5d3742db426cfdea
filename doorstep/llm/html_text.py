"""The visible text of web pages, laid out as a reader sees it.

Tags build the page's tree with the end tags that HTML leaves out: a block ends
an open paragraph, an item ends the item before it, a cell ends its neighbour,
and whatever can't stand in the page's head ends it.  Text between the cells of a
table comes before the table.
Parts that a browser doesn't show are skipped: scripts, styles, the page's head,
and elements hidden by an attribute, an inline style or the page's own style sheets.
Of several rules the one that a browser prefers decides, and a visible part of an
invisible element is shown.  Rules that depend on more than the element's own name,
id and classes are left out.  Paragraphs keep their distance, lists their markers and
depth, and table cells line up in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: A selector of one element by name, id and classes, and what a rule says about its visibility.
SELECTOR = re.compile(r"(\*|[a-z][\w-]*)?((?:[.#][\w-]+)*)")
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?")
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
STYLE_SHEET = re.compile(r"<style\b([^>]*)>(.*?)(?:</style|\Z)", re.DOTALL | re.IGNORECASE)
MEDIA_BLOCK = re.compile(r"@media\b([^{};]*)\{", re.IGNORECASE)
BRACE = re.compile(r"[{}]")
#: Media queries that hold on every screen.
ANY_SCREEN = frozenset({"", "all", "screen", "only all", "only screen"})

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style title template iframe noembed noframes datalist object audio video canvas svg".split())
#: Start tags that leave the page's head open.
HEAD_PARTS = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside details div dd dt fieldset figcaption footer form header li main nav section summary tr "
    "caption thead tbody tfoot center option legend".split()
)
#: For a start tag, the open elements that it ends, and those that shield elements outside of them.
IMPLIED = {
    **{tag: (frozenset({"p"}), frozenset({"td", "th", "button", "table", "li"})) for tag in BLOCKS - {"html", "body", "option", "caption", "thead", "tbody", "tfoot", "tr"}},
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "table"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl", "table"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl", "table"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr", "caption"}), frozenset({"table"})),
    "body": (frozenset({"head"}), frozenset()),
    **{tag: (frozenset({"tr", "thead", "tbody", "tfoot", "caption"}), frozenset({"table"})) for tag in ("thead", "tbody", "tfoot")},
}
#: Columns with a wider cell than this are not padded.
WIDEST_COLUMN = 40


@dataclass
class Flow:
    """Lines of text that grow as elements are read; a blank line is only kept between others."""

    lines: list[str] = field(default_factory=list)
    open: list[str] = field(default_factory=list)
    gap: bool = False

    def text(self, text: str, verbatim: bool) -> None:
        if verbatim:
            first, *more = text.split("\n")
            self.open.append(first)
            for line in more:
                self.end_line(True)
                self.open.append(line)
        elif text:
            self.open.append(text)

    def end_line(self, verbatim: bool = False) -> None:
        joined = "".join(self.open)
        line = joined.rstrip() if verbatim else " ".join(joined.split())
        self.open.clear()
        if line or verbatim and self.lines:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def space(self) -> None:
        self.end_line()
        self.gap = True


@dataclass
class Element:
    """An open element; items, cells and quotes collect their content in a flow of their own.

    A hidden element has no place on the page, nor have its parts.  An invisible one
    keeps its place, and its parts may be visible.
    """

    tag: str
    hidden: bool
    invisible: bool
    verbatim: bool
    flow: Flow
    count: int = 0
    loose: bool = False
    rows: list[list[list[str]]] = field(default_factory=list)


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows as aligned lines; a cell with several lines makes its row's cells follow each other."""
    flat = [[c[0] if c else "" for c in row] for row in rows if all(len(c) <= 1 for c in row)]
    widths = [max(len(r[i]) for r in flat if i < len(r)) for i in range(max(map(len, flat), default=0))]
    widths = [w if w <= WIDEST_COLUMN else 0 for w in widths]
    out: list[str] = []
    for row in rows:
        if all(len(c) <= 1 for c in row):
            out.append("  ".join((c[0] if c else "").ljust(w) for c, w in zip(row, widths)).rstrip())
        else:
            out += [line for cell in row for line in cell]
    return out


class Page:
    """Reads a page from start to end and renders each element as it closes."""

    def __init__(self, html: str):
        self.flow = Flow()
        self.stack = [Element("", False, False, False, self.flow)]
        self.rules = _visibility_rules(_style_sheets(html))
        self._read(html)
        while len(self.stack) > 1:
            self._close()
        self.flow.end_line()

    def _read(self, html: str) -> None:
        at, pattern = 0, TAG
        while (mark := html.find("<", at)) >= 0:
            self._text(html[at:mark])
            if html.startswith("<!--", mark):
                end = html.find("-->", mark + 4)
                at = end + 3 if end >= 0 else len(html)
            elif html[mark + 1 : mark + 2] in ("!", "?"):
                end = html.find(">", mark)
                at = end + 1 if end >= 0 else len(html)
            elif not (html[mark + 1 : mark + 2].isalpha() or html[mark + 1 : mark + 2] == "/"):
                self._text("<")
                at = mark + 1
            else:
                tag = pattern.match(html, mark)
                if not tag and pattern is TAG:
                    pattern = LOOSE_TAG  # a quote is never closed, so quotes tell nothing from here on
                    tag = pattern.match(html, mark)
                if not tag:
                    end = html.find(">", mark)
                    at = end + 1 if end >= 0 else len(html)
                    continue
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self._end(name)
                elif name in RAW:
                    closing = re.compile(f"</{name}[\\s/>]", re.IGNORECASE).search(html, at)
                    end = closing.start() if closing else len(html)
                    self._start(name, tag[3])
                    self._text(html[at:end])
                    at = end
                else:
                    self._start(name, tag[3])
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if self.stack[-1].tag == "head" and text.strip():
            self._close()
        top = self.stack[-1]
        if not text or top.hidden or top.invisible:
            return
        if top.tag in TABLE_PARTS:
            if not text.strip():
                return
            next((e for e in reversed(self.stack) if e.tag == "table"), top).loose = True
        top.flow.text(unescape(text), top.verbatim)

    def _showing(self, tag: str, attributes: str) -> dict[str, str]:
        """The element's ``display`` and ``visibility``, where anything sets them."""
        if not attributes.strip() and not self.rules:
            return {}
        values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
        names = {"*", tag, *(f".{c}" for c in values.get("class", "").lower().split()), f"#{values.get('id', '').lower()}"}
        found = [(rank, name, value) for key in names for needed, rank, name, value in self.rules.get(key, ()) if needed <= names]
        found += [((bool(urgent), 1, 0, 0, 0, (0, i)), name, value) for i, (name, value, urgent) in enumerate(SHOWING.findall(values.get("style", "").lower()))]
        start = {"display": "none"} if "hidden" in values else {}
        return start | {name: value for _, name, value in sorted(found)}

    def _start(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "head" and tag not in HEAD_PARTS:
            self._close()
        ended, shields = IMPLIED.get(tag, (frozenset(), frozenset()))
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in ended:
                while len(self.stack) > depth:
                    self._close()
                if tag not in ("thead", "tbody", "tfoot"):
                    break
            elif self.stack[depth].tag in shields or ended == {"p"} and self.stack[depth].tag in BLOCKS:
                break
        parent = self.stack[-1]
        if tag == "br" and not parent.hidden:
            parent.flow.end_line()
        if tag in BLOCKS and not parent.hidden:
            parent.flow.space() if tag in SPACED and parent.tag != "li" else parent.flow.end_line()
        if tag in VOID:
            return
        showing = {} if parent.hidden else self._showing(tag, attributes)
        hidden = parent.hidden or tag in UNSEEN or showing.get("display") == "none"
        visibility = showing.get("visibility", "inherit")
        invisible = visibility in ("hidden", "collapse") or visibility == "inherit" and parent.invisible
        own = tag in ("li", "td", "th", "blockquote", "dd")
        self.stack.append(Element(tag, hidden, invisible, parent.verbatim or tag in ("pre", "textarea"), Flow() if own else parent.flow))

    def _end(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self._close()
                return
            if self.stack[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def _close(self) -> None:
        element = self.stack.pop()
        parent = self.stack[-1]
        if element.hidden:
            return
        if element.tag in BLOCKS or element.flow is not parent.flow:
            element.flow.end_line(element.verbatim and element.flow is parent.flow and bool(element.flow.open))
        if element.tag in ("td", "th"):
            table = next((e for e in reversed(self.stack) if e.tag == "table"), None)
            if table is None:
                parent.flow.add(element.flow.lines)
            else:
                row = next((e for e in reversed(self.stack) if e.tag in ("tr", "table")), table)
                if row is table or not row.count:
                    table.rows.append([])
                row.count += 1
                table.rows[-1].append(element.flow.lines)
        elif element.tag == "table":
            if any(cell for row in element.rows for cell in row) and (lines := _table(element.rows)):
                parent.flow.gap |= element.loose
                parent.flow.add(lines)
        elif element.flow is not parent.flow and element.flow.lines:
            mark = "  "
            if element.tag == "li":
                parent.count += 1
                mark = f"{parent.count}. " if parent.tag == "ol" else "- "
            first, *more = element.flow.lines
            parent.flow.add([mark + first, *(" " * len(mark) + line if line else "" for line in more)])
        if element.tag in SPACED and parent.tag != "li":
            parent.flow.gap = True


def _on_any_screen(media: str) -> bool:
    return any(" ".join(m.split()).lower() in ANY_SCREEN for m in media.split(","))


def _unconditional(sheet: str) -> str:
    """The style sheet without comments and without rules for print or for some screens only."""
    sheet, kept, at = CSS_COMMENT.sub(" ", sheet), [], 0
    while block := MEDIA_BLOCK.search(sheet, at):
        kept.append(sheet[at : block.start()])
        at, depth = block.end(), 0 if _on_any_screen(block[1]) else 1
        while depth:
            brace = BRACE.search(sheet, at)
            at = brace.end() if brace else len(sheet)
            depth = depth + (1 if brace[0] == "{" else -1) if brace else 0
    return "".join(kept) + sheet[at:]


def _style_sheets(html: str) -> str:
    """The rules of the page's own style sheets that apply on any screen."""
    sheets = []
    for attributes, sheet in STYLE_SHEET.findall(html):
        values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
        if _on_any_screen(values.get("media", "")):
            sheets.append(_unconditional(sheet))
    return "\n".join(sheets)


def _visibility_rules(sheet: str) -> dict[str, list[tuple]]:
    """Rules about visibility under one of the names that they need: (names, rank, property, value).

    The highest rank wins: urgent before others, then inline styles, ids, classes, names and the later rule.
    """
    rules: dict[str, list[tuple]] = {}
    for order, block in enumerate(sheet.lower().split("}")):
        *_, selectors, body = ["", *block.split("{")]
        for i, (name, value, urgent) in enumerate(SHOWING.findall(body) if selectors else ()):
            for selector in selectors.rpartition(";")[2].split(","):
                parts = SELECTOR.fullmatch(selector.strip())
                if not parts or not parts[0]:
                    continue
                marks = re.findall(r"[.#][^.#]+", parts[2])
                ids = sum(m[0] == "#" for m in marks)
                rank = (bool(urgent), 0, ids, len(marks) - ids, parts[1] not in (None, "*"), (order, i))
                needed = frozenset(marks + ([parts[1]] if parts[1] else []))
                rules.setdefault(marks[0] if marks else parts[1], []).append((needed, rank, name, value))
    return rules


def visible_text(html: str | None) -> str:
    """The page's visible text; empty for null and for pages that show none."""
    return "\n".join(Page(html).flow.lines) if html else ""


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows and columns of ``pages``, with the page source replaced by a column ``text`` of its visible text."""

    @F.pandas_udf("string")
    def render(sources: pd.Series) -> pd.Series:
        return sources.map(visible_text)

    return pages.withColumn("text", render(F.col(html))).drop(*({html} - {"text"}))
