"""Reads the data rows of a squad-site page: the one per-row Python helper.

A page lists its clubs or players as ``tr`` elements with class ``even`` or
``odd`` inside the first ``div`` with class ``responsive-table``. For each
such row this helper returns its text tokens (text nodes in document order,
entities decoded, stripped, blanks dropped) and the few attributes the roster
needs. Plainly written tags and text are recognised by one pattern; anything
else goes to the standard library's tolerant ``html.parser``.
Only a stack of open tags is kept, so the reader copes with the site's
ordinary HTML (``&nbsp;``, unclosed void elements, nested tables inside a row).

Spark calls it from ``operators.extract.parse_pages`` once per page inside
a ``mapInArrow`` task; nothing else about the pages is done
in Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
# Elements whose text is not page text.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template"])

TABLE_CLASS = "responsive-table"
ROW_CLASSES = ("even", "odd")
FLAG_CLASS = "flaggenrahmen"
PROFILE_CLASS = "spielprofil_tooltip"
PICTURE_CLASS = "bilderrahmen-fixed"

# Elements whose content is text of their own kind.
_TEXT_ELEMENT = "(?:script|style|textarea|title|iframe|noembed|noframes|noscript|xmp|plaintext)"
# Text, an end tag, or a start tag whose attributes are quoted and hold no entities.
PLAIN = re.compile(
    r"""([^<]+)|</([a-z][a-z0-9]*)>"""
    rf"""|<(?!{_TEXT_ELEMENT}[ \n/>])([a-z][a-z0-9]*)((?:[ \n]+[a-z][a-z0-9-]*(?:="[^"&]*")?)*)[ \n]*(/?)>"""
)
# What else can be read by itself: start tags with any proper attributes, comments, scripts and the like.
_ATTRIBUTES = r"""(?:[ \n]+[a-zA-Z][a-zA-Z0-9:_-]*(?:="[^"]*"|='[^']*'|=[^ \n"'=<>`/]+(?=[ \n>]))?)*[ \n]*"""
WHOLE = re.compile(
    rf"""<!--[^<>]*-->|<![dD][oO][cC][tT][yY][pP][eE] [a-zA-Z]+>|<(script|style|title){_ATTRIBUTES}>[^<]*</\1>"""
    rf"""|<(?!(?i:{_TEXT_ELEMENT})[ \n/>])[a-zA-Z][a-zA-Z0-9]*{_ATTRIBUTES}/?>"""
)
ATTRIBUTE = re.compile(r"""([a-z][a-z0-9-]*)(?:="([^"]*)")?""")
# The only elements whose attributes matter.
READ_ELEMENTS = frozenset(["div", "tr", "a", "img"])


@dataclass
class PageRow:
    """One data row of a page, in document order."""

    row_class: str
    tokens: list[str] = field(default_factory=list)
    flag_titles: list[str | None] = field(default_factory=list)
    flag_srcs: list[str | None] = field(default_factory=list)
    profile_id: str | None = None
    picture_src: str | None = None
    first_link: str | None = None
    _first_td_depth: int | None = None
    _seen: set[str] = field(default_factory=set)

    def _is_first(self, what: str) -> bool:
        """Whether this is the row's first element of its kind, with or without the wanted attribute."""
        first = what not in self._seen
        self._seen.add(what)
        return first


def _classes(attrs: list[tuple[str, str | None]]) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


def _attr(attrs: list[tuple[str, str | None]], key: str) -> str | None:
    for name, value in attrs:
        if name == key:
            return value
    return None


class _RowReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.has_table = False
        self.region_depth: int | None = None
        self.region_open = False
        self.row: PageRow | None = None
        self.row_depth = 0
        self.rows: list[PageRow] = []
        self.text: list[str] = []

    # Tag bookkeeping

    def _close_to(self, depth: int) -> None:
        del self.stack[depth:]
        self._after_pop()

    def _after_pop(self) -> None:
        depth = len(self.stack)
        if self.row is not None:
            if self.row._first_td_depth is not None and depth <= self.row._first_td_depth:
                self.row._first_td_depth = None
            if depth <= self.row_depth:
                self.rows.append(self.row)
                self.row = None
        if self.region_open and self.region_depth is not None and depth <= self.region_depth:
            self.region_open = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        self._start(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        self._start(tag, attrs)

    def _start(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = _classes(attrs)
        if tag == "div" and not self.has_table and TABLE_CLASS in classes:
            self.has_table = True
            self.region_open = True
            self.region_depth = len(self.stack)
            return
        if tag == "tr" and self.row is not None:
            # A row starting while another is open: nested inside the open
            # row's own table it is part of that row, otherwise it closes it.
            if "table" not in self.stack[self.row_depth + 1 :]:
                self._close_to(self.row_depth)
        if tag == "tr" and self.region_open and self.row is None:
            kind = next((c for c in classes if c in ROW_CLASSES), None)
            if kind is not None:
                self.row = PageRow(row_class=kind)
                self.row_depth = len(self.stack)
                return
        row = self.row
        if row is None:
            return
        if tag == "td" and row._is_first("cell"):
            row._first_td_depth = len(self.stack)
        elif tag == "a":
            if row._first_td_depth is not None and row._is_first("link"):
                row.first_link = _attr(attrs, "href")
            if PROFILE_CLASS in classes and row._is_first("profile"):
                row.profile_id = _attr(attrs, "id")
        elif tag == "img":
            if FLAG_CLASS in classes:
                row.flag_titles.append(_attr(attrs, "title"))
                row.flag_srcs.append(_attr(attrs, "src"))
            if PICTURE_CLASS in classes and row._is_first("picture"):
                row.picture_src = _attr(attrs, "src")

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_to(i)
                return

    def handle_data(self, data: str) -> None:
        if self.row is None or (self.stack and self.stack[-1] in NON_TEXT_ELEMENTS):
            return
        self.text.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def _end_text(self) -> None:
        """Add the text since the last tag or comment as one token; a stray ``<`` doesn't divide it."""
        text = "".join(self.text).strip()
        self.text.clear()
        if text and self.row is not None:
            self.row.tokens.append(text)

    def read(self, html: str) -> None:
        """Take in a whole page, as :meth:`feed` would."""
        at = 0
        while at < len(html):
            plain = PLAIN.match(html, at)
            if plain is None:
                at = self._feed_odd(html, at)
                continue
            at = plain.end()
            text, end, tag, attributes, closed = plain.groups()
            if text is not None:
                if self.row is not None:
                    self.handle_data(unescape(text))
            elif end is not None:
                self.handle_endtag(end)
            else:
                # A value that is missing differs from one that is empty.
                attrs = [(m[1], m[2]) for m in ATTRIBUTE.finditer(attributes)] if tag in READ_ELEMENTS else []
                (self.handle_startendtag if closed else self.handle_starttag)(tag, attrs)

    def _feed_odd(self, html: str, at: int) -> int:
        """Feed the parser with the tag, comment or element at ``at``, or with all that is left if it has no clear end; return where it ends."""
        whole = WHOLE.match(html, at)
        end = whole.end() if whole else len(html)
        self.feed(html[at:end])
        if self.rawdata or self.cdata_elem is not None:
            self.feed(html[end:])
            return len(html)
        return end

    def finish(self) -> None:
        self.close()
        self._end_text()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None


def read_rows(html: str) -> tuple[bool, list[PageRow]]:
    """``(has_table, rows)`` of a page; rows are ordered even rows first, then odd rows."""
    reader = _RowReader()
    reader.read(html)
    reader.finish()
    ordered = [r for r in reader.rows if r.row_class == "even"] + [r for r in reader.rows if r.row_class == "odd"]
    return reader.has_table, ordered
