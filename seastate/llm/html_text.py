"""Visible text of web pages, laid out as a reader sees it.

A page is read into open elements as a browser would: tags that authors leave
out are implied, and what is hidden stays out with all that it contains. Each
element that has a layout of its own (list item, table cell, preformatted text)
collects its content and hands it to the element around it when it closes, so
nesting of any depth needs no recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.batches import text_function

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = set("head script style template noscript iframe object audio video canvas datalist".split())
#: Parts of drawings and formulas that are not shown where they stand.
_UNSEEN_FOREIGN = set("title desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
#: What may stand in a head; anything else closes it.
_IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Block elements with the line breaks that set them apart: 1 for a new line, 2 for an empty one.
_BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption figure "
                        "footer form header html legend li main nav option section summary tr".split(), 1)
_BLOCKS |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 2)
#: A start tag closes the open elements on the left, up to the enclosing element on the right.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "td", "th", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
for _tag in _BLOCKS.keys() - {"html", "body"}:
    _closed, _within = _CLOSES.get(_tag, (set(), set()))
    _CLOSES[_tag] = _closed | {"p"}, (_within | {"table", "td", "th", "li", "button"}) - _closed - {"p"}
_BLOCKS |= {"text": 1, "foreignobject": 1}  # labels of a drawing, which close nothing
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Elements whose attributes always matter; others are read only where they may hide something.
_WITH_ATTRIBUTES = set("ol li td th details dialog".split())
_MAY_HIDE = re.compile(r"hidden|none|visibility", re.I)
_CELL_SCOPE = ("td", "th", "table")
_TABLE_PARTS = set("table tr tbody thead tfoot".split())
_SPACE = re.compile(r"[ \t\n\r\f]+")
_SPACES = ("\n", "  ", "\t", "\r", "\f")
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|[^<]+
    |<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?>[^"'>]+|"[^"]*"|'[^']*')*+)>
    |<(?P<end2>/?)(?P<tag2>[A-Za-z][^\s/>]*)[^>]*>|<""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: A slash at the end of a tag that belongs to an unquoted value.
_VALUE_SLASH = re.compile(r"""=\s*[^\s"'>]*/$""")
#: Elements whose content is no markup.
_RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}


class _Element:
    """An open element; ``content`` is shared with its parent unless it has its own layout.

    ``foreign`` elements are those of drawings and formulas, where ``/>`` closes a tag.
    What is ``hidden`` stays out with all inside it; an ``unseen`` element keeps its
    place and may hold visible ones. ``folded`` details show their summary only.
    """

    __slots__ = ("tag", "content", "hidden", "unseen", "folded", "rows", "number", "span", "pre", "foreign")

    def __init__(self, tag: str, content: list, hidden: bool, pre: bool, foreign: bool = False):
        self.tag, self.content, self.hidden, self.pre, self.foreign = tag, content, hidden, pre, foreign
        self.rows: list[list[tuple[str, int, int]]] = []
        self.unseen = self.folded = False
        self.number, self.span = 0, (1, 1)


def _collapsed(text: str) -> str:
    """Text with every run of white space as one space; most texts have no such run."""
    return _SPACE.sub(" ", text) if any(s in text for s in _SPACES) else text


def _lay_out(content: list) -> str:
    """Join text and line breaks (numbers): white space collapses, the widest break counts.

    A tuple holds lines that are laid out already.
    """
    out: list[str] = []
    breaks, space = 0, False
    for part in content:
        if isinstance(part, int):
            breaks, space = (breaks + 1 if part == 0 else max(breaks, part)), False
            continue
        done = isinstance(part, tuple)
        text = part[0] if done else _collapsed(part)
        if not text.strip(" "):
            space = space or bool(text)
            continue
        if out and breaks:
            out.append("\n" * min(breaks, 2))
        elif out and (space or text[0] == " ") and not done:
            out.append(" ")
        out.append(text if done else text.strip(" "))
        breaks, space = 0, not done and text[-1] == " "
    return "".join(out)


def _number(text: str | None, default: int) -> int:
    found = re.match(r"\s*([+-]?\d{1,9})", text or "")
    return int(found[1]) if found else default


def _placed(rows: list[list[tuple[str, int, int]]]) -> Iterator[list[tuple[int, int, str]]]:
    """Each row's cells as (first column, column after it, text), beside cells that reach down from above."""
    above: list[tuple[int, int, int]] = []  # first column, column after it, first row below
    for number, row in enumerate(rows):
        above = [taken for taken in above if taken[2] > number]
        cells, reaching, column, at = [], [], 0, 0
        for text, across, down in row:
            while at < len(above) and above[at][0] <= column:
                column = max(column, above[at][1])
                at += 1
            cells.append((column, column + across, " ".join(text.split())))
            if down > 1:
                first = reaching.pop()[0] if reaching and reaching[-1][1:] == (column, number + down) else column
                reaching.append((first, column + across, number + down))
            column += across
        above = sorted(above + reaching) if reaching else above
        if cells:
            yield cells


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Cells under each other by column, also those that span several; a cell's lines are joined."""
    lines = list(_placed(rows))
    if not any(text for cells in lines for _, _, text in cells):
        return ""
    widest: dict[int, dict[int, int]] = defaultdict(dict)
    for cells in lines:
        for first, after, text in cells:
            # Nothing has to make room for the last cell of a row.
            width = len(text) + 2 if after <= cells[-1][0] else 0
            widest[first][after] = max(width, widest[first].get(after, 0))
    starts, least = {}, defaultdict(int)
    reached = 0
    for column in sorted(widest.keys() | {after for ends in widest.values() for after in ends}):
        reached = starts[column] = max(reached, least[column])
        for after, width in widest.get(column, {}).items():
            least[after] = max(least[after], reached + width)
    out = []
    for cells in lines:
        parts, length = [], 0
        for first, _, text in cells:
            parts += " " * (starts[first] - length), text
            length = max(length, starts[first]) + len(text)
        out.append("".join(parts).rstrip())
    return "\n".join(out)


class _Page:
    def __init__(self):
        self.open = [_Element("", [], False, False)]
        #: Where the open elements of each tag are, so that no tag searches through all of them.
        self.places: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def read(self, html: str) -> None:
        at = 0
        while at < len(html):
            for found in _TOKEN.finditer(html, at):
                end, tag, attributes, end2, tag2 = found.groups()
                if end or end2:
                    self.end((tag or tag2).lower())
                elif tag or tag2:
                    tag = (tag or tag2).lower()
                    self.start(tag, attributes or "")
                    if tag in _RAW and self.open[-1].tag == tag:
                        close = _RAW[tag].search(html, found.end())
                        at = close.start() if close else len(html)
                        self.text(html[found.end():at])
                        break
                elif not found[0].startswith(("<!", "<?")):
                    self.text(found[0])
            else:
                return

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in _CLOSES:
            closes, within = _CLOSES[tag]
            while (place := self._innermost(closes)) and place > self._innermost(within):
                self._close(place)
        parent = self.open[-1]
        if tag in _BLOCKS:
            nested = tag in ("ul", "ol") and bool(self.places["li"])
            parent.content.append(1 if nested else _BLOCKS[tag])
        if tag == "br":
            parent.content.append(0)
        if tag in _VOID:
            return
        foreign = tag in ("svg", "math") or parent.foreign and parent.tag != "foreignobject"
        if foreign and attributes.endswith("/") and not _VALUE_SLASH.search(attributes):
            return
        hidden = parent.hidden or tag in _UNSEEN or foreign and tag in _UNSEEN_FOREIGN
        hidden = hidden or parent.folded and tag != "summary"
        given = {}
        if not hidden and (tag in _WITH_ATTRIBUTES or _MAY_HIDE.search(attributes)):
            given = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(attributes)}
            hidden = ("hidden" in given or bool(_NOT_SHOWN.search(given.get("style", "")))
                      or tag == "dialog" and "open" not in given)
        if hidden and tag in _BLOCKS:
            parent.content.pop()  # the line break before it
        own = hidden or tag in ("li", "td", "th", "table", "pre")
        element = _Element(tag, [] if own else parent.content, hidden, parent.pre or tag in ("pre", "textarea"), foreign)
        visibility = _VISIBILITY.findall(given.get("style", ""))
        element.unseen = visibility[-1].lower() != "visible" if visibility else parent.unseen
        element.folded = tag == "details" and "open" not in given
        if tag == "ol":
            element.number = _number(given.get("start"), 1) - 1
        elif tag == "li" and "value" in given and (place := self._innermost(("ul", "ol"))):
            self.open[place].number = _number(given["value"], self.open[place].number + 1) - 1
        elif tag in ("td", "th"):
            # The limits are those of browsers; a cell of 0 rows reaches to the end.
            across, down = _number(given.get("colspan"), 1), _number(given.get("rowspan"), 1)
            element.span = across if 0 < across <= 1000 else 1, min(down, 65534) if down > 0 else 65534 if down == 0 else 1
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].content.append(0)
        place = self._innermost((tag,))
        if place and (tag in _TABLE_PARTS or place >= self._innermost(_CELL_SCOPE)):
            self._close(place)

    def text(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close(len(self.open) - 1)
        element = self.open[-1]
        if not (element.hidden or element.unseen or element.folded):
            data = unescape(data) if "&" in data else data
            element.content.append((data,) if element.pre and data.strip() else data)

    def _close(self, place: int) -> None:
        """Close an element and all that are open inside it."""
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            parent = self.open[-1]
            if element.hidden:
                continue
            if element.tag in ("td", "th"):
                within = self._innermost(("table",))
                if not within:
                    parent.content.append((_lay_out(element.content),))
                else:
                    table = self.open[within]
                    table.rows = table.rows or [[]]
                    table.rows[-1].append((_lay_out(element.content), *element.span))
            elif element.tag == "tr":
                if within := self._innermost(("table",)):
                    self.open[within].rows.append([])
            elif element.tag == "table":
                parent.content += [part for text in (_lay_out(element.content), _table(element.rows)) if text
                                   for part in ((text,), 1)]
            elif element.tag == "li":
                text = _lay_out(element.content)
                around = self.open[self._innermost(("ul", "ol"))]
                around.number += 1
                if text or not element.unseen:
                    mark = f"{around.number}. " if around.tag == "ol" else "- "
                    parent.content.append((mark + text.replace("\n", "\n  "),))
            elif element.tag == "pre":
                parent.content.append(("".join(p[0] if isinstance(p, tuple) else "\n" if p == 0 else str(p) * isinstance(p, str)
                                               for p in element.content).strip("\n"),))
            if element.tag in _BLOCKS:
                parent.content.append(_BLOCKS[element.tag])


def visible_text(html: str) -> str:
    """All visible text of a page; an empty page gives an empty text."""
    page = _Page()
    page.read(html)
    page._close(1)
    return _lay_out(page.open[0].content)


def extract(html: Column) -> Column:
    """Visible text of a column of pages; NULL counts as an empty page."""
    return text_function(lambda: lambda pages: list(map(visible_text, pages)), T.StringType())(html)


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and ``text`` of every page; repeated rows are kept."""
    return pages.select(F.col(key), extract(F.col(html)).alias("text"))
