"""Visible text of HTML pages, laid out as a reader sees it.

A page's tags build a tree with the end tags that HTML lets authors leave out.
Rendering walks it once: what isn't displayed is skipped, blocks get lines of
their own, list items their marks, and table cells line up in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_HIDDEN_MARK = re.compile(r"(?:^|\s)hidden(?=\s|=|/|$)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text that isn't displayed.
_RAW = frozenset("script style template noscript iframe svg object audio video canvas".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(" + "|".join(sorted(_RAW)) + r")(?=[\s/>])(?:[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+(?=>)|[^>]*)>|[^<]+|<", re.S | re.I)
#: Attribute values in quotation marks; anywhere else in a tag these are ordinary characters.
_QUOTED = re.compile(r"=\s*+(?:\"[^\"]*\"|'[^']*')")
#: Tables inside so many others are laid out like other blocks.
DEEPEST_TABLE = 12
_TEXTAREA_END = re.compile(r"</textarea\s*>|\Z", re.I)
_HIDDEN = {"head", "title", "datalist", "annotation", "annotation-xml"}
_BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table ul".split())
_SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An opening tag closes these open elements, up to the nearest element of the second set.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "body": ({"head"}, set()),
}
_P = ({"p"}, {"table", "td", "th", "li", "div", "button"})
#: Elements that a head holds; anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound head html link meta title".split())
_SECTIONS = frozenset("thead tbody tfoot".split())
#: Parts of a table and the elements between them and the table; other open elements are closed.
_PARTS = dict.fromkeys(("td", "th"), _SECTIONS | {"tr"}) | {"tr": _SECTIONS} | dict.fromkeys((*_SECTIONS, "caption", "colgroup"), frozenset()) | {"col": frozenset({"colgroup"})}
#: Elements of a table that hold only its parts; other content stands before the table.
_FRAMES = _SECTIONS | {"table", "tr", "colgroup"}
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "hidden", "children", "is_grid")

    def __init__(self, tag: str, hidden: bool, is_grid: bool = False) -> None:
        self.tag, self.hidden, self.children, self.is_grid = tag, hidden, [], is_grid


def build_tree(page: str) -> Node:
    """The page's elements and texts; an end tag without an open element is ignored."""
    root = Node("html", False)
    open_ = [root]
    tables: list[int] = []  # places of the open tables
    times: Counter[str] = Counter()  # of open elements, by tag

    def close(first: int) -> None:
        times.subtract(n.tag for n in open_[first:])
        del open_[first:]
        while tables and tables[-1] >= first:
            tables.pop()

    def add(child: Node | str) -> None:
        if tables and open_[-1].tag in _FRAMES and not (child.isspace() if isinstance(child, str) else child.tag in _PARTS):
            open_[tables[-1] - 1].children.insert(-1, child)  # the open table is its parent's last child
        else:
            open_[-1].children.append(child)

    at, last_end = 0, page.rfind(">")
    while m := _TOKEN.match(page, at):
        if m.start() > last_end:  # no tag ends any more
            add(re.sub(r"<!--.*", "", page[at:], flags=re.S))
            break
        at = m.end()
        _, ends, tag, attributes = m.groups()
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                if open_[-1].tag == "head" and not m[0].isspace():
                    close(len(open_) - 1)
                add(m[0])
            continue
        tag = tag.lower()
        if ends:
            if not times[tag]:
                continue
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    close(i)
                    break
                if open_[i].tag == "table" and tag not in ("table", "body", "html"):
                    break
            continue
        if open_[-1].tag == "head" and tag not in _IN_HEAD:
            close(len(open_) - 1)
        if tables and tag in _PARTS:
            i = tables[-1] + 1
            while i < len(open_) and open_[i].tag in _PARTS[tag]:
                i += 1
            close(i)
            if tag in ("td", "th") and open_[-1].tag != "tr":
                row = Node("tr", False)
                add(row)
                open_.append(row)
                times["tr"] += 1
        elif tables and tag == "table" and open_[-1].tag in _FRAMES:
            close(tables[-1])
        closes, within = _CLOSES.get(tag) or (_P if tag in _BLOCKS else (None, None))
        if closes and any(times[t] for t in closes):
            last = None
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag in closes:
                    last = i
                elif open_[i].tag in within:
                    break
            if last:
                close(last)
        hidden = tag in _HIDDEN or bool(attributes) and bool(_HIDDEN_MARK.search(_QUOTED.sub('=""', attributes)) or _HIDDEN_STYLE.search(attributes))
        node = Node(tag, hidden, tag == "table" and len(tables) < DEEPEST_TABLE)
        add(node)
        if tag == "textarea":  # tags in it are shown as they are written
            end = _TEXTAREA_END.search(page, at)
            node.children.append(page[at: end.start()])
            at = end.end()
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag == "table":
                tables.append(len(open_))
            open_.append(node)
            times[tag] += 1
    return root


class _Page:
    """Lines of text with at most one empty line in a row."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], "", False

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self.line += text[1:] if text[:1] == " " and self.line[-1:] in ("", " ") else text

    def end_line(self, space: bool = False) -> None:
        if self.line.strip(" "):
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip(" "))
            self.gap = False
        self.line = ""
        self.gap |= space


def _table(node: Node) -> list[str]:
    rows, todo = [], [iter(node.children)]
    captions = []
    while todo:
        for child in todo[-1]:
            if isinstance(child, str) or child.hidden:
                continue
            if child.tag == "tr":
                rows.append([" ".join(render(c).split("\n")).strip() for c in child.children if not isinstance(c, str) and not c.hidden])
            elif child.tag == "caption":
                captions.append(render(child))
            else:
                todo.append(iter(child.children))
                break
        else:
            todo.pop()
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    return captions + ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]


def render(root: Node) -> str:
    """Visible text of a tree."""
    page = _Page()
    todo: list[tuple] = [("open", root, None)]
    lists: list[int | None] = []
    while todo:
        step, node, before = todo.pop()
        if step == "close":
            if node.tag in ("ul", "ol", "menu"):
                lists.pop()
            if node.tag in _BLOCKS:
                page.end_line(node.tag in _SPACED and not lists)
            elif node.tag in ("td", "th"):
                page.write(" ")
            elif node.tag == "tr":
                page.end_line()
            continue
        if isinstance(node, str):
            page.write(html.unescape(node))
            continue
        if node.hidden:
            continue
        if node.tag == "br":
            page.end_line()
            continue
        if node.tag in _BLOCKS:
            page.end_line(node.tag in _SPACED and not lists)
        if node.is_grid:
            for line in _table(node):
                page.line = line
                page.end_line()
            page.end_line(True)
            continue
        if node.tag in ("pre", "textarea"):
            page.end_line()
            text = html.unescape("".join(_texts(node))).strip("\n")
            for line in text.split("\n"):
                page.line = line
                page.end_line()
            page.end_line(node.tag == "pre")
            continue
        if node.tag in ("ul", "ol", "menu"):
            lists.append(0 if node.tag == "ol" else None)
        elif node.tag == "li":
            page.line = "  " * max(0, len(lists) - 1)
            if lists and lists[-1] is not None:
                lists[-1] += 1
                page.line += f"{lists[-1]}. "
            else:
                page.line += "- "
        todo.append(("close", node, None))
        todo += [("open", c, None) for c in reversed(node.children)]
    page.end_line()
    return "\n".join(page.lines)


def _texts(node: Node) -> Iterator[str]:
    todo = [node]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield "\n"
        elif not node.hidden:
            todo += reversed(node.children)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with text and n_lines instead of the HTML; columns of these names are replaced.

    A null page gives a null text with 0 lines, a page without visible text an empty one.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_lines")]
    pages = pages.select(*others, html_col)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if p is None else render(build_tree(p)) for p in batch.column(html_col).to_pylist()]
            lines = [t.count("\n") + 1 if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array(lines, pa.int64())], [*others, "text", "n_lines"])

    return pages.mapInArrow(change, StructType([*(pages.schema[c] for c in others), StructField("text", StringType()), StructField("n_lines", LongType())]))
