"""Extraction of raw strings from captured HTML pages.

Spark has no HTML parser (``xpath`` needs well-formed XML and fails on the
unclosed tags real pages carry), so each page kind is read by one
Arrow-batched pandas UDF built on the standard library's ``html.parser``.
The UDFs only pull out raw text, links and positions for a handful of fixed
selectors; typing, label matching, counting and joining happen afterwards in
Spark expressions.

An element's text is its text nodes, each stripped, joined with no
separator.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDFs, so Python workers need no copy of
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have children or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def is_(self, tag: str, cls: str | None = None) -> bool:
        return self.tag == tag and (cls is None or cls in self.classes())

    def walk(self):
        """Elements and texts below this element in document order.  Uses a
        stack of its own, since pages with unclosed tags nest thousands deep."""
        todo = self.children[::-1]
        while todo:
            c = todo.pop()
            yield c
            if isinstance(c, Node):
                todo.extend(reversed(c.children))

    def iter(self):
        """Descendant elements in document order."""
        return (c for c in self.walk() if isinstance(c, Node))

    def find_all(self, tag: str, cls: str | None = None) -> list[Node]:
        return [n for n in self.iter() if n.is_(tag, cls)]

    def find(self, tag: str, cls: str | None = None) -> Node | None:
        for n in self.iter():
            if n.is_(tag, cls):
                return n
        return None

    def text_nodes(self) -> list[str]:
        """Stripped, non-blank text nodes below this element, in order."""
        return [s for c in self.walk() if not isinstance(c, Node) and (s := c.strip())]

    def text(self) -> str:
        return "".join(self.text_nodes())


class _TreeBuilder(HTMLParser):
    """Builds a forgiving element tree: unknown end tags are ignored and an
    end tag closes every element opened after its match."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    b = _TreeBuilder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:  # a damaged page yields what was parsed so far
            pass
    return b.root


def _unique(nodes: list[Node]) -> list[Node]:
    seen, out = set(), []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def _rows_in_tbody(table: Node) -> list[Node]:
    return _unique([tr for tb in table.find_all("tbody") for tr in tb.find_all("tr")])


# --- page kinds ---------------------------------------------------------------

ROSTER_ROWS = T.ArrayType(
    T.StructType(
        [
            T.StructField("row_pos", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("href", T.StringType()),
        ]
    )
)


def roster_rows(html: str | None) -> list[dict]:
    """Rows of every ``table.b-statistics__table`` body whose first cell holds
    a link with an href: position among all rows, link text and href."""
    doc = parse(html)
    rows = _unique([tr for t in doc.find_all("table", "b-statistics__table") for tr in _rows_in_tbody(t)])
    out = []
    for pos, tr in enumerate(rows):
        tds = tr.find_all("td")
        if not tds:
            continue
        a = tds[0].find("a")
        if a is None:
            continue
        href = (a.attrs.get("href") or "").strip()
        if href:
            out.append({"row_pos": pos, "name": a.text(), "href": href})
    return out


PROFILE_PARTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("history", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def profile_parts(html: str | None) -> dict:
    """Name, record text, labelled list items and the cell texts of each body
    row of the first bout-history table."""
    doc = parse(html)
    name = doc.find("span", "b-content__title-highlight")
    record = doc.find("span", "b-content__title-record")
    items = []
    for ul in doc.find_all("ul", "b-list__box-list"):
        for li in ul.find_all("li", "b-list__box-list-item"):
            parts = li.text_nodes()
            if len(parts) >= 2:
                items.append({"label": parts[0].lower().rstrip(":"), "value": parts[1]})
    history = []
    table = doc.find("table", "b-fight-details__table")
    if table is not None:
        for tr in _rows_in_tbody(table):
            history.append([td.text() for td in tr.find_all("td")])
    return {
        "name": name.text() if name is not None else None,
        "record": record.text() if record is not None else None,
        "items": items,
        "history": history,
    }


LINK = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])


def first_listing_link(html: str | None) -> dict | None:
    """First link inside a cell of a body row of ``table.b-statistics__table``."""
    doc = parse(html)
    for t in doc.find_all("table", "b-statistics__table"):
        for tr in _rows_in_tbody(t):
            for td in tr.find_all("td"):
                a = td.find("a")
                if a is not None:
                    return {"href": (a.attrs.get("href") or "").strip(), "text": a.text()}
    return None


BOUT_ROWS = T.ArrayType(
    T.StructType(
        [
            T.StructField("fighter_a", T.StringType()),
            T.StructField("fighter_b", T.StringType()),
            T.StructField("url_a", T.StringType()),
            T.StructField("url_b", T.StringType()),
            T.StructField("weight_class", T.StringType()),
            T.StructField("title_text", T.StringType()),
            T.StructField("event_name", T.StringType()),
        ]
    )
)


def event_bouts(html: str | None) -> list[dict]:
    """Each ``tr.b-fight-details__table-row`` whose first cell holds two or
    more links: both names and hrefs and the seventh cell's text."""
    doc = parse(html)
    out = []
    for tr in doc.find_all("tr", "b-fight-details__table-row"):
        tds = tr.find_all("td")
        if not tds:
            continue
        links = tds[0].find_all("a")
        if len(links) < 2:
            continue
        weight = tds[6].text() if len(tds) > 6 else ""
        out.append(
            {
                "fighter_a": links[0].text(),
                "fighter_b": links[1].text(),
                "url_a": (links[0].attrs.get("href") or "").strip(),
                "url_b": (links[1].attrs.get("href") or "").strip(),
                "weight_class": weight,
                "title_text": weight,
                "event_name": None,
            }
        )
    return out


def backup_bouts(html: str | None) -> list[dict]:
    """Bouts of every ``section.promotion``: each ``li.event`` with two or
    more ``span.name``; the section's ``h2`` text is the event name and the
    bout's whole text decides the title flag."""
    doc = parse(html)
    out = []
    for sec in doc.find_all("section", "promotion"):
        h2 = sec.find("h2")
        title = h2.text() if h2 is not None else ""
        for li in sec.find_all("li", "event"):
            names = li.find_all("span", "name")
            if len(names) < 2:
                continue
            w = li.find("span", "weight")
            out.append(
                {
                    "fighter_a": names[0].text(),
                    "fighter_b": names[1].text(),
                    "url_a": "",
                    "url_b": "",
                    "weight_class": w.text() if w is not None else "",
                    "title_text": li.text(),
                    "event_name": title,
                }
            )
    return out


# --- Arrow-batched UDFs ------------------------------------------------------------


#: Pages whose parsed parts are held at a time, so that a worker's memory stays
#: bounded however many pages Spark sends it at once.
PIECE = 100


def _in_pieces(batches: Iterator[pd.Series], parsed: Callable[[pd.Series], pd.Series | pd.DataFrame]) -> Iterator[pd.Series | pd.DataFrame]:
    for html in batches:
        for start in range(0, len(html), PIECE):
            yield parsed(html.iloc[start : start + PIECE])


def _frame(rows: Iterable[dict | None], columns: T.StructType) -> pd.DataFrame:
    names = [f.name for f in columns.fields]
    return pd.DataFrame([r or dict.fromkeys(names) for r in rows], columns=names)


@pandas_udf(ROSTER_ROWS)
def roster_rows_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from _in_pieces(batches, lambda html: html.map(roster_rows))


@pandas_udf(PROFILE_PARTS)
def profile_parts_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _in_pieces(batches, lambda html: _frame(map(profile_parts, html), PROFILE_PARTS))


@pandas_udf(LINK)
def first_listing_link_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _in_pieces(batches, lambda html: _frame(map(first_listing_link, html), LINK))


@pandas_udf(BOUT_ROWS)
def event_bouts_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from _in_pieces(batches, lambda html: html.map(event_bouts))


@pandas_udf(BOUT_ROWS)
def backup_bouts_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from _in_pieces(batches, lambda html: html.map(backup_bouts))
