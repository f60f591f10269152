"""Main text of web pages by minimum cut.

A page becomes a row of text blocks.  A classifier says how much it would cost
to call each block content, and how much to call it boilerplate; neighbouring
blocks, and blocks with the same parent element, cost something to tell apart.
The cheapest labelling of the whole page is a minimum cut: classifier costs are
the capacities to the two terminals, smoothness costs those between blocks.  A
stray short paragraph thus stays with the article around it, and a long advert
line with its menu.

The classifier adds two parts.  Markup gives evidence by element and class names
(``EVIDENCE``).  Names such as ``has-sidebar`` also stand on wrappers around the
whole page, so an element is judged by what it holds: one that encloses the
article is no sidebar, whatever it is called.  The look of the text (length, links, punctuation) is judged by
a logistic regression, fitted on blocks whose elements leave no doubt, from at
most ``TRAIN_PAGES`` pages chosen by a hash of their id.

Defined results: null or empty html, and a page without content, give an empty
text.  Broken markup is read as browsers do: unclosed elements end with their
parent.  Nothing is capped.  A table without clear blocks leaves the look of the
text out of account.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text, or belongs to a form control.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button datalist".split())
#: Elements that a new one of the given kind closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Where looking for an element to close stops.
SCOPE = frozenset("html body table ul ol dl select article section div aside nav main header footer form".split())

#: How strongly an element, or a word in its class, id or role, speaks for
#: content (above zero) or boilerplate, in log odds.
EVIDENCE = {
    3.0: "article main articlebody",
    1.5: "content story entry post",
    -3.0: "header masthead breadcrumb breadcrumbs pagination byline social share sharing tags",
    -9.0: "nav navigation navbar menu menubar footer contentinfo aside sidebar complementary related recommended widget form search "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner notice notices cookie cookies consent gdpr "
    "alert popup modal overlay newsletter subscribe subscription signup login comment comments commentlist disqus replies reply respond",
}
WEIGHT = {word: weight for weight, words in EVIDENCE.items() for word in words.split()}

#: Cost of telling adjacent blocks apart, and blocks with one parent.
ADJACENT = 0.6
SAME_PARENT = 0.9
TRAIN_PAGES = 1000
#: Longer pages are not learned from, so that the sample stays bounded.
TRAIN_CHARS = 500_000
#: Share of the text that a wrapper with a main heading holds, and of one where
#: the page has no such heading.
WRAPPER_WITH_HEADING, WRAPPER = 0.25, 0.5


class Blocks(HTMLParser):
    """Collects ``(text, characters in links, is a heading, element, parent)`` and,
    for every element, its name, its parent and the evidence of its own names
    against and for content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, int, int]] = []
        self.stack: list[tuple[str, int]] = [("", 0)]  # element and its number
        self.elements: list[tuple[str, int, float, float]] = [("", 0, 0.0, 0.0)]
        self.hidden = self.links = self.linked = 0
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, number = next((x for x in reversed(self.stack) if x[0] in BLOCKS), self.stack[0])
            above = next((x[1] for x in reversed(self.stack) if x[0] in BLOCKS and x[1] != number), 0)
            self.found.append((text, self.linked, tag[:1] == "h" and tag[1:].isdigit(), number, above))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if not self.hidden:
                closed = CLOSED_BY.get(tag, ()) if tag in CLOSED_BY else {"p"}
                for i in range(len(self.stack) - 1, 0, -1):
                    if self.stack[i][0] in closed:
                        self._pop_to(i)
                        break
                    if self.stack[i][0] in SCOPE:
                        break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = {tag}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value))
                names.add(value.lower())
        weights = [WEIGHT[n] for n in names if n in WEIGHT]
        if tag in ("body", "html"):
            weights = []
        self.elements.append((tag, self.stack[-1][1], min([0.0, *weights]), max([0.0, *weights])))
        self.stack.append((tag, len(self.elements) - 1))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as in HTML, the slash has no meaning

    def _pop_to(self, i: int) -> None:
        self.flush()
        for tag, _ in self.stack[i:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.stack[i:]

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                if tag in BLOCKS or any(x[0] in BLOCKS for x in self.stack[i:]):
                    self._pop_to(i)
                else:
                    self.hidden -= sum(x[0] in HIDDEN for x in self.stack[i:])
                    self.links -= sum(x[0] == "a" for x in self.stack[i:])
                    del self.stack[i:]
                return
            if tag not in BLOCKS and tag not in HIDDEN and self.stack[i][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def wrappers(parser: Blocks) -> set[int]:
    """Elements that enclose the article, whatever their names say.

    The article is an ``article`` or ``main`` element without a name against it,
    best one that holds the main heading.  One in a part that is set apart (named
    against, and without a main heading) is only taken if it is longer than all
    text outside such parts.  Where no element is the article, those count as its
    wrappers that hold enough of the text outside such parts, and its heading."""
    elements = parser.elements
    own, heading = [0] * len(elements), [False] * len(elements)
    for text, _, _, number, _ in parser.found:
        own[number] += len(text)
        heading[number] |= elements[number][0] == "h1"
    for i in range(len(elements) - 1, 0, -1):  # elements come after their parents
        heading[elements[i][1]] |= heading[i]
    apart = [False] * len(elements)
    for i, (_, parent, against, _) in enumerate(elements[1:], 1):
        apart[i] = apart[parent] or (against < 0 and not heading[i])
    held, outside = own[:], [0 if a else n for a, n in zip(apart, own)]
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i][1]] += held[i]
        outside[elements[i][1]] += outside[i]
    articles = [i for i, (tag, _, against, _) in enumerate(elements) if held[i] and (tag == "main" or tag == "article" and not against)]
    best = max(articles, key=lambda i: (heading[i], not apart[i], held[i], -i), default=0)
    if best and (heading[best] or not apart[best] or held[best] > outside[0]):
        found = set()
        while best:
            found.add(best)
            best = elements[best][1]
        return found
    least = (WRAPPER_WITH_HEADING if heading[0] else WRAPPER) * (outside[0] or held[0])
    return {i for i in range(1, len(elements)) if (outside if outside[0] else held)[i] > least and heading[i] == heading[0]}


def page_blocks(html: str | None) -> list[tuple[str, int, bool, float, int]]:
    """``(text, characters in links, is a heading, markup evidence, parent)`` of
    every block.  Evidence adds up over the elements around it."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    around = wrappers(parser)
    evidence = [0.0]
    for i, (_, parent, against, in_favour) in enumerate(parser.elements[1:], 1):
        evidence.append(evidence[parent] + (against if against and i not in around else in_favour))
    return [(text, linked, heading, evidence[number], above) for text, linked, heading, number, above in parser.found]


def look(block: tuple[str, int, bool, float, int]) -> list[float]:
    """What the text alone says: 1, length, share in links, punctuation, heading."""
    text, linked, heading, _, _ = block
    marks = sum(text.count(c) for c in ".,;!?")
    return [1.0, min(8.0, np.log1p(len(text))) / 4, min(1.0, linked / len(text)), min(1.0, 10 * marks / len(text)), float(heading)]


def fit(pages: list[str]) -> np.ndarray:
    """Logistic regression of the clear blocks' kind on their look."""
    clear = [b for html in pages for b in page_blocks(html) if b[3] >= 3 or b[3] <= -9]
    y = np.array([b[3] > 0 for b in clear], float)
    if not (0 < y.sum() < len(y)):
        return np.zeros(5)
    x = np.array([look(b) for b in clear])
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w = np.zeros(5)
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (y - p)) - 1e-3 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(5), slope)
    return w


def cheapest_labels(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.  Calling node i
    boilerplate costs ``odds[i]`` if that is above zero, calling it content
    costs ``-odds[i]`` if below; an edge cut costs its weight.

    Flow goes from nodes with odds above zero to those below, along shortest
    free paths.  When a node's surplus can go nowhere, all it reaches is content
    for good and needs no second look, so the work stays near the number of nodes."""
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    left = list(odds)
    content = [False] * len(odds)
    for start in range(len(odds)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(html: str | None, weights: np.ndarray) -> str:
    """Content blocks of a page, in order, with an empty line between them."""
    found = page_blocks(html)
    if not found:
        return ""
    odds = np.clip(np.array([look(b) for b in found]) @ weights, -2, 2) + np.array([b[3] for b in found])
    edges, last = [], {}
    for i, block in enumerate(found):
        near = [(i - 1, ADJACENT)] if i else []
        if block[4] in last:
            near.append((last[block[4]], SAME_PARENT))
        # Blocks that their markup sets apart are cheap to tell apart.
        edges += [(k, i, cost * float(np.exp(-abs(found[k][3] - block[3]) / 2))) for k, cost in near]
        last[block[4]] = i
    return "\n\n".join(b[0] for b, keep in zip(found, cheapest_labels(odds.tolist(), edges)) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``row`` (the page) and ``text``, its main text."""
    ship_library(pages.sparkSession)
    usable = pages.filter(F.length("html") <= TRAIN_CHARS)
    ids = [r["page_id"] for r in usable.select(F.xxhash64("page_id").alias("h"), "page_id").distinct().orderBy("h", "page_id").limit(TRAIN_PAGES).collect()]
    clear = usable.filter(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min("html").alias("html")).collect() if ids else []
    weights = fit([r["html"] for r in sorted(clear, key=lambda r: r["page_id"])])

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda h: main_text(h, weights)).astype(object)

    return pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), texts("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
