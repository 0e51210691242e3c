"""Main text of web pages, from a graphical model over the tree of elements.

Every element is either part of the article or not.  Its tag, its class names and the links
in it speak for one or the other, and so does its parent: potentials between parent and
child tie them together.  Messages pass up the tree and down again, which gives each element
its probability given the whole page.  All potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.llm.labelled_pages import PAGES

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
# Their text is never shown, or is no text of the page.
HIDDEN = frozenset("head script style template noscript title iframe object svg math textarea".split())
# What a head can hold; anything else ends it, as its end tag can be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An element that begins ends an open one of these first.
ENDS = {tag: frozenset(["p"]) for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
ENDS |= {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]), "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "option": frozenset(["option"])}
# An open element is not looked for beyond these.
WALLS = frozenset("html body table ul ol dl div article section main aside nav footer header form td th li".split())
NAME = re.compile("[a-z]+")


class Tree(HTMLParser):
    """The elements of a page in order, and its text as (element, text), a blank where a block begins or ends."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.marked = ["html"], [()], [-1], [False]
        self.text: list[tuple[int, str]] = []
        self.open, self.hidden = [0], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or (tag not in IN_HEAD and self.tags[self.open[-1]] == "head"):
            self.end_first(frozenset(["head"]))
        if tag in ENDS:
            self.end_first(ENDS[tag])
        if tag not in INLINE:
            self.text.append((-1, " "))
        if tag in VOID:
            return
        found = dict(attrs)
        words = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
        self.tags.append(tag)
        self.names.append(tuple(set(NAME.findall(words))) if words.strip() else ())
        self.parents.append(self.open[-1])
        self.marked.append("main" in found)
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.text.append((-1, " "))
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                self.cut(i)
                return
            if tag in INLINE and self.tags[self.open[i]] not in INLINE:
                return

    def end_first(self, tags: frozenset) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                self.cut(i)
                # A list item or cell can hold an open paragraph, so look once more.
                return self.end_first(tags)
            if tag in WALLS:
                return None
        return None

    def cut(self, i: int) -> None:
        self.hidden -= sum(self.tags[x] in HIDDEN for x in self.open[i:])
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.end_first(frozenset(["head"]))
        if not self.hidden:
            self.text.append((self.open[-1], data))


def clues(tree: Tree) -> list[tuple[str, ...]]:
    """What speaks for or against each element: its tag, its names, and whether its text is mostly links."""
    size, linked = [0] * len(tree.tags), [0] * len(tree.tags)
    for at, data in tree.text:
        if at >= 0:
            size[at] += len(data)
            linked[at] += len(data) * (tree.tags[at] == "a")
    for i in range(len(size) - 1, 0, -1):
        size[tree.parents[i]] += size[i]
        linked[tree.parents[i]] += size[i] if tree.tags[i] == "a" else linked[i]
    return [(f"<{tag}>", *names, "links" if 2 * li > s else "text") if s else (f"<{tag}>", *names) for tag, names, s, li in zip(tree.tags, tree.names, size, linked)]


class Model:
    """Log potentials of clues and of parent and child, counted on labelled pages."""

    def __init__(self, pages: tuple[str, ...]):
        seen, pairs, size = (Counter(), Counter()), Counter(), Counter()
        for page in pages:
            tree = Tree(page)
            for i, own in enumerate(clues(tree)):
                label = tree.marked[i]
                size[label] += 1
                seen[label].update(own)
                if i:
                    pairs[tree.marked[tree.parents[i]], label] += 1
        self.clues = {c: math.log((seen[1][c] + 0.3) / (size[True] + 0.6)) - math.log((seen[0][c] + 0.3) / (size[False] + 0.6)) for c in seen[0] | seen[1]}
        self.pairs = [[(pairs[bool(p), bool(c)] + 0.5) / (pairs[bool(p), False] + pairs[bool(p), True] + 1) for c in (0, 1)] for p in (0, 1)]

    def content(self, tree: Tree) -> list[float]:
        """The probability of each element to be part of the article, given the whole page."""
        n, pairs = len(tree.tags), self.pairs
        own = [math.exp(max(-30.0, min(30.0, sum(self.clues.get(c, 0.0) for c in found)))) for found in clues(tree)]
        up, sent = [(1.0, x) for x in own], [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            a, b = up[i]
            off, on = pairs[0][0] * a + pairs[0][1] * b, pairs[1][0] * a + pairs[1][1] * b
            sent[i] = (off / (off + on), on / (off + on))
            a, b = up[tree.parents[i]]
            a, b = a * sent[i][0], b * sent[i][1]
            up[tree.parents[i]] = (a / (a + b), b / (a + b))
        belief = list(up)
        for i in range(1, n):
            a, b = belief[tree.parents[i]]
            a, b = a / max(sent[i][0], 1e-300), b / max(sent[i][1], 1e-300)
            off, on = up[i][0] * (a * pairs[0][0] + b * pairs[1][0]), up[i][1] * (a * pairs[0][1] + b * pairs[1][1])
            belief[i] = (off / (off + on), on / (off + on))
        return [b / (a + b) for a, b in belief]


@cache
def trained() -> Model:
    return Model(PAGES)


def main_text(html: str) -> str:
    """The article's text: blocks in page order, white space as single blanks."""
    tree = Tree(html)
    likely = trained().content(tree)
    for i, tag in enumerate(tree.tags):
        if tag in INLINE and i:  # goes with the block that it is in
            likely[i] = likely[tree.parents[i]]
    return " ".join("".join(data for at, data in tree.text if at < 0 or likely[at] > 0.5).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments are left out.  Null and empty pages, and those
    without an article, have an empty text.  Broken markup is read as browsers do, as far as
    open heads, paragraphs, list items and cells go.  Repeated rows are read alike; other columns
    are ignored.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return read.mapInArrow(of_batches, f"page_id {read.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
