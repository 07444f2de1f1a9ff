"""Extracts the main text of web pages.

A page is flattened into blocks of text.  Each block is described by its word
count and link density, by those of its neighbours, and by whether it stands in
the page's article or in an element made for something else.  A decision tree,
trained on the small table of labelled blocks below, picks the blocks to keep.

Elements left open are closed as browsers do: a paragraph ends where the next
block begins, and a list item or table cell where the next one does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import tables

#: Elements whose text is never shown or is not part of a page's prose.
HIDDEN = {"script", "style", "noscript", "template", "svg", "title", "iframe", "object", "select", "textarea", "button"}
HEAD = {"title", "style", "script", "noscript", "template", "meta", "link", "base"}
ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p",
                  "pre", "search", "section", "summary", "table", "ul"}
#: Items of lists and tables, each with the open items that end when it begins.
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Parts of class names and ids that mark what stands beside an article: related pages and what readers say.
BESIDE_NAMES = {"comment", "comments", "disqus", "promo", "related", "replies", "reply", "respond"}
#: Parts that mark menus, notices and adverts. Wrappers of the whole page carry such names too, so an article inside is still one.
FRAME_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "cookie", "consent", "footer", "header", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "share", "sharing", "sidebar",
               "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Names like with-sidebar or no-comments describe a layout.
LAYOUT = {"with", "without", "has", "no"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "dialog", "alert"}

FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "in_main", "in_aside"]
#: Labelled blocks: the features in their order, then 1 for main text. Made for this purpose.
LABELLED = """
 1 1.0   0 0.0   1 1.0 0 1 0
 2 1.0   3 1.0  12 0.0 0 1 0
12 0.0   2 1.0   9 0.0 0 1 0
40 0.0   2 1.0  90 0.0 0 1 0
25 0.1  80 0.0   0 0.0 0 1 0
 8 0.0  60 0.0   0 0.0 0 1 0
70 0.0  60 0.0  30 0.0 0 1 0
 5 0.0   0 0.0   0 0.0 0 1 0
15 0.0  30 0.0  12 0.0 1 1 0
60 0.0  80 0.0  20 0.1 1 1 0
 3 1.0  50 0.0   2 1.0 1 1 0
 4 0.0  50 0.0  60 0.0 1 1 0
 9 0.0   8 0.0  70 0.0 1 0 1
 1 0.0  70 0.0  50 0.0 1 0 1
 3 0.0   0 0.0   0 0.0 1 0 1
 1 0.0   1 1.0   1 1.0 1 0 1
80 0.1   2 1.0   3 1.0 1 0 1
 4 0.4   1 1.0   2 1.0 1 0 1
12 0.3  60 0.0   1 1.0 1 0 1
 6 1.0  60 0.0  40 0.0 1 0 1
 1 1.0  30 0.0   0 0.0 1 0 1
 2 1.0   0 0.0  30 0.0 1 0 1
 3 1.0   1 1.0  30 0.0 1 0 1
 1 1.0  30 0.4   2 1.0 1 0 1
11 1.0   2 1.0   9 1.0 1 0 1
30 0.6  12 1.0  14 1.0 1 0 1
 1 1.0   1 1.0   2 1.0 1 0 1
 2 1.0   3 0.6   1 0.6 1 0 1
 9 0.6   4 1.0   3 1.0 1 0 1
 4 1.0   9 1.0  12 1.0 1 0 1
 2 1.0   2 1.0   2 1.0 0 0 0
 9 0.6   5 1.0  30 0.0 0 0 0
 3 0.8  90 0.0   4 1.0 0 0 0
11 1.0  60 0.0  40 0.0 0 0 0
40 0.6   3 1.0  25 0.7 0 0 0
 1 1.0   0 0.0   0 0.0 0 0 0
 9 0.0   2 1.0   3 1.0 0 0 0
 2 0.0   4 0.6   5 0.6 0 0 0
 6 0.4   1 1.0   1 1.0 0 0 0
 4 0.0  25 0.9   6 1.0 0 0 0
 7 0.0  70 0.8   0 0.0 0 0 0
11 0.0   2 1.0   3 1.0 0 0 1
60 0.4   6 1.0   7 0.6 0 0 1
90 0.0   4 1.0   0 0.0 0 0 1
 9 0.0   3 1.0  60 0.0 0 0 1
 2 0.0   2 0.6  12 0.4 0 0 1
 9 0.0  50 0.0   2 1.0 0 0 1
 3 0.4  14 0.4   1 0.6 0 0 1
 1 0.0  40 0.0  50 0.0 0 0 1
 4 0.0   2 0.0   3 1.0 0 0 1
 7 0.0   4 0.1   0 0.0 0 0 1
 5 0.0   0 0.0   0 0.0 0 0 1
22 0.2  30 0.0  18 0.0 0 0 1
"""


class _Place(NamedTuple):
    """Where text stands: in the article, or in an element beside it (of the page's frame, or for good)."""

    hidden: bool = False
    main: bool = False
    frame: bool = False
    beside: bool = False

    def inside(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Place:
        """The place inside an element that begins here."""
        if tag in HIDDEN:
            return self._replace(hidden=True)
        if tag in ("html", "body"):
            return self
        values = {name: (value or "").lower() for name, value in attrs}
        parts = (name.replace("_", "-").split("-") for name in f"{values.get('class', '')} {values.get('id', '')}".split())
        names = {part for name in parts if LAYOUT.isdisjoint(name) for part in name}
        beside = self.beside or tag in ASIDE or not BESIDE_NAMES.isdisjoint(names)
        if tag in MAIN or values.get("role") in MAIN:
            return _Place(self.hidden, True, False, beside)
        # A header inside the article holds its title.
        frame = FRAME_NAMES - {"header"} if self.main else FRAME_NAMES
        framed = tag == "form" or tag == "header" and not self.main or values.get("role") in ASIDE_ROLES or not frame.isdisjoint(names)
        return _Place(self.hidden, self.main, self.frame or framed, beside)


class _Open(NamedTuple):
    tag: str
    place: _Place
    item: str | None  # the list item or table cell that the next one would end


class _Blocks(HTMLParser):
    """Collects (text, linked characters, in main, in aside) for each run of text between block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open = [_Open("", _Place(), None)]
        self.count: Counter[str] = Counter()  # open elements by name
        self.link = 0  # number of elements open where the current link began, 0 outside links

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = self.open[-1].place
            self.blocks.append((text, self.linked, place.main, place.frame or place.beside))
        self.parts, self.linked = [], 0

    def leave(self, tag: str) -> None:
        """Closes the innermost element of this name, if one is open, and all inside it."""
        if self.count[tag]:
            self.end_block()
            closed = None
            while closed != tag:
                closed = self.open.pop().tag
                self.count[closed] -= 1
            if self.link > len(self.open):
                self.link = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.count["head"] and tag not in HEAD:
            self.leave("head")
        if tag in ENDS_PARAGRAPH:
            self.leave("p")
        while self.open[-1].item in ENDS_ITEM.get(tag, ()):
            self.leave(self.open[-1].item)
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.link = len(self.open)
        around = self.open[-1]
        place = around.place if tag in VOID else around.place.inside(tag, attrs)
        if tag not in INLINE or place != around.place:
            self.end_block()
            if tag not in VOID:
                passes = tag in INLINE or tag in ("div", "p", "address")
                self.open.append(_Open(tag, place, tag if tag in ENDS_ITEM else around.item if passes else None))
                self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:  # elsewhere browsers ignore the closing slash
            self.leave(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].place.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.link else 0


def page_blocks(html: str | None) -> list[dict]:
    """The page's blocks in order, each with its text and features."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    own = [(len(text.split()), min(1.0, linked / len(text))) for text, linked, _, _ in parser.blocks]
    around = [(0, 0.0), *own, (0, 0.0)]
    return [
        dict(zip(["text", *FEATURES], (text, *map(float, (*around[i + 1], *around[i], *around[i + 2], main, aside)))))
        for i, (text, _, main, aside) in enumerate(parser.blocks)
    ]


def labelled_blocks(spark: SparkSession) -> DataFrame:
    rows = [tuple(map(float, line.split())) for line in LABELLED.strip().splitlines()]
    return spark.createDataFrame(rows, ", ".join(f"{name} double" for name in [*FEATURES, "label"]))


def train_block_tree(labelled: DataFrame):
    """Fits a decision tree on blocks with the features and a ``label``."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    return DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1).fit(data)


def is_main_text(model, block: Column) -> Column:
    """The tree's decision on a block as a condition on its fields."""

    def decide(node) -> Column:
        if node.numDescendants() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        below = block[FEATURES[split.featureIndex()]] <= F.lit(split.threshold())
        return F.when(below, decide(node.leftChild())).otherwise(decide(node.rightChild()))

    return decide(model._java_obj.rootNode())


def blocks_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(page_blocks, na_action=None)


def extract_text(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Adds ``text``, the page's main blocks joined by line ends, and its length ``n_chars``.

    Pages without html (or null) get an empty text.  Columns called text or
    n_chars are replaced, other columns and repeated rows stay.
    """
    spark = pages.sparkSession
    model = train_block_tree(labelled if labelled is not None else labelled_blocks(spark))
    to_blocks = F.pandas_udf(blocks_of, f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURES)}>>")
    found = pages.withColumn("_blocks", to_blocks(F.col("html").cast("string")))
    main = F.filter("_blocks", lambda block: is_main_text(model, block))
    text = F.array_join(F.transform(main, lambda block: block["text"]), "\n")
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("_blocks")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(tables.read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
