"""Main text of web pages: a conditional random field over the leaf blocks of the DOM.

Each page becomes a chain of text blocks. A block's features are its enclosing tags, hints in
their class, id and role, and the shape of its text. The field labels the whole chain at once, so
a short paragraph is judged together with its neighbours.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import present
from ledgerloom.llm.crf import ChainCrf, train_crf
from ledgerloom.llm.page_examples import MARK, made_up_page
from ledgerloom.sources.tables import read_table

#: Tags that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split())
#: Tags whose content is never text of the page.
SILENT = frozenset("script style noscript template textarea svg iframe object".split())
#: Tags without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open tags that a new tag of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div footer form header main nav section table td ul ol dl blockquote figure".split())
#: Tags that are features of the blocks inside them.
TELLING = frozenset("article main section nav header footer aside form head button label select table li h1 h2 h3 blockquote pre figure a menu dialog".split())
#: Words of class, id and role names.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice notification pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
TRAINING_PAGES = 200


class Blocks(HTMLParser):
    """Collects the text blocks of a page with the features of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.silent = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, set[str]]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            hints = self.open[-1][1] if self.open else frozenset()
            tag = next((t for t, _ in reversed(self.open) if t in BLOCKS), "body")
            words = text.count(" ") + 1
            shape = {f"words<{next((n for n in (3, 10, 30) if words < n), 'many')}", "in:" + tag, "any"}
            if text[-1] in ".!?…:;\"'”»)":
                shape.add("ends as a sentence")
            if self.linked * 2 > len(text):
                shape.add("mostly links")
            if "©" in text or "|" in text:
                shape.add("furniture signs")
            self.blocks.append((text, shape | hints))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_siblings(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.silent += tag in SILENT
        inside = self.open[-1][1] if self.open else frozenset()
        own = {"under:" + tag} if tag in TELLING else set()
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.findall("[a-z]+", v.lower())}
        if names & FURNITURE_NAMES:
            own.add("named as furniture")
        elif names & ARTICLE_NAMES:
            own.add("named as article")
        self.open.append((tag, inside | own if own else inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A tag such as ``<svg/>`` ends at once only in drawings and formulas; elsewhere the slash says nothing."""
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(t in ("svg", "math") for t, _ in self.open):
            self.shut(len(self.open) - 1)

    def close_siblings(self, tag: str) -> None:
        """An open paragraph ends with the next block, a list item with the next item, and so on."""
        ended = SIBLINGS.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in ended:
                self.shut(k)
                if tag not in SIBLINGS:
                    return
            elif k < len(self.open) and self.open[k][0] in CONTAINERS:
                return

    def shut(self, k: int) -> None:
        self.silent -= sum(t in SILENT for t, _ in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                return self.shut(k)
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return None

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.open and "under:a" in self.open[-1][1]:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def page_blocks(html: str) -> list[tuple[str, set[str]]]:
    """(text, features) of each text block, in page order."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


@functools.lru_cache(maxsize=1)
def trained_field(pages: int = TRAINING_PAGES) -> ChainCrf:
    """The field, trained on a fixed number of labelled pages."""
    chains = []
    for seed in range(pages):
        blocks = page_blocks(made_up_page(seed))
        chains.append(([f for _, f in blocks], [int(MARK in t) for t, _ in blocks]))
    return train_crf(chains)


def main_text(html: str, field: ChainCrf) -> str:
    """The blocks labelled as article text, joined by blank lines."""
    blocks = page_blocks(html)
    return "\n\n".join(t for (t, _), label in zip(blocks, field.decode([f for _, f in blocks])) if label)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` (empty if there is none) and ``n_chars`` of every row.

    Null and empty pages have no text, repeated rows are handled alike, other columns are not read.
    """
    field = pages.sparkSession.sparkContext.broadcast(trained_field())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pd.Series([main_text(h, field.value) for h in batch["html"]], dtype=object)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", present(F.col("html")).alias("html"))
    return rows.mapInPandas(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))


def corpus_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_pages(read_table(spark, root, "pages"))
