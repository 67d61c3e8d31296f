"""Main text of web pages: boosted trees judge each block, and a tree-wide decision keeps them consistent.

A page is read into its blocks (elements that aren't part of a line of text). Features of a block tell how
much text it has and how much of that is links, how it lies among its siblings and on the page, and what its
tag and the words in its ``class``, ``id`` and ``role``, and those of the blocks around it, usually stand for.
Gradient-boosted trees turn them into log-odds of being main text.

Blocks aren't decided one by one. Going down from the page, main text starts at one block, holds for what lies
inside, and may end at a block (an advert within an article), below which nothing is main text again. Of all
decisions of that form, the one with the highest sum of log-odds is taken.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm import boosting, layouts

# Elements within a line of text, without content, and with content that is never shown as text.
INLINE = set("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head iframe math noscript object script select style svg template textarea title".split())
# An open element that ends where one of these starts beside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}}
_NAMES = re.compile("[a-z]+")
START, END = 2.0, 1.0  # log-odds that it takes to start main text, and to end it inside
TEXT, LINKED, LINKS, SENTENCES, WORDS, FIELDS, BLOCKS = range(7)


class Blocks(HTMLParser):
    """The blocks of one page in the order in which they start; block 0 is the page itself."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.depths, self.ends = ["page"], [()], [0], [0], [0]
        self.counts = [[0] * 7]
        self.pieces: list[tuple[int, str]] = []
        self._open, self._around = [("page", 0)], [0]
        self._number = defaultdict(int)
        self._unseen = self._linked = 0
        self.feed(html)
        self.close()
        while self._open:
            self._end_last()

    def _end_last(self) -> None:
        tag, block = self._open.pop()
        self._number[tag] -= 1
        self._unseen -= tag in UNSEEN
        self._linked -= tag == "a"
        if block >= 0:
            self.ends[block] = len(self.tags)
            self._around.pop()
            self.pieces.append((self.parents[block], " "))

    def _end(self, tag: str) -> None:
        if self._number[tag] > 0:
            while self._open[-1][0] != tag:
                self._end_last()
            self._end_last()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        here = self._around[-1]
        if tag in EMPTY:
            self.counts[here][FIELDS] += tag == "input"
            self.pieces.append((here, " " if tag in ("br", "hr") else ""))
            return
        if self._open[-1][0] == "head" and tag not in UNSEEN:
            self._end("head")
        if tag == "html":
            return
        if tag in INLINE or tag in UNSEEN or self._unseen:
            if tag == "a":
                self._end("a")
                self.counts[here][LINKS] += not self._unseen
                self._linked += 1
            self.counts[here][FIELDS] += tag in ("button", "select", "textarea")
            self._unseen += tag in UNSEEN
            self._open.append((tag, -1))
            self._number[tag] += 1
            return
        if self._number["p"] > 0:
            self._end("p")
        last = self._open[-1][0]
        if tag in ENDED_BY.get(last, ()):
            self._end(last)
        here = self._around[-1]
        block = len(self.tags)
        self.tags.append(tag)
        self.names.append(tuple(_NAMES.findall(" ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower())))
        self.parents.append(here)
        self.depths.append(self.depths[here] + 1)
        self.ends.append(block + 1)
        self.counts.append([0, 0, 0, 0, 0, 0, 1])
        self.pieces.append((here, " "))
        self._open.append((tag, block))
        self._around.append(block)
        self._number[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in EMPTY:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        here = self._around[-1]
        self.pieces.append((here, data))
        size, counts = len(data.strip()), self.counts[here]
        if size:
            counts[TEXT] += size
            counts[LINKED] += size if self._linked else 0
            counts[SENTENCES] += data.count(". ") + data.count(", ") + data.rstrip().endswith((".", "!", "?"))
            counts[WORDS] += data.count(" ") + 1


def _usual(labels: Counter, totals: Counter) -> dict[str, float]:
    """How much more often than not each name stood for main text, as log-odds."""
    return {k: float(np.log((labels[k] + 1) / (n - labels[k] + 1))) for k, n in totals.items()}


@dataclasses.dataclass
class PageModel:
    tags: dict[str, float]
    names: dict[str, float]
    trees: boosting.Trees | None = None

    def features(self, pages: list[Blocks]) -> np.ndarray:
        """A row for each block of the pages."""
        sizes = np.array([len(p.tags) for p in pages])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        every = np.arange(len(first))
        parent = np.concatenate([p.parents for p in pages]) + first
        end = np.concatenate([p.ends for p in pages]) + first
        depth = np.concatenate([p.depths for p in pages])
        tag = np.array([self.tags.get(t, 0.0) for p in pages for t in p.tags])
        known = [[self.names[n] for n in names if n in self.names] for p in pages for names in p.names]
        low, high = np.array([min(x, default=0.0) for x in known]), np.array([max(x, default=0.0) for x in known])
        lowest, highest, lowest_tag = low.tolist(), high.tolist(), tag.tolist()
        rank, children, last = np.zeros(len(every)), np.zeros(len(every)), [-1] * len(every)
        before = np.full(len(every), -1)
        for i, p in enumerate(parent.tolist()):
            if p == i:
                continue
            lowest[i], highest[i] = min(lowest[i], lowest[p]), max(highest[i], highest[p])
            lowest_tag[i] = min(lowest_tag[i], lowest_tag[p])
            rank[i], before[i], last[p] = children[p], last[p], i
            children[p] += 1
        lowest, highest, lowest_tag = np.array(lowest), np.array(highest), np.array(lowest_tag)
        own = np.concatenate([np.array(p.counts, float) for p in pages])
        own = np.column_stack((own, own[:, TEXT] * (np.minimum(lowest, lowest_tag) < -1)))
        sums = np.vstack((np.zeros(own.shape[1]), np.cumsum(own, axis=0)))
        inside, page = sums[end] - sums[every], (sums[end] - sums[every])[first]
        text, all_text = inside[:, TEXT], np.maximum(page[:, TEXT], 1)
        links = inside[:, LINKED] / np.maximum(text, 1)
        beside = np.where(before >= 0, text[before], 0)
        after = np.zeros(len(every))
        after[before[before >= 0]] = text[before >= 0]
        return np.column_stack((
            tag, tag[parent], lowest_tag, low, high, lowest, highest, depth, rank, children[parent], children,
            np.log1p(text), text / all_text, links, np.log1p(inside[:, LINKS]),
            inside[:, SENTENCES] / np.maximum(inside[:, WORDS], 1), text / np.maximum(inside[:, BLOCKS], 1),
            (sums[every, TEXT] - sums[first, TEXT]) / all_text, (sums[end[first], TEXT] - sums[end, TEXT]) / all_text,
            inside[:, FIELDS], np.log1p(beside), np.log1p(after), np.log1p(own[:, TEXT]), text[parent] / all_text,
            links[parent], inside[:, -1] / np.maximum(text, 1), inside[:, BLOCKS]))

    def main_texts(self, pages: list[Blocks]) -> list[str]:
        """The main text of each page, its blocks joined by single spaces."""
        odds = np.clip(self.trees.margins(self.features(pages)), -8, 8)
        found, at = [], 0
        for page in pages:
            main = choose(page.parents, odds[at:at + len(page.tags)].tolist())
            at += len(page.tags)
            found.append(" ".join("".join(text for block, text in page.pieces if main[block]).split()))
        return found


def choose(parents: list[int], odds: list[float]) -> list[bool]:
    """Which blocks are main text: the consistent choice with the highest sum of ``odds``.

    Main text starts at some blocks, at the cost ``START`` each, and ends at some blocks inside these, at the
    cost ``END``; nothing below such an end is main text. Parents come before their children.
    """
    outside, inside = [0.0] * len(odds), list(odds)
    for i in range(len(odds) - 1, 0, -1):
        outside[parents[i]] += max(outside[i], inside[i] - START)
        inside[parents[i]] += max(inside[i], -END)
    state = [0] * len(odds)  # 0 outside, 1 main text, 2 below its end
    state[0] = int(inside[0] - START > outside[0])
    for i in range(1, len(odds)):
        above = state[parents[i]]
        state[i] = (int(inside[i] - START > outside[i]) if above == 0 else
                    2 if above == 2 or inside[i] < -END else 1)
    return [s == 1 for s in state]


def train(pages: int = 2000) -> PageModel:
    """Fit the model to ``pages`` invented pages, whose layouts :mod:`fleetlens.llm.layouts` describes."""
    labelled = [layouts.labelled_page(seed) for seed in range(pages)]
    read = [Blocks(html) for html, _ in labelled]
    truth = [[False, *labels] for _, labels in labelled]
    tags, main_tags, names, main_names = Counter(), Counter(), Counter(), Counter()
    for page, labels in zip(read, truth):
        for tag, words, main in zip(page.tags, page.names, labels, strict=True):
            tags[tag] += 1
            main_tags[tag] += main
            names.update(words)
            main_names.update(words if main else ())
    model = PageModel(_usual(main_tags, tags), _usual(main_names, Counter({k: n for k, n in names.items() if n > 9})))
    model.trees = boosting.fit(model.features(read), np.concatenate(truth).astype(float))
    return model


def _read(batches: Iterator[pa.RecordBatch], model, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: list[str] = []
        for at in range(0, batch.num_rows, 200):
            texts += model.value.main_texts([Blocks(html or "") for html in batch.column(0).slice(at, 200).to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=names)


def extract(pages: DataFrame, keep: list[str], model: PageModel | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length.

    Character references are decoded, white space becomes single spaces, and blocks are joined in page order.
    A null or empty page, and one without main text, has an empty text. Broken markup is read as browsers do:
    open elements end with the one around them. The model, of fixed size, is sent to every executor.
    """
    session.ship_package(pages.sparkSession)
    result = pages.select(*keep).schema.add("text", "string")
    run = partial(_read, model=pages.sparkSession.sparkContext.broadcast(model or train()), names=result.names)
    return (pages.select(F.col("html").cast("string").alias("html_to_read"), *keep).mapInArrow(run, result)
            .withColumn("n_chars", F.length("text").cast("long")))
