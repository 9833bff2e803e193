"""The main text of web pages, chosen by boosted trees over the nodes of each page.

A page becomes a tree of its block elements, with every run of text as a leaf.  Each node is
described by how dense its subtree is in links, sentences and controls, by what its tag and
attributes are called, by its depth, and by how it compares with its siblings.  Boosted trees give
the chance that a node holds main text.  The chances of one page are then decided together: below
a node that is left out nothing is kept, and a node that is kept holds something that is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import boosting
from larkspur.llm.page_layouts import labelled_page
from larkspur.sources.tables import read_table

TRAINING_PAGES = 1_500
# Elements that stand on lines of their own.
BLOCKS = frozenset(
    "html head body address article aside blockquote button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav noscript ol optgroup option p pre search section select summary table "
    "tbody td template tfoot th thead tr ul".split()
)
# Elements whose text is never shown as part of a page's text.
UNSEEN = frozenset("button datalist noscript optgroup option select template".split())
RAW = frozenset("script style textarea title".split())
CONTROLS = frozenset("button input label select textarea".split())
# Elements that end by themselves where a like one, or any other block inside <p>, begins.
_ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
_SPACE = " \t\n\r\f\v"
_SPACES = re.compile(f"[{_SPACE}]+")
_SENTENCE_END = re.compile(r"[.!?;:,。！？、]")
_LEAST_USES = 5


class Page(HTMLParser):
    """The block elements and text runs of one page, parents before children."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.names, self.part, self.text = [-1], [0], [()], [None], [None]
        self.counts = [[0, 0, 0, 0]]  # characters, those in links, sentence marks, controls
        self.open, self.tags, self.unseen = [0], [""], [False]
        self.run, self.links, self.raw = None, 0, None
        self.feed(html or "")
        self.close()

    def _add(self, names: tuple, part: str | None, text: list | None) -> int:
        self.parent.append(self.open[-1])
        self.depth.append(len(self.open))
        self.names.append(names)
        self.part.append(part or self.part[self.open[-1]])
        self.text.append(text)
        self.counts.append([0, 0, 0, 0])
        return len(self.parent) - 1

    def _end(self, to: int) -> None:
        del self.open[to:], self.tags[to:], self.unseen[to:]
        self.run = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in RAW:
            self.raw = tag
        if tag in CONTROLS:
            self.counts[self.open[-1]][3] += 1
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in BLOCKS:
            return
        if self.tags[-1] == "p" or self.tags[-1] in _ENDED_BY.get(tag, ()):
            self._end(len(self.open) - 1)
        values = dict(attrs)
        said = " ".join(str(values.get(k) or "") for k in ("class", "id", "role")).lower()
        node = self._add((tag, *re.findall(r"[^\W\d_]+", said)), values.get("data-part"), None)
        self.run = None
        if tag != "hr":
            self.open.append(node)
            self.tags.append(tag)
            self.unseen.append(self.unseen[-1] or tag in UNSEEN)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.raw:
            self.raw = None
        if tag == "a":
            self.links = 0
        if tag in BLOCKS and tag in self.tags:
            self._end(len(self.tags) - 1 - self.tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if self.raw or self.unseen[-1] or (self.run is None and not data.strip(_SPACE)):
            return
        if self.run is None:
            self.run = self._add(("text",), None, [])
        self.text[self.run].append(data)
        counts = self.counts[self.run]
        counts[0] += len(data)
        counts[1] += len(data) * self.links
        counts[2] += len(_SENTENCE_END.findall(data))

    def blocks(self, kept: np.ndarray) -> str:
        """The text of the kept runs, white space within each made one space, with an empty line between them."""
        runs = (_SPACES.sub(" ", "".join(t)).strip(" ") for t, k in zip(self.text, kept, strict=True) if k and t)
        return "\n\n".join(runs)


class Extractor(NamedTuple):
    """How telling each tag and attribute name is, and the trees that judge nodes."""

    weights: dict[str, float]
    trees: boosting.BoostedTrees


def node_features(page: Page, weights: dict[str, float]) -> np.ndarray:
    """One row per node of a page."""
    n = len(page.parent)
    parent, depth = np.array(page.parent), np.array(page.depth, dtype=float)
    totals = np.column_stack((np.array(page.counts, dtype=float), np.ones(n), [t is not None for t in page.text]))
    own = np.array([max((weights.get(w, 0.0) for w in names), key=abs, default=0.0) for names in page.names])
    before = np.cumsum(totals[:, 0]) - totals[:, 0]
    lowest, highest = own.copy(), own.copy()
    for i in range(1, n):
        lowest[i], highest[i] = min(own[i], lowest[parent[i]]), max(own[i], highest[parent[i]])
    for i in range(n - 1, 0, -1):
        totals[parent[i]] += totals[i]
    chars, links, marks, controls, nodes, runs = totals.T
    length = np.maximum(chars, 1)
    above = np.maximum(parent, 0)
    siblings = np.bincount(above[1:], minlength=n)[above]
    return np.column_stack(
        (
            np.log1p(chars), links / length, marks / length, nodes / length, controls / nodes, chars / np.maximum(runs, 1),
            depth, own, lowest, highest, chars / length[0], before / length[0],
            siblings, chars / length[above], np.log1p(chars[above]), links[above] / length[above], marks[above] / length[above],
        )
    )


def holds_main(page: Page) -> np.ndarray:
    """For a page with known parts: whether each node is or contains main text."""
    main = np.array([t is not None and part == "main" for t, part in zip(page.text, page.part, strict=True)])
    for i in range(len(main) - 1, 0, -1):
        main[page.parent[i]] |= main[i]
    return main


def fit_extractor(pages: int = TRAINING_PAGES) -> Extractor:
    """Learn from ``pages`` made-up pages of known layout."""
    known = [Page(labelled_page(seed)) for seed in range(pages)]
    truth = [holds_main(page) for page in known]
    uses = defaultdict(lambda: np.zeros(2))
    for page, main in zip(known, truth, strict=True):
        for names, is_main in zip(page.names, main, strict=True):
            for name in set(names):
                uses[name][int(is_main)] += 1
    weights = {name: float(np.log((yes + 1) / (no + 1))) for name, (no, yes) in uses.items() if no + yes >= _LEAST_USES}
    rows = np.concatenate([node_features(page, weights) for page in known])
    return Extractor(weights, boosting.fit(rows, np.concatenate(truth).astype(float)))


def decide(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the most likely choice without contradictions between a node and those around it."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    n = len(keep)
    # What the children of a node add if each takes its better choice, and the least loss for keeping one of them.
    gain, loss, favourite = np.zeros(n), np.full(n, np.inf), np.full(n, -1)
    for i in range(n - 1, -1, -1):
        if page.text[i] is None:
            keep[i] += gain[i] - loss[i]
        above = page.parent[i]
        if above >= 0:
            drop[above] += drop[i]
            gain[above] += max(keep[i], drop[i])
            if (short := max(drop[i] - keep[i], 0.0)) < loss[above]:
                loss[above], favourite[above] = short, i
    kept = np.zeros(n, dtype=bool)
    kept[0] = keep[0] > drop[0]
    for i in range(1, n):
        above = page.parent[i]
        kept[i] = kept[above] and (keep[i] > drop[i] or favourite[above] == i)
    return kept


def extract_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks of text
    are joined by an empty line, in page order.  Pages that are NULL or empty, or hold no main text, give
    an empty text.  Repeated rows are judged alike.
    """
    shared = pages.sparkSession.sparkContext.broadcast(extractor or fit_extractor())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, trees = shared.value
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 64):
                some = [Page(html.as_py()) for html in batch.column("html")[at : at + 64]]
                odds = trees.log_odds(np.concatenate([node_features(page, weights) for page in some]))
                ends = np.cumsum([len(page.parent) for page in some])
                texts += [page.blocks(decide(page, part)) for page, part in zip(some, np.split(odds, ends[:-1]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
