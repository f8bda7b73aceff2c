"""The main text of web pages.

Gradient-boosted trees judge every block element of a page by the text and
links inside it, its tag and attribute words, its depth and its siblings.
Choices are then made for the whole tree at once: an element is kept whole,
dropped whole, or opened and decided child by child, whichever is most
probable, so that no element is kept inside a dropped one.

The trees learn from a bounded sample of pages whose own markup says what is
the article and what surrounds it.  They see every such page twice, the second
time without the words that name the article, so they also learn to find the
article of a page whose markup names none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tables import stored, text_slices
from wattlake.session import fresh_folder

TRAINING_PAGES = 600
TOKENS = 40
# Elements without content, and elements whose text is never shown as text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style noscript template svg canvas iframe object select option textarea".split())
# Elements that run inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
# Opening one of these ends an open one of the same set.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = set("ul ol dl table".split())
# Words in tags, classes, ids and roles by which pages mark their parts.
ARTICLE = set("article main articlebody maincontent".split())
SURROUNDINGS = set("nav navigation navbar menu breadcrumb breadcrumbs header banner masthead footer contentinfo aside "
                   "sidebar complementary form search ad ads advert adverts advertisement sponsored promo notice alert "
                   "cookie cookies consent newsletter subscribe comment comments disqus related share social "
                   "popup modal".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """A block element: where it stands, what marks it and what it holds."""

    tag: str
    parent: int
    depth: int
    tokens: set[str]
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    elements: int = 1


class Page(HTMLParser):
    """Block elements of a page and its runs of text, each with its element."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Element("", -1, 0, set())]
        self.texts: list[tuple[int, list[str]]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._links = self._hidden = 0
        self._fresh = True
        self.feed(html)
        self.close()
        for block in reversed(self.blocks[1:]):
            above = self.blocks[block.parent]
            for name in ("chars", "link_chars", "stops", "elements"):
                setattr(above, name, getattr(above, name) + getattr(block, name))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._add(" ")
        if tag in VOID:
            self._fresh |= tag == "hr"
            return
        if tag not in INLINE:
            self._close_implied(tag)
            self._fresh = True
            at = self._open[-1][1]
            marks = " ".join(str(v) for k, v in attrs if k in ("class", "id", "role", "itemprop") and v)
            node = Element(tag, at, self.blocks[at].depth + 1, {tag, *_WORD.findall(marks.lower())})
            self.blocks[at].children.append(len(self.blocks))
            self.blocks.append(node)
            self._open.append((tag, len(self.blocks) - 1))
        else:
            self._open.append((tag, self._open[-1][1]))
        self._links += tag == "a"
        self._hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._pop(i)
                return
            if tag in INLINE and self._open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._add(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` up to its end, whatever it holds, as browsers do."""
        return self.rawdata.find(">", i) + 1 or -1

    def _close_implied(self, tag: str) -> None:
        if tag == "body":
            ends = {"head"}
        else:
            ends = ENDS.get(tag, set()) | {"p"}
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if name in ends:
                self._pop(i)
                return
            if name not in INLINE and (name in LISTS or tag not in ENDS):
                return

    def _pop(self, to: int) -> None:
        for tag, _ in self._open[to:]:
            self._links -= tag == "a"
            self._hidden -= tag in HIDDEN
            self._fresh |= tag not in INLINE
        del self._open[to:]

    def _add(self, data: str) -> None:
        at = self._open[-1][1]
        if self._fresh:
            self.texts.append((at, []))
            self._fresh = False
        self.texts[-1][1].append(data)
        size = len(data.strip())
        block = self.blocks[at]
        block.chars += size
        block.link_chars += size if self._links else 0
        block.stops += sum(map(data.count, ".,;:!?"))

    def text(self, keep: np.ndarray) -> str:
        """Text of the kept elements: white space in a block becomes one space,
        and one space joins blocks."""
        blocks = (" ".join("".join(parts).split()) for at, parts in self.texts if keep[at])
        return " ".join(b for b in blocks if b)

    def features(self, vocabulary: list[str], hidden: frozenset[str] | set[str] = frozenset()) -> np.ndarray:
        """One row per block element, as if the page had none of the ``hidden`` words."""
        whole = max(1, self.blocks[0].chars)
        named = any((b.tokens & ARTICLE) - hidden for b in self.blocks)
        places = {t: i for i, t in enumerate(vocabulary) if t not in hidden}
        words = np.zeros((len(self.blocks), len(vocabulary)))
        same = Counter((b.parent, b.tag) for b in self.blocks)
        rows = []
        for i, block in enumerate(self.blocks):
            above = self.blocks[max(0, block.parent)]
            if i:
                words[i] = words[block.parent]
            words[i, [places[t] for t in block.tokens if t in places]] = 1
            rows.append([
                np.log1p(block.chars), block.chars / block.elements, block.chars / whole,
                block.link_chars / max(1, block.chars), block.stops / max(1, block.chars),
                block.depth, len(above.children), same[block.parent, block.tag] / max(1, len(above.children)),
                block.chars / max(1, above.chars), len(block.children), named])
        return np.hstack([np.array(rows, dtype=np.float64), words])

    def marked(self) -> np.ndarray:
        """1 for elements that the markup puts into the article, 0 for those it
        puts around it, NaN for elements that hold both or on unmarked pages."""
        labels = np.zeros(len(self.blocks))
        has_article = any(b.tokens & ARTICLE for b in self.blocks)
        for i, block in enumerate(self.blocks):
            above = labels[block.parent] if i else np.nan
            labels[i] = (0 if block.tokens & (SURROUNDINGS | HIDDEN) else
                         above if above == 0 or above == 1 else
                         1 if block.tokens & ARTICLE or (not has_article and block.tag == "p") else np.nan)
        for i in range(len(self.blocks) - 1, 0, -1):
            if labels[i] == 0 and labels[self.blocks[i].parent] == 1:
                labels[self.blocks[i].parent] = np.nan
        return labels


@dataclass
class BlockModel:
    """Boosted trees as arrays: feature (-1 at leaves), threshold, children, value."""

    vocabulary: list[str]
    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, page: Page) -> np.ndarray:
        """How much more probable than not it is that each element is main text."""
        if not self.trees:
            return np.nan_to_num(page.marked() * 8 - 4)
        rows = page.features(self.vocabulary)
        total = np.zeros(len(rows))
        for weight, feature, threshold, children, value in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[at] >= 0).any():
                right = rows[np.arange(len(rows)), feature[at]] > threshold[at]
                at = np.where(inner, children[at, right.astype(int)], at)
            total += weight * value[at]
        return 2 * total


def choose_blocks(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which elements to keep, so that the choices of the whole tree are most
    probable and never keep an element inside a dropped one."""
    size = len(page.blocks)
    kept, dropped = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    # An element that is opened is neither: it costs as much as a coin toss.
    opened = np.full(size, np.log(0.5))
    for i in range(size - 1, 0, -1):
        above = page.blocks[i].parent
        kept[above] += kept[i]
        dropped[above] += dropped[i]
        opened[above] += max(kept[i], dropped[i], opened[i])
    result = np.zeros(size, bool)
    state = np.zeros(size, np.int8)
    for i, block in enumerate(page.blocks):
        above = state[block.parent] if i else 2
        state[i] = above if above < 2 else int(np.argmax([dropped[i], kept[i], opened[i] if block.children else -np.inf]))
        result[i] = state[i] == 1 or (state[i] == 2 and log_odds[i] > 0)
    return result


def learn_blocks(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BlockModel:
    """Fit the trees on a sample of at most ``training_pages`` pages.

    The sample takes the pages with the smallest hashes; equal pages count once.
    If their markup names no article or nothing around it, the model has no
    trees and elements are judged by their markup alone.
    """
    hashed = pages.where("length(html) > 0").select("html", F.xxhash64("html").alias("hash"))
    smallest = hashed.select("hash").distinct().orderBy("hash").limit(training_pages)
    sample = stored(hashed.join(F.broadcast(smallest), "hash").dropDuplicates(["hash"]).select("html"), "page-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                seen.update(set().union(*(b.tokens for b in Page(html).blocks)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         ["token", "pages"])

    # The most frequent words, and all that mark parts of a page, however rare.
    marks = ARTICLE | SURROUNDINGS
    found = (sample.mapInArrow(count, "token string, pages long").groupBy("token").agg(F.sum("pages").alias("pages"))
             .orderBy(F.desc(F.col("token").isin(*marks)), F.desc("pages"), "token").limit(TOKENS + len(marks)).collect())
    ranked = [r["token"] for r in sorted(found, key=lambda r: (-r["pages"], r["token"]))]
    vocabulary = ranked[:TOKENS] + [t for t in ranked[TOKENS:] if t in marks]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html)
                labels = page.marked()
                known = ~np.isnan(labels)
                for hidden in (set(), ARTICLE):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(labels[known]),
                         pa.array(page.features(vocabulary, hidden)[known].tolist(), pa.list_(pa.float64()))],
                        ["label", "features"])

    examples = stored(sample.mapInArrow(rows, "label double, features array<double>"), "page-examples")
    if examples.select("label").distinct().count() < 2:
        return BlockModel(vocabulary, [])
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.5, seed=1).fit(
        examples.select("label", array_to_vector("features").alias("features")))
    path = fresh_folder(pages.sparkSession, "page-model")
    model.write().save(path)
    nodes = pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
    trees = []
    for tree, weight in enumerate(model.treeWeights):
        mine = nodes[nodes["treeID"] == tree].sort_values("id")
        feature = np.array([s["featureIndex"] for s in mine["split"]])
        threshold = np.array([s["leftCategoriesOrThreshold"][0] if f >= 0 else 0.0
                              for s, f in zip(mine["split"], feature)])
        trees.append((weight, feature, threshold, mine[["leftChild", "rightChild"]].to_numpy(),
                      mine["prediction"].to_numpy()))
    return BlockModel(vocabulary, trees)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """page_id, url, text and n_chars of every page, from its whole html.

    Character references are decoded; nothing of a kept element is cut.  A null,
    empty or textless page has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = []
                for html in part.column("html").to_pylist():
                    page = Page(html or "")
                    texts.append(page.text(choose_blocks(page, model.log_odds(page))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
