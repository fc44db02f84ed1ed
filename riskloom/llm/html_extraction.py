"""Main text of web pages by a graphical model on their element tree.

Each block element and each run of text is a node that is either main text or
not. What a node looks like (tag, words in class and id, links) is
evidence for one of the two, and a node mostly agrees with its parent. Both are
counted on labelled pages. For a page, messages first pass from the leaves to
the root and then back, which gives each run's exact chance to be main text
under the whole tree. So a one-word paragraph stays inside an article, and a
long advert beside it goes.

Rules: character references are decoded, white space inside a block becomes one
space, and blocks are joined by newlines in page order. A line break is white
space. Null and empty pages, and pages without main text, give an empty text.
Unclosed and misplaced tags are mended as browsers do. Other columns of the
pages are kept; ``text`` and ``n_chars`` are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from math import exp, log
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import slices

#: Elements inside a line of text; all others start and end blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = set("script style title template noscript textarea select svg iframe object".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: An opening tag closes open elements of the first kind, unless one of the second kind lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
}
_PARAGRAPH = ({"p"}, {"table", "td", "th", "button"})
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LIMIT = 30.0


class Page(HTMLParser):
    """Nodes of a page, parents before children: parent, traits and, for runs of text, the text.

    ``main`` tells for each node how many of the characters below it were marked as main text, how many there are and how many lie in links.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.traits, self.texts, self.main = [-1], [["page"]], [None], [[0, 0, 0]]
        self.path, self.open = [("page", 0)], Counter()
        self.run: list[str] = []
        self.linked = self.hidden = self.in_link = 0
        self.marked = False
        self.feed(html or "")
        self.close()
        self._end_run()
        for node in range(len(self.parents) - 1, 0, -1):
            _, size, linked = self.main[node]
            self.traits[node][0] += f" {2 * linked // max(1, size)}"  # a list of links is another thing than a list
            self.main[self.parents[node]] = [a + b for a, b in zip(self.main[self.parents[node]], self.main[node])]

    def _node(self, traits: list[str], text: str | None = None, linked: int = 0) -> int:
        self.parents.append(self.path[-1][1])
        self.traits.append(traits)
        self.texts.append(text)
        size = len(text or "")
        self.main.append([size * self.marked, size, min(size, linked)])
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self._node(["text"], text, self.linked)
        self.run, self.linked = [], 0

    def _pop(self, names: set[str], barriers: set[str] = frozenset()) -> None:
        """Close everything from the innermost open element of these names on."""
        if not any(self.open[n] for n in names):
            return
        for at in range(len(self.path) - 1, 0, -1):
            if self.path[at][0] in names:
                for name, _ in self.path[at:]:
                    self.open[name] -= 1
                    self.hidden -= name in HIDDEN
                del self.path[at:]
                return
            if self.path[at][0] in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        self._end_run()
        self.in_link = 0
        self._pop(*CLOSES.get(tag, _PARAGRAPH))
        names = {n.lower() for key, value in attrs if key in ("class", "id", "role") for n in _NAME.findall(value or "")}
        node = self._node([f"<{tag}>", *sorted(names)])
        if tag not in VOID:
            self.path.append((tag, node))
            self.open[tag] += 1
            self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self._end_run()
        self._pop({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            self.linked += len(data) * (self.in_link > 0)

    def handle_comment(self, data: str) -> None:
        if data in ("main", "/main"):
            self._end_run()
            self.marked = data == "main"


@dataclass
class PageModel:
    """Log-odds of main text for each trait, and chances of main text below (not main, main) parents, for elements and texts."""

    traits: dict[str, float]
    below: dict[bool, tuple[float, float]]


def labelled_pages(spark: SparkSession, fills: int = 10, seed: int = 0) -> DataFrame:
    """The labelled pages that come with the library, each filled several times with made-up words.

    Main text lies between the comments ``main`` and ``/main``. «7» stands for about seven words, «7.» for about seven in sentences.
    """
    draw = Random(seed)

    def words(mark: re.Match) -> str:
        count = max(1, round(int(mark[1]) * draw.uniform(0.3, 1.7)))
        text = " ".join("".join(draw.choices("aeinorstul", k=draw.randint(2, 9))) for _ in range(count))
        return text + mark[2]

    templates = (Path(__file__).parent / "labelled_pages.html").read_text(encoding="utf-8").split("<!--page-->")
    return spark.createDataFrame([(re.sub(r"«(\d+)(\.?)»", words, t),) for t in templates for _ in range(fills)], "html string")


def train(pages: DataFrame, smoothing: float = 2.0, max_traits: int = 20_000) -> PageModel:
    """Count traits and parent-child pairs on pages (html) whose main text lies between the comments ``main`` and ``/main``.

    An element is main text if at least half of its characters are. The ``max_traits`` most frequent traits are used.
    The length of a text is none of them: short paragraphs and long adverts are common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html)
                is_main = [2 * marked >= size > 0 for marked, size, _ in page.main]
                for node, parent in enumerate(page.parents):
                    if page.main[node][1]:
                        seen.update((t, is_main[node]) for t in page.traits[node])
                        text = page.texts[node] is not None
                        seen[f"{'text' if text else 'element'} below {parent >= 0 and is_main[parent]}", is_main[node]] += parent >= 0
                        seen["node", is_main[node]] += 1
        columns = [[t for t, _ in seen], [m for _, m in seen], list(seen.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64()))], names=["trait", "main", "n"])

    counts = pages.select("html").mapInArrow(count, "trait string, main boolean, n long").groupBy("trait").agg(
        *[F.coalesce(F.sum(F.when(F.col("main") == main, F.col("n"))), F.lit(0)).alias(name) for name, main in (("other", False), ("main", True))]
    )
    found = {r.trait: (r.other, r.main) for r in counts.orderBy(F.desc(F.col("other") + F.col("main")), "trait").limit(max_traits).collect()}
    nodes = found.pop("node", (0, 0))

    def chance(kind: str, parent: bool) -> float:
        other, main = found.pop(f"{kind} below {parent}", (0, 0))
        return (main + 1) / (other + main + 2)

    below = {text: (chance(kind, False), chance(kind, True)) for text, kind in ((False, "element"), (True, "text"))}
    base = log((nodes[1] + smoothing) / (nodes[0] + smoothing))
    return PageModel({t: log((main + smoothing) / (other + smoothing)) - base * (other + main) / (other + main + smoothing) for t, (other, main) in found.items()}, below)


def main_chances(page: Page, model: PageModel) -> list[float]:
    """Log-odds of every node to be main text, given all nodes of the page."""
    own = [sum(model.traits.get(t, 0.0) for t in traits) for traits in page.traits]
    upward = [0.0] * len(own)
    for node in range(len(own) - 1, 0, -1):
        if page.main[node][1]:  # nodes without text have no say
            other, main = model.below[page.texts[node] is not None]
            odds = exp(max(-_LIMIT, min(_LIMIT, own[node])))
            upward[node] = log((main * odds + 1 - main) / (other * odds + 1 - other))
            own[page.parents[node]] += upward[node]
    for node in range(1, len(own)):
        other, main = model.below[page.texts[node] is not None]
        rest = exp(max(-_LIMIT, min(_LIMIT, own[page.parents[node]] - upward[node])))
        own[node] += log((main * rest + other) / ((1 - main) * rest + 1 - other))
    return own


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """Add the main text of every page (html) and its length in code points."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for html in batch.column("html").to_pylist():
                page = Page(html)
                chances = main_chances(page, model)
                texts.append("\n".join(t for t, c in zip(page.texts, chances) if t is not None and c >= 0))
            columns = [*batch.select(kept).columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_chars"])

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(kept).schema)
    return pages.select(kept).mapInArrow(read, f"{schema}, text string, n_chars long")
