"""Find licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over hashed words and word pairs tells the
licence families apart, and all of them from ordinary paragraphs. It is trained on the
notices below, the paragraphs of the licence texts in ``licences`` and a bounded sample of the corpus. The sample also sets how
sure the model must be: so that it would report at most one ordinary paragraph
in a thousand. It judges every line and every run of neighbouring lines, since notices are often wrapped.
Each report is then compared with its family's notices, which confirms or rejects it.
SPDX tags name their licence themselves and need no model.

A notice of a licence that belongs to no family here is reported as ``Unknown``: it shares the usual phrases with
notices, but no family's name. Paragraphs that several licences have in common go to the family whose text is closest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import shingle_hashes, slices, word_hashes

#: Family of licences that belong to no other one.
UNKNOWN = "Unknown"
#: What licences are called, by family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "AGPL"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0", "Apache"],
    "BSD": ["BSD", "BSD-style", "BSD 3-Clause"],
    "CC-BY": ["Creative Commons Attribution 4.0 International", "CC BY 4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International", "CC BY-NC 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International", "CC BY-SA 4.0"],
    "CC0": ["Creative Commons Zero", "CC0 1.0"],
    "EPL": ["Eclipse Public License 2.0", "EPL 2.0", "EPL"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GPL, version 2 or later", "GPL"],
    "ISC": ["ISC"],
    "LGPL": ["GNU Lesser General Public License", "LGPL, version 2.1", "LGPL"],
    "MIT": ["MIT"],
    "MPL": ["Mozilla Public License, version 2.0", "MPL 2.0", "MPL"],
    "Proprietary": [],
    UNKNOWN: [""],
}
#: How short notices name a licence.
PHRASES = ["Licensed under the {}.", "Licensed under {}.", "Released under the {} license.", "This software is licensed under the {} license.", "It is available under the terms of the {} license."]
#: Other usual short notices.
OTHER_NOTICES = {
    "BSD": ["Use of this source code is governed by a BSD-style license."],
    "CC0": ["To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work."],
    "MPL": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "Proprietary": ["All rights reserved.", "Copyright by the authors. All rights reserved."],
}
NOTICES = {family: [p.format(n) for n in names for p in PHRASES] + OTHER_NOTICES.get(family, []) for family, names in NAMES.items()}
BUCKETS = 1 << 14
#: Share of a notice's word pairs that confirms a report; paragraphs of such likeness don't serve as ordinary ones.
MIN_SIMILARITY = 0.6
#: Paragraphs of licence texts with fewer words, such as headings, are no notices by themselves.
LEAST_WORDS = 8
#: Numbers of neighbouring lines that are judged together. Of any notice up to 72 lines, one of them covers two thirds.
RUNS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
#: A short notice of a family has one of these words; all else in it is said of other licences too.
MARKS = {
    "AGPL": "agpl affero", "Apache": "apache", "BSD": "bsd", "CC-BY": "cc attribution", "CC-BY-NC": "nc noncommercial", "CC-BY-SA": "sa sharealike",
    "CC0": "cc0 zero waived", "EPL": "epl eclipse", "GPL": "gpl gnu", "ISC": "isc", "LGPL": "lgpl lesser", "MIT": "mit", "MPL": "mpl mozilla",
    "Proprietary": "reserved", UNKNOWN: "license licence licensed licenced",
}
_MARKS = [word_hashes([MARKS[family]])[0] for family in NOTICES]
#: A short notice of an unknown licence has one of these pairs of words as well.
_GRANTS = shingle_hashes(word_hashes(["licensed under released under available under distributed under provided under published under"])[0], 2)[::2]
_SPDX = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.IGNORECASE)


def family_notices() -> list[list[str]]:
    """The short notices and the paragraphs of the licence texts, by family."""
    texts = [(files("riskloom.llm") / "licences" / f"{family}.txt").read_text("utf-8") for family in NOTICES]
    return [notices + [p for p in re.split(r"\n\s*\n", text) if len(_words_and_pairs([p])[0]) >= LEAST_WORDS] for notices, text in zip(NOTICES.values(), texts)]


def _words_and_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of each word with the next one (also across texts), and the index of each text's first word."""
    words, first, _ = word_hashes(texts)
    return words, shingle_hashes(words, 2) if len(words) > 1 else words[:0], first


class LicenceModel:
    """Coefficients by bucket and class (class 0: no licence), the least probability of a report, and the notices to compare with."""

    def __init__(self, coefficients: np.ndarray, intercepts: np.ndarray, notices: NoticePairs):
        self.coefficients, self.intercepts, self.notices, self.least = coefficients, intercepts, notices, 0.5
        self.families = list(NOTICES)

    def probabilities(self, words: np.ndarray, pairs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Probability of each class for the runs of words from ``start`` to ``end`` (excluded)."""
        sums = [np.zeros((len(h) + 1, len(self.intercepts))) for h in (words, pairs)]
        for hashes, total in zip((words, pairs), sums):
            np.cumsum(self.coefficients[(hashes % np.uint64(BUCKETS)).astype(np.int64)], axis=0, out=total[1:])
        last = np.maximum(end - 1, start)  # a run has one pair less than words
        size = np.sqrt(np.maximum(end - start + last - start, 1))[:, None]
        inner = np.minimum([start, last], len(pairs))
        margins = (sums[0][end] - sums[0][start] + sums[1][inner[1]] - sums[1][inner[0]]) / size + self.intercepts
        odds = np.exp(margins - margins.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


class NoticePairs:
    """Hashed word pairs of all notices."""

    def __init__(self, notices: list[list[str]]):
        self.family = np.array([f for f, own in enumerate(notices) for _ in own])
        self.pairs = [set(_words_and_pairs([n])[1].tolist()) for own in notices for n in own]
        self.sizes = np.array([len(p) for p in self.pairs])

    @cached_property
    def having(self) -> dict[int, list[int]]:
        found: dict[int, list[int]] = {}
        for i, pairs in enumerate(self.pairs):
            for pair in pairs:
                found.setdefault(pair, []).append(i)
        return found

    def shared(self, pairs: np.ndarray) -> np.ndarray:
        """How many of each notice's word pairs are among ``pairs``."""
        hits = [i for pair in set(pairs.tolist()) for i in self.having.get(pair, ())]
        return np.bincount(np.array(hits, np.int64), minlength=len(self.pairs))

    def ordinary(self, text: str) -> bool:
        """Whether the text neither holds a notice nor is mostly a part of one."""
        own = _words_and_pairs([text])[1]
        shared = self.shared(own)
        return bool((shared < MIN_SIMILARITY * self.sizes).all() and (shared.max() < 3 or shared.max() < MIN_SIMILARITY * len(set(own.tolist()))))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("paragraph", "text"))


def train(docs: DataFrame, max_paragraphs: int = 4_000, max_characters: int = 10_000) -> LicenceModel:
    """Fit on the notices and about ``max_paragraphs`` paragraphs of the corpus, from documents drawn by a hash of doc_id.

    Paragraphs of more than ``max_characters`` don't serve for training; all are scanned.
    """
    share = min(1.0, max_paragraphs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # One paragraph a document, by hash, so that documents with many do not fill the sample.
    one = _paragraphs(drawn).where("trim(text) <> ''").where(F.length("text") <= max_characters)
    one = one.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("doc_id", "paragraph")).alias("text"))
    notices = family_notices()
    known = NoticePairs(notices)
    ordinary = [r.text for r in one.select("text").orderBy("text").collect() if known.ordinary(r.text)]
    held, fitted = ordinary[::2], ordinary[1::2]
    # Short notices count more: they have few words to be told by.
    labelled = [(0.0, t) for t in fitted]
    labelled += [(i + 1.0, n) for i, (short, own) in enumerate(zip(NOTICES.values(), notices)) for n in own for _ in range(20 if n in short else 2)]

    rows = []
    for label, text in labelled:
        words, pairs, _ = _words_and_pairs([text])
        own, n = np.unique(np.concatenate([words, pairs]) % np.uint64(BUCKETS), return_counts=True)
        rows.append((label, Vectors.sparse(BUCKETS, own.tolist(), (n / np.sqrt(max(1, n.sum()))).tolist())))
    table = docs.sparkSession.createDataFrame(rows, ["label", "features"]).coalesce(2)
    fit = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, standardization=False).fit(table)
    model = LicenceModel(fit.coefficientMatrix.toArray().T.copy(), fit.interceptVector.toArray(), known)
    if held:
        words, pairs, first = _words_and_pairs(held)
        model.least = max(0.5, float(np.quantile(1 - model.probabilities(words, pairs, first[:-1], first[1:])[:, 0], 0.999)))
    return model


def _runs(doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of each run to judge: it starts and ends with a word and stays in one document."""
    lines, worded = np.arange(len(doc)), np.diff(first) > 0
    found = []
    for n in RUNS:
        start = lines[: max(0, len(lines) - n + 1)]
        end = start + n - 1
        own = (doc[start] == doc[end]) & worded[start] & worded[end]
        found.append((start[own], end[own]))
    return np.concatenate([s for s, _ in found]), np.concatenate([e for _, e in found])


def find_notices(texts: list[str | None], model: LicenceModel, min_similarity: float = MIN_SIMILARITY) -> Iterator[tuple[int, int, int, str, float, float]]:
    """(text, first line, lines, family, probability, similarity) of all notices; of overlapping runs the one that has most of a notice counts."""
    split = [(t or "").split("\n") for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(s) for s in split])
    begin = np.searchsorted(doc, np.arange(len(texts)))
    words, pairs, first = _words_and_pairs([line for s in split for line in s])
    start, end = _runs(doc, first)
    chances = model.probabilities(words, pairs, first[start], first[end + 1])
    inside = lambda a, b: pairs[first[a] : max(first[a], first[b + 1] - 1)]
    met = []
    for at in np.flatnonzero(1 - chances[:, 0] > model.least).tolist():
        a, b = int(start[at]), int(end[at])
        shared = model.notices.shared(inside(a, b))
        likeness = shared / model.notices.sizes
        marked = np.array([np.isin(marks, words[first[a] : first[b + 1]]).any() for marks in _MARKS])
        marked[model.families.index(UNKNOWN)] &= np.isin(_GRANTS, inside(a, b)).any()
        likeness[~marked[model.notices.family] & (model.notices.sizes < LEAST_WORDS)] = 0
        # Families have paragraphs in common, so the closer text counts as well as the model.
        best = int((likeness * chances[at, 1:][model.notices.family]).argmax())
        if likeness[best] >= min_similarity:
            met.append((-int(shared[best]), b - a, a, best, float(1 - chances[at, 0])))
    taken: set[int] = set()
    for shared, more, a, best, chance in sorted(met):
        b, notice = a + more, model.notices.pairs[best]
        if not taken.isdisjoint(range(a, b + 1)):
            continue
        has = lambda a, b: len(notice.intersection(inside(a, b).tolist()))
        while a < b and has(a + 1, b) == -shared:
            a += 1
        while a < b and has(a, b - 1) == -shared:
            b -= 1
        taken.update(range(a, b + 1))
        yield int(doc[a]), a - int(begin[doc[a]]), b - a + 1, model.families[model.notices.family[best]], chance, -shared / len(notice)
    for i, text in enumerate(texts):
        for tag in _SPDX.finditer(text or ""):
            line = text.count("\n", 0, tag.start())
            if int(begin[i]) + line not in taken:
                yield from ((i, line, 1, family, 1.0, 1.0) for family in spdx_families(tag[1]))


def spdx_families(expression: str) -> list[str]:
    """Families of the licences in an SPDX expression, in order."""
    names = re.findall(r"[A-Za-z][\w.+-]*", re.sub(r"\bWITH\s+\S+", "", expression, flags=re.IGNORECASE))
    named = [n for n in names if n.upper() not in ("AND", "OR", "NONE", "NOASSERTION")]
    found = [max((f for f in NOTICES if re.match(rf"{f}(-|$)", name, re.IGNORECASE)), key=len, default=UNKNOWN) for name in named]
    return list(dict.fromkeys(found))


def scan(docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, paragraph (number of the first line), lines, family, probability and similarity of every confirmed licence notice.

    Null, empty and blank paragraphs are never reported; repeated rows are reported as often as they come. Where two notices
    fit equally well, the one on fewer lines, then the earlier one counts. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id")
            found = sorted(find_notices(batch.column("text").to_pylist(), shared.value, min_similarity))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (ids[i].as_py(), *notice))) for i, *notice in found], schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("paragraph", pa.int32()), ("lines", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]
    )
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(classify, "doc_id long, paragraph int, lines int, family string, probability double, similarity double")
