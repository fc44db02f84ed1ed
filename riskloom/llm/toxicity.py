"""Score documents for toxicity by their highest-scoring passages.

Training counts how many toxic and clean labelled documents have each word
and each word beginning. A word's log-odds of standing in a toxic document are smoothed by
a Dirichlet prior centred on its beginning, whose own prior is the share of toxic documents, so
unseen inflections of known words count as well. Scoring walks once over a text's words and
finds every maximal-scoring segment: known toxic words add their log-odds, every other
word costs a little. Segment scores of clean documents follow an
extreme-value law, fitted on the clean training documents; under it, the
chance that a clean text of that length has such segments becomes the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, mix, slices, word_hashes

STEM_BYTES = 5
#: Weight of a prior, in documents.
PRIOR = 2.0
#: Log-odds above those of the corpus from which a word counts as toxic, and documents that must support it.
LEAST_LOG_ODDS, LEAST_DOCUMENTS = 3.5, 5
#: What every other word costs, in units of log-odds.
DRIFT = 0.05
#: Chance under the clean law at which a document's score is 0.5.
SIGNIFICANCE = 0.001


@dataclass
class ToxicWords:
    """Hashes of toxic words and beginnings (sorted) with their log-odds, and the law of clean segments."""

    hashes: np.ndarray
    log_odds: np.ndarray
    decay: float = 1.0
    rate: float = 1e-4


def training_rows(docs: DataFrame, labels: DataFrame, max_documents: int, least_toxic: int = 1_000) -> DataFrame:
    """text and toxic (0/1) of about ``max_documents`` labelled documents, drawn by a hash of doc_id.

    Where toxic ones are rare, more of them are drawn, up to ``least_toxic``; log-odds are taken against the share in the sample.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.toDF("doc_id", "toxic")
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = min(1.0, max_documents / max(1, sum(sizes.values())))
    toxic_share = max(share, min(1.0, least_toxic / max(1, sizes.get(1, 0))))
    wanted = F.when(F.col("toxic") == 1, int(toxic_share * 1_000_000)).otherwise(int(share * 1_000_000))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(drawn, "doc_id").select("text", "toxic")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, first, stems = word_hashes(batch.column("text").to_pylist(), STEM_BYTES)
        of = np.repeat(np.arange(batch.num_rows), np.diff(first))
        # Each word counts with its beginning, and each beginning by itself, which its stem of 0 tells.
        of, words, stems = np.tile(of, 2), np.concatenate([words, stems]), np.concatenate([stems, np.zeros_like(stems)])
        once = np.unique(mix(words ^ mix(of.astype(np.uint64)) ^ (stems == 0)), return_index=True)[1]
        toxic = batch.column("toxic").to_numpy()[of[once]]
        yield pa.RecordBatch.from_arrays([pa.array(words[once].view(np.int64)), pa.array(stems[once].view(np.int64)), pa.array(toxic)], ["word", "stem", "toxic"])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicWords:
    """Fit on about ``max_documents`` labelled documents; without both labels, no word is toxic."""
    rows = checkpointed(training_rows(docs, labels, max_documents))
    clean, toxic = (rows.where(F.col("toxic") == y).count() for y in (0, 1))
    if not clean or not toxic:
        return ToxicWords(np.array([], np.uint64), np.array([]))
    counted = rows.mapInArrow(_document_counts, "word long, stem long, toxic int")
    # Words of no toxic document are dropped after counting: they cannot be toxic.
    counts = counted.groupBy("word", "stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    counts = checkpointed(counts.where(f"bad >= {LEAST_DOCUMENTS} or (bad > 0 and stem <> 0)"))
    share = toxic / (clean + toxic)
    smooth = lambda bad, n, prior: (bad + PRIOR * prior) / (n + PRIOR)
    stems = counts.where("stem = 0").select(F.col("word").alias("stem"), smooth(F.col("bad"), F.col("n"), F.lit(share)).alias("p"))
    words = counts.where("stem <> 0").join(stems, "stem", "left").select(
        "word", "bad", smooth(F.col("bad"), F.col("n"), F.coalesce("p", F.lit(share))).alias("p")
    ).where(f"bad >= {LEAST_DOCUMENTS}").drop("bad")
    odds = F.log(F.col("p") / (1 - F.col("p"))) - log(share / (1 - share))
    listed = stems.select(F.col("stem").alias("word"), "p").union(words).select("word", odds.alias("log_odds")).where(F.col("log_odds") >= LEAST_LOG_ODDS)
    table = listed.groupBy("word").agg(F.max("log_odds").alias("log_odds")).toPandas()
    hashes = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicWords(hashes[order], table["log_odds"].to_numpy(float)[order])
    return _calibrated(model, rows.where("toxic = 0"))


def _calibrated(model: ToxicWords, clean: DataFrame) -> ToxicWords:
    """Fit the law of segments in clean text: ``rate`` a word, decaying exponentially with the score."""
    shared = clean.sparkSession.sparkContext.broadcast(model)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(segments(batch.column("text").to_pylist(), shared.value))
            scores = [s for _, own in found for _, _, s in own]
            yield pa.RecordBatch.from_pylist([{"words": sum(n for n, _ in found), "n": len(scores), "total": float(sum(scores))}])

    words, n, total = clean.mapInArrow(totals, "words long, n long, total double").agg(F.sum("words"), F.sum("n"), F.sum("total")).first()
    # One imagined segment of average log-odds keeps the law defined where clean texts have none.
    total, n = (total or 0) + 1.0, (n or 0) + 1
    return ToxicWords(model.hashes, model.log_odds, n / total, n / max(1, words or 0))


def maximal_segments(at: list[int], gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a text whose words at ``at`` gain and all others cost ``DRIFT``.

    One pass: each gain starts a segment, which absorbs earlier ones as long as that raises the score.
    """
    kept: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    total, last = 0.0, 0
    for i, gain in zip(at, gains):
        total -= DRIFT * (i - last)
        segment = (i, i + 1, total, total + gain)
        total, last = total + gain, i + 1
        j = len(kept) - 1
        while j >= 0:
            while j >= 0 and kept[j][2] >= segment[2]:
                j -= 1
            if j < 0 or kept[j][3] >= segment[3]:
                break
            segment = (kept[j][0], segment[1], kept[j][2], segment[3])
            del kept[j:]
            j = len(kept) - 1
        kept.append(segment)
    return [(start, end, after - before) for start, end, before, after in kept]


def segments(texts: list[str | None], model: ToxicWords) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text, its number of words and its maximal-scoring segments."""
    words, first, stems = word_hashes(texts, STEM_BYTES)
    gains = np.zeros(len(words))
    if len(model.hashes):
        for hashes in (stems, words):  # what is known of the whole word replaces what its beginning says
            near = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
            gains = np.where(model.hashes[near] == hashes, model.log_odds[near], gains)
    hits = np.flatnonzero(gains)
    cuts = np.searchsorted(hits, first)
    for start, end, a, b in zip(first, first[1:], cuts, cuts[1:]):
        yield int(end - start), maximal_segments((hits[a:b] - start).tolist(), gains[hits[a:b]].tolist()) if b > a else []


def poisson_tail(k: int, expected: float) -> float:
    """Chance of at least ``k`` events (one or more) where ``expected`` are the mean; summed away from the mean, where terms shrink."""
    if expected <= 0:
        return 0.0
    above = k > expected
    i = k if above else k - 1
    term = total = exp(i * log(expected) - expected - lgamma(i + 1))
    while term > 1e-15 * total:
        term *= expected / (i + 1) if above else i / expected
        i += 1 if above else -1
        total += term
    return total if above else 1 - total


def document_score(words: int, found: list[tuple[int, int, float]], model: ToxicWords) -> float:
    """0 to 1; 0.5 where a clean text would have such segments with a chance of ``SIGNIFICANCE``.

    The chance of at least k segments of some score in clean text is a Poisson tail; the least over k counts.
    """
    chance = 1.0
    for k, score in enumerate(sorted((s for _, _, s in found), reverse=True), 1):
        expected = model.rate * max(1, words) * exp(-model.decay * score)
        chance = min(chance, poisson_tail(k, expected))
    return SIGNIFICANCE / (SIGNIFICANCE + chance)


def score(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.5) and passages (first word, end, log-odds) of every document.

    Null and empty texts score lowest; repeated rows stay repeated; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(segments(batch.column("text").to_pylist(), shared.value))
            scores = pa.array([document_score(n, own, shared.value) for n, own in found], pa.float64())
            passages = pa.array([[dict(zip(("start", "end", "log_odds"), s)) for s in own] for _, own in found], pa.list_(passage))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, passages], ["doc_id", "score", "passages"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = narrow.mapInArrow(judge, "doc_id long, score double, passages array<struct<start: long, end: long, log_odds: double>>")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def remove_toxic(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """The documents that are not predicted toxic, in the same columns."""
    toxic = score(docs, model).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
