"""Find passages that repeat earlier ones, by hashing sentences.

Units are sentences or lines, whichever end first, compared by their words. Their digests are grouped over
the whole corpus and the earliest place of each is kept. Neighbouring
units that all occurred earlier form a passage, which is extended word by word into the units around it
as far as they equal those around the kept place. Passages of enough words, and all that hold a whole line, are reported
with their offsets in the original text, so that they can be cut from it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, mix, slices, word_hashes

_UNIT = re.compile(r"[^.!?\n]+[.!?\n]*")
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
_FACTORS = np.cumprod(np.full(1 << 16, 0xD6E8FEB86659FD93, np.uint64))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [[m.span() for m in _UNIT.finditer(t)] for t in texts]
        doc = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        spans = np.array([s for f in found for s in f], np.int64).reshape(-1, 2)
        unit_doc = doc.tolist()
        words, first, _ = word_hashes([texts[d][a:b] for d, (a, b) in zip(unit_doc, spans.tolist())])
        n = np.diff(first)
        place = np.arange(len(words)) - np.repeat(first[:-1], n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _FACTORS[place % len(_FACTORS)] + mix(place.astype(np.uint64)))])
        digests = mix(sums[first[1:]] - sums[first[:-1]])
        own = np.flatnonzero(n)
        doc = doc[own]
        number = np.arange(len(own)) - np.searchsorted(doc, doc)
        # Units end with their line, so line breaks stand at the end of a unit only.
        breaks = np.cumsum([0, *("\n" in texts[d][a:b] for d, (a, b) in zip(unit_doc, spans.tolist()))])[own]
        new = np.append(True, (breaks[1:] != breaks[:-1]) | (doc[1:] != doc[:-1]))[: len(own)]
        last = np.append(new[1:], True)[: len(own)]
        ids = batch.column("doc_id").take(pa.array(doc))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(digests[own].view(np.int64)), *(pa.array(x.astype(np.int32)) for x in (number, spans[own, 0], spans[own, 1], n[own])), pa.array(new), pa.array(last)],
            ["doc_id", "digest", "unit", "start", "end", "words", "opens_line", "ends_line"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The unit before or after each wanted one, with its place and the word next to the wanted unit."""
    schema = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("after", pa.bool_()), ("word", pa.string()), ("near_start", pa.int32()), ("near", pa.string())])
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            text = row["text"] or ""
            spans = [m.span() for m in _UNIT.finditer(text) if _WORD.search(text, *m.span())]
            starts = [a for a, _ in spans]
            for at, after in ((w["at"], w["after"]) for w in row["wanted"]):
                i = bisect_left(starts, at) + (1 if after else -1)
                if at in starts[max(0, i - 1) : i + 2] and 0 <= i < len(spans):
                    near = text[slice(*spans[i])]
                    word = _WORD.search(near)[0] if after else _WORD.findall(near)[-1]
                    rows.append((row["doc_id"], at, after, word.lower(), starts[i], near))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _equal_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words next to a passage equal those next to the kept place, and where they end (or begin, before it)."""
    schema = pa.schema([("doc_id", pa.int64()), ("run", pa.int32()), ("after", pa.bool_()), ("more", pa.int32()), ("edge", pa.int32())])
    for batch in slices(batches, "near"):
        rows = []
        for row in batch.to_pylist():
            step = 1 if row["after"] else -1
            more, edge = 0, 0
            for own, kept in zip(list(_WORD.finditer(row["near"]))[::step], _WORD.findall(row["kept_near"])[::step]):
                if own[0].lower() != kept.lower():
                    break
                more, edge = more + 1, own.end() if row["after"] else own.start()
            rows.append((row["doc_id"], row["run"], row["after"], more, row["near_start"] + edge))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _extensions(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """doc_id, run, more (words), low and high (characters) of the passages that go on into the units around them."""
    side = lambda after, at, kept: F.struct(F.lit(after).alias("after"), F.col(at).alias("at"), F.col(kept).alias("place"))
    edges = passages.select("doc_id", "run", F.explode(F.array(side(False, "start", "kept"), side(True, "last_start", "last_kept"))).alias("side"))
    edges = edges.select("doc_id", "run", "side.after", "side.at", F.col("side.place.doc_id").alias("kept_doc"), F.col("side.place.start").alias("kept_at"))
    places = edges.select("doc_id", "at", "after").union(edges.select("kept_doc", "kept_at", "after").distinct())
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("at", "after")).alias("wanted"))
    near = checkpointed(docs.join(wanted, "doc_id").mapInArrow(_neighbours, "doc_id long, at int, after boolean, word string, near_start int, near string"))
    kept = near.select(F.col("doc_id").alias("kept_doc"), F.col("at").alias("kept_at"), "after", "word", F.col("near").alias("kept_near"))
    met = edges.join(near, ["doc_id", "at", "after"]).join(kept, ["kept_doc", "kept_at", "after", "word"])
    parts = met.select("doc_id", "run", "after", "near_start", "near", "kept_near").mapInArrow(_equal_parts, "doc_id long, run int, after boolean, more int, edge int")
    most = lambda after: F.coalesce(F.max(F.when(F.col("after") == after, F.col("more"))), F.lit(0))
    return parts.groupBy("doc_id", "run").agg((most(True) + most(False)).alias("more"), F.min("edge").alias("low"), F.max("edge").alias("high"))


def repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Every passage to cut: doc_id, start, end (characters, end excluded), words, kept_doc_id, kept_start.

    The earliest place by (doc_id, start) is kept; kept_doc_id and kept_start tell
    that of the passage's first whole unit. Passages under ``min_words`` count only if they
    hold a whole line. Two passages may overlap in a sentence between them. Case, punctuation and white space don't
    count. Null and empty texts have no units; of repeated rows with one doc_id
    none is earlier, so nothing is cut between them; an empty table gives no rows.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    units = narrow.mapInArrow(_units, "doc_id long, digest long, unit int, start int, end int, words int, opens_line boolean, ends_line boolean")
    place = F.struct("doc_id", "start")
    # Stored, so that the join is a stage of its own whose large partitions (one frequent unit) Spark can split.
    first = checkpointed(
        units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept < last").select("digest", "kept")
    )
    later = units.join(first, "digest").where(place > F.col("kept"))
    in_text = Window.partitionBy("doc_id").orderBy("unit")
    runs = later.withColumn("run", (F.col("unit") - F.dense_rank().over(in_text)).cast("int"))
    whole_line = F.min(F.when(F.col("opens_line"), F.col("start"))) <= F.max(F.when(F.col("ends_line"), F.col("start")))
    passages = checkpointed(runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min_by("kept", "start").alias("kept"),
        F.max("start").alias("last_start"), F.max_by("kept", "start").alias("last_kept"), F.coalesce(whole_line, F.lit(False)).alias("whole_line"),
    ))
    extended = passages.join(_extensions(narrow, passages), ["doc_id", "run"], "left").select(
        "doc_id", F.least("start", "low").alias("start"), F.greatest("end", "high").alias("end"),
        (F.col("words") + F.coalesce("more", F.lit(0))).alias("words"), "kept", "whole_line",
    )
    return extended.where((F.col("words") >= min_words) | F.col("whole_line")).select(
        "doc_id", "start", "end", "words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )
