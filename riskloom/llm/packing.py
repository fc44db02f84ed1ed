"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

The corpus is read as one endless run of tokens. A first pass tokenises every
text once, stores the ids and totals them per partition; prefix sums over
those totals give each partition, and so each document, its global offset. A
second pass cuts the run into windows of ``length`` tokens. A document that
crosses a border gets one record per window, so only the last sequence of the
corpus is short.
"""

from __future__ import annotations

import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed, slices

#: Words a worker remembers with their ids before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 1_000_000
_BYTES = struct.Struct("<I").pack


class WordTokenizer(dict[str, bytes]):
    """Tokenises texts word by word, for lower-case vocabularies whose tokens never span white space.

    Maps every word met so far to its ids, kept as little-endian 32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normalise, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        # What the model gets for a letter inside a word; these scripts have no letters that merge with their neighbours.
        inside = {chr(c): [piece for piece, _ in split(normalise(f"a{chr(c)}a"))] for c in range(ord("\u0530"))}
        letters = {c: p[0][1:-1] for c, p in inside.items() if len(p) == 1 and p[0][0] == p[0][-1] == "a"}
        self.letters, self.to_model = frozenset(letters), str.maketrans(letters)
        self.marks = "".join(c for c in string.punctuation if len(split(f"a{c}")) == 2)

    def __missing__(self, word: str) -> bytes:
        """Words of letters alone go straight to the model, without the costly normalising and splitting."""
        stem = word.rstrip(self.marks)
        if not stem or not self.letters.issuperset(stem):
            ids = b"".join(map(_BYTES, self.tokenizer.encode(word, add_special_tokens=False).ids))
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = b"".join([_BYTES(token.id) for token in self.model.tokenize(word.translate(self.to_model))])
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, _lower((t or "").replace("\n", " ")).split(" "))) for t in texts]


def _lower(text: str) -> str:
    """The vocabulary is lower case; ASCII can be lowered beforehand, so that fewer words differ."""
    return text.lower() if text.isascii() and "<|" not in text else text


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, ids (32-bit little-endian, ``end_id`` last), and tokens before it in its partition."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches):
            ids = [x + end for x in _tokenizer(tokenizer_path).encode(batch.column("text").to_pylist())]
            totals = np.cumsum([before, *(len(x) // 4 for x in ids)])
            before = int(totals[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(totals[:-1])], ["doc_id", "ids", "before"]
            )

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stored = narrow.mapInArrow(encode, "doc_id long, ids binary, before long")
    return checkpointed(stored.withColumn("part", F.spark_partition_id()))


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence) and, with
    ``with_ids``, the ids themselves. A null or empty text is its end token
    alone; repeated rows are packed as often as they come; an empty table
    gives no row. Columns other than doc_id and text are ignored.
    """
    docs = tokenised(docs, tokenizer_path, end_id)
    totals = docs.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("tokens"))
    # One row per partition of the input, whatever its size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = docs.join(F.broadcast(bases), "part").select("doc_id", "ids", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            rows = []
            for doc_id, ids, at in zip(*(c.to_pylist() for c in batch.columns)):
                size, start = len(ids) // 4, 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    n = min(length - offset, size - start)
                    piece = ids[4 * start : 4 * (start + n)]
                    rows.append((doc_id, start, n, zlib.crc32(piece), size, sequence, offset, piece if with_ids else None))
                    start += n
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 7 + [pa.binary()]
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    pieces = placed.mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")
