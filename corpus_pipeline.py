"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept; its result is written as Parquet and read again.

Documents with a null or empty text pass all stages and are packed as empty
ones; only the first of them stays, as they are copies of each other. Very long
texts are read whole. Of equal documents the one with the smallest doc_id stays,
and repeated rows count as one document. Extra columns are kept until packing.
Empty tables give no sequences; without toxic labels no document is toxic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, line_dedup, packing, simhash_dedup, toxicity
from riskloom.llm.queries import word_tokenizer
from riskloom.plans.models import checkpoint_root
from riskloom.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones, rejects."""
    return toxicity.remove_toxic(docs, toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, up to one edit, and documents of which nothing remains."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose three-word SimHash fingerprints link at three bits."""
    return simhash_dedup.keep_first(docs, shingle=3, max_bits=3)


def drop_leaking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_leaking(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens, with the token ids."""
    return packing.pack(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_leaking),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes to a new folder under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/riskloom/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
