"""Entry points of the text-corpus operators: each reads the tables of a folder and returns its whole result.

The tokenizer folder comes from the environment variable TOKENIZER_DIR unless it is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    binary_search,
    decontamination,
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    line_dedup,
    packing,
    passage_dedup,
    simhash_dedup,
    toxicity,
    url_filter,
)
from riskloom.sources.tables import table_path


#: Which URLs to allow and to block where the caller names no other rules.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def word_tokenizer(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), word_tokenizer(tokenizer_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash_dedup.near_duplicates(_read(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and similarity."""
    return decontamination.leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line up to one edit."""
    return line_dedup.repeated_lines(_read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "passages")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The nearest sign codes of every fiftieth embedding among all embeddings."""
    codes = binary_search.sign_codes(_read(spark, data_dir, "embeddings"))
    return binary_search.nearest(codes, codes.where("vec_id % 50 = 0"), k)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that repeat earlier ones."""
    return passage_dedup.repeated_passages(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = _read(spark, data_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = _read(spark, data_dir, "documents")
    return license_scan.scan(docs, license_scan.train(docs))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return lexical_search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, by the labelled pages that come with the library."""
    model = html_extraction.train(html_extraction.labelled_pages(spark))
    return html_extraction.extract(_read(spark, data_dir, "pages"), model).select("page_id", "url", "text", "n_chars")


def page_verdicts(spark: SparkSession, data_dir: str, rules: list[url_filter.Rule] = URL_RULES) -> DataFrame:
    """Verdict on every page: by the rules, else by the links of its host to other hosts and to its domain."""
    pages = _read(spark, data_dir, "pages")
    return url_filter.judge(pages, url_filter.page_links(pages).union(url_filter.domain_links(pages)), rules)
