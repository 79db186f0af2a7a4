"""From raw documents to packed training sequences: the stages of corpus preparation, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame. :func:`run`
writes every stage's result as Parquet in the shared work folder and hands it,
read again, to the next, so that a lost executor costs a stage's own work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import line_templates, mixing, ngram_join, packing, quality
from ledgerloom.session import checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that fail the quality rules."""
    return quality.good_documents(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes boilerplate lines out of all documents but the first that has them."""
    return line_templates.without_recurring_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some of them repeatedly, until every source has its share of the mix."""
    return mixing.mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences from the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder))
    return docs
