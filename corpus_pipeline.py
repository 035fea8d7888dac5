"""From raw documents to token files: quality, near duplicates, benchmark items, source weights, token ids.

Each stage gets what the one before it kept, written as Parquet, and returns documents with their own columns; the last one
returns where each document lies in the written token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerwatch.llm import decontaminate, ngram_join, quality, source_mix
from peerwatch.llm.queries import written_tokens
from peerwatch.llm.stored import stored
from peerwatch.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.without_junk(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.first_of_groups(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return source_mix.mixed_documents(docs, stored(source_mix.mix_sources(docs), "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each lies in them."""
    return written_tokens(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar_texts),
    ("benchmark decontamination", drop_benchmark_items),
    ("mixing sources to target weights", mix_by_source),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" / ", "-").replace(" ", "-").lower())
    return docs
