"""The corpus operators over the tables of a folder, each with production parameters and over the whole table."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.llm import decontaminate, embedding_dups, language_id, lexical_search, merkle, ngram_join, page_text, personal_data
from peerwatch.llm import quality, secrets, sharding, source_mix, token_files
from peerwatch.llm.stored import stored
from peerwatch.sources.tables import read_table


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80% the same."""
    return ngram_join.group_similar_texts(read_table(spark, folder, "documents"))


def source_mix_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return source_mix.mix_sources(read_table(spark, folder, "documents"))


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns, from the files, where each document lies."""
    return written_tokens(read_table(spark, folder, "documents"))


def written_tokens(documents: DataFrame) -> DataFrame:
    """Writes token files of the documents to the shared folder and reads their positions back."""
    folder = token_files.token_folder(documents)
    return token_files.read_token_files(token_files.write_token_files(documents, folder, vocabulary_path()), folder)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps: doc_id and quality_score."""
    return quality.good_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality_score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontaminate.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_dups.link_embeddings(read_table(spark, folder, "embeddings"))


def _listed(spans: Column, order: list[str]) -> Column:
    """Spans as kind:start:end, joined by commas, in the order of the named fields."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*(s[k].alias(k) for k in (*order, "end", "name")))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def _count(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["name"] == name)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of those of known form, and all spans."""
    found = stored(secrets.find_secrets(read_table(spark, folder, "documents")), "found-secrets")
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE_KINDS))
    order = ["start", "kind"]
    return found.select(
        "doc_id",
        *(_count(known, k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
        F.sha2(_listed(known, order), 256).alias("base_sha256"),
        _listed(F.col("spans"), order).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of those in full form, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["known"])
    order = ["kind", "start"]
    return found.select(
        "doc_id",
        *(_count(known, k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(_listed(known, order), 256).alias("base_sha256"),
        _listed(F.col("spans"), order).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return language_id.identify_languages(read_table(spark, folder, "documents"), ~held_out, held_out=held_out)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents; a third of them are shown with their text in lower case, which the root must expose."""
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle.leaf_digest(text=F.translate("text", ascii_uppercase, ascii_lowercase)))
    return merkle.prove_documents(read_table(spark, folder, "documents"), shown)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by its words."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes; there is no plan for a ninth."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
