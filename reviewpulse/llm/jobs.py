"""Named jobs over a folder of corpus tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.llm import (byte_bpe, exact_dedup, packing, page_text, personal_data, quality, shingle_join, source_mix,
                             toxicity, vector_dedup)
from reviewpulse.tables import read_table


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one with the same text that stays, and the digest of that text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the words that a mix with weights 5, 2 and 1 takes from it."""
    return source_mix.words_taken(read_table(spark, tables_dir, "documents"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the number and digest of its BPE tokens and of the text decoded from them."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), byte_bpe.load_ranks())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the places of mail and network addresses, card, phone and account numbers."""
    return personal_data.span_report(personal_data.personal_spans(read_table(spark, tables_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the group of documents that share at least 75% of their five-word n-grams."""
    return shingle_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each web page, the text of its article."""
    return page_text.extract(read_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its toxicity score by a model of the labels that aren't held out."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vector, how many others have a cosine of at least 0.9 with it, and its group."""
    return vector_dedup.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its expected quality grade and whether it is kept; held-out labels aren't learned."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality.quality_scores(docs, quality.fit(docs, labels.where(~toxicity.held_out(labels["doc_id"]))))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each piece of a document, its place in a training sequence of at most 2,048 tokens."""
    return packing.piece_digests(packing.packed_sequences(read_table(spark, tables_dir, "documents"), packing.load_ranks()))
