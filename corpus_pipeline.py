"""A corpus pipeline: from raw documents to token counts of a mixed, clean and deduplicated corpus.

Each stage takes the documents that the one before has kept, and the folder of tables. ``run`` writes
each stage's result to the session's shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.llm import byte_bpe, exact_dedup, shingle_join, source_mix, toxicity
from reviewpulse.storage import work_path
from reviewpulse.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most five-word n-grams."""
    return shingle_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def count_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number and digest of the tokens of each document of the mix."""
    return byte_bpe.token_digests(docs, byte_bpe.load_ranks())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", count_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result of the last one."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_path(spark, "corpus-pipeline", fresh=True)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
