"""A training corpus from raw documents: five stages, each stored before the next one reads it.

Documents without a recognisable language go, one document of each group of near copies stays,
documents that hold benchmark passages go, secrets are masked, and what is left is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberstar.llm import benchmark_overlap, byte_bpe, jobs, language, near_copies, secrets
from emberstar.llm.storing import keep_last, packed, stored, working_tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and those without a letter."""
    found = language.with_language(packed(docs), language.learn(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs, jobs.SHINGLE)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return benchmark_overlap.without_overlap(docs, jobs.table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.without_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids."""
    return (byte_bpe.with_tokens(docs, jobs.rank_file())
            .select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_overlap", drop_benchmark_overlap),
    ("secret_scan", mask_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Once a stage is stored, the tables it was made from are removed; the last one stays for the caller.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    with working_tables() as tables:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
            keep_last(spark, tables)
    return docs
