"""Corpus jobs over whole tables: each takes a session and the folder that holds the tables.

Result columns that end in ``sha256`` are lower-case hexadecimal digests of a list, for comparing
runs without keeping every span or id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emberstar.llm import benchmark_overlap as overlap
from emberstar.llm import (
    byte_bpe, chat_format, language, main_text, near_copies, outliers, personal_data, repeated_text, secrets,
    token_lengths,
)
from emberstar.llm.filter_orders import filter_orders
from emberstar.llm.ranked_search import ranked_search
from emberstar.llm.spans import listed, of_kinds

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words in a shingle of the near-copy fingerprints.
SHINGLE = 3


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def count_of(spans: str, kind: str) -> Column:
    return F.size(of_kinds(F.col(spans), [kind])).cast("long").alias(f"n_{kind}")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts of the certain kinds, their digest, and all spans."""
    certain = personal_data.CERTAIN
    return personal_data.personal_data(table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", *(count_of("personal", k) for k in certain),
        digest(listed(of_kinds(F.col("personal"), certain))).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials per document: counts of the certain kinds, their digest, and all spans."""
    certain = secrets.CERTAIN
    return secrets.secrets(table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", *(count_of("secrets", k) for k in certain),
        digest(listed(of_kinds(F.col("secrets"), certain))).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def find_benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages per document: words hit, benchmark texts involved, and the verdict."""
    found = overlap.benchmark_overlap(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(ids).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def link_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near copies."""
    found = near_copies.near_copies(table(spark, tables, "documents"), SHINGLE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def identify_language(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language.learn(docs.where(fold != 0))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts per document, with digests of the ids and of the text decoded from them."""
    ranks = rank_file()
    docs = byte_bpe.with_tokens(table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return docs.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word statistics of each document, and whether it is kept for training."""
    return outliers.judged(table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def remove_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines and long sentences that an earlier document holds."""
    return repeated_text.without_repeats(table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "text", F.size("removed").cast("long").alias("n_removed"), "removed")


def count_token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """The histogram of document lengths in tokens, with the answers for every context limit."""
    docs = byte_bpe.with_tokens(table(spark, tables, "documents").select("text"), rank_file())
    return token_lengths.length_histogram(docs.select(F.size("ids").alias("n_tokens")))


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages, main_text.learn(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def format_chats(records: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text that each chat's training text holds.

    ``records`` has a ``conv_id`` and the chat as a JSON ``record`` of any known layout.
    """
    said = chat_format.turns_of(F.col("chat.formatted"), F.col("chat.learned"))
    read = chat_format.with_chat(records.select("conv_id", "record")).withColumn("said", said)
    turns = F.transform("said.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("said.turns").cast("long").alias("n_turns"), digest(F.array_join(turns, "")).alias("turns_sha256"),
        F.length("said.learned").cast("long").alias("loss_chars"), digest(F.col("said.learned")).alias("loss_sha256"),
        F.length("chat.formatted").cast("long").alias("formatted_chars"), "chat.fingerprint")


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark text best, ranked."""
    return ranked_search(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def compare_filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What each document filter removes at each step of every order of the filters, per language."""
    return filter_orders(table(spark, tables, "documents"), table(spark, tables, "labels"))
