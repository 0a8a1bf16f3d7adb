"""Training-data jobs: each a function of ``(spark, folder)`` over the folder's ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import fuzzy_lines, quality_rules
from tidemark.llm.bit_planes import read_token_corpus, write_token_corpus
from tidemark.llm.curve_packing import packed_sequences
from tidemark.llm.exact_copies import exact_copy_groups
from tidemark.llm.latent_lm import latent_state_scores
from tidemark.llm.near_copies import near_copy_groups
from tidemark.llm.partition_join import joined_groups
from tidemark.llm.resharding import reshard
from tidemark.llm.source_mix import mixed_documents
from tidemark.llm.surrogates import with_surrogates
from tidemark.llm.tables import read_documents, ship_package
from tidemark.session import run_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates.

    The key comes from the environment variable SURROGATE_KEY; without it, the
    surrogates can be derived by anyone and suit trial runs only.
    """
    return with_surrogates(read_documents(spark, folder), os.environ.get("SURROGATE_KEY", "trial"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its lines that equal or nearly equal an earlier line of the corpus."""
    ship_package(spark)
    return fuzzy_lines.repeated_lines(read_documents(spark, folder)).drop("copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixed_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "draws")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one that stays."""
    ship_package(spark)
    return exact_copy_groups(read_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal texts."""
    ship_package(spark)
    return near_copy_groups(read_documents(spark, folder))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, rule failures and verdict for each document."""
    ledger = quality_rules.with_failures(quality_rules.measured(read_documents(spark, folder)))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails("base").alias("base_failed"),
                         (~quality_rules.fails("v1")).alias("kept"), "failed", "n_lines", "n_capitals")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents packed into sequences of 1024 tokens."""
    ship_package(spark)
    return packed_sequences(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def latent_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a hidden Markov model of the corpus, beside word counts'."""
    ship_package(spark)
    return latent_state_scores(read_documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from one shard per group of sources to sixteen shards of nearly equal size."""
    documents = read_documents(spark, folder)
    by_source = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 16
    moved = reshard(documents.withColumn("present", by_source), "present")
    return moved.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the token corpus."""
    ship_package(spark)
    path = run_dir(spark, "token_planes")
    write_token_corpus(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_corpus(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents joined by 90 % of common three-word shingles."""
    ship_package(spark)
    return joined_groups(read_documents(spark, folder), width=3, percent=90)
