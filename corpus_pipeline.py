"""From raw documents to packed token sequences, in five stages.

Each stage is written as Parquet in the session's shared folder and read back
as the next one's documents, so a stage that fails is repeated from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import quality_rules
from tidemark.llm.curve_packing import packed_sequences
from tidemark.llm.exact_copies import without_exact_copies
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.near_copies import without_near_copies
from tidemark.llm.source_mix import mix
from tidemark.llm.tables import read_documents, ship_package, write_once


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.passing(docs, "v2")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    ship_package(spark)
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    ship_package(spark)
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, packed into sequences."""
    ship_package(spark)
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '-')}")
    return docs
