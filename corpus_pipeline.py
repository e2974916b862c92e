"""Turn raw documents into tokens for language-model training.

Each stage takes the documents that the one before has kept, drops some of them and returns
the rest with all columns; the last one returns their tokens. Between stages the documents
are written as Parquet, so a stage that fails or loses an executor starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm import bpe, decontamination, exact_dedup, language, simhash
from vitalstat.llm.texts import load, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language learnt from the labelled ones."""
    found = language.identify(language.train(docs))
    return docs.where(~found["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text, the one with the greatest id."""
    return exact_dedup.keep_one_per_text(docs, keep="greatest").select(docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    # Different texts may share an id or have none, so rows go by a hash of both.
    row = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), max_bits=4, shingle=4)
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    members = stored(docs.select("doc_id", row.alias("row")).join(groups, "row"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("row").alias("row")))
    kept = members.groupBy("group").agg(first["row"].alias("kept_row"))
    dropped = members.join(kept, "group").where(F.col("row") != F.col("kept_row")).select(F.col("row").alias("dropped_row"))
    return docs.join(stored(dropped, "near-duplicates"), row == F.col("dropped_row"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_contained_items(docs, load(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_and_decode(docs, bpe.vocabulary_file())


STAGES = [
    ("language", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("decontamination", without_benchmarks),
    ("bpe", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
