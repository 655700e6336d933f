"""From raw documents to packed training sequences, as stages that each write a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.exact_dedup import exact_duplicates
from skyledger.llm.near_dedup import near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import judge_quality
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.storage import stored
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table


def _with_key(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    return docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), F.expr(text)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the learned rules."""
    judged = judge_quality(spark, docs, read_table(spark, sf_dir, "labels"))
    rejected = judged.where("not kept").select(F.col("place").alias("_key"))
    return _with_key(docs, "_key").join(rejected, "_key", "left_anti").select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact_duplicates(spark, docs).where("kept").select(F.col("place").alias("_key"))
    text = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return _with_key(docs, "_key", text).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 0.8 of their shingles."""
    dropped = near_duplicates(spark, docs, percent=80, band_rows=5).where("node <> component_id").select(F.col("node").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; n_chars is counted anew."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = remove_repeats(spark, docs, others=others).withColumnRenamed("id", "doc_id")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 2048 tokens, with their ids."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each on the stored result of the one before."""
    work = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
