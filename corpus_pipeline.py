"""Prepares the documents table for training: filters it, removes copies and leaks, and encodes what is left.

Each stage takes (spark, docs, folder), where the folder holds the tables that stages look things up
in. Its result is stored as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.llm import byte_bpe, decontamination, exact_dedup, jaccard, jobs, toxicity
from ridewright.llm.storage import kept, only
from ridewright.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.accepted(docs, jobs.toxicity_model(spark, folder, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, those without a doc_id included."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_key")  # a missing id equals no other
    dropped = exact_dedup.exact_duplicates(docs).where("not kept")
    # Rows that repeat a doc_id and its text can't be told apart by them: one of those is picked here.
    twins = kept(dropped.where("doc_id <=> keep_id").select(key).distinct())
    sha = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)
    keyed = docs.select(F.struct("*").alias("row"), key, sha.alias("text_key"))
    copies = dropped.where("not doc_id <=> keep_id").select(key, F.col("text_sha256").alias("text_key"))
    rest = only(keyed, copies.distinct(), ["doc_key", "text_key"], "left_anti")
    single = only(rest, twins, "doc_key", "left_anti")
    picked = only(rest, twins, "doc_key").dropDuplicates(["doc_key", "text_key"])
    return single.unionByName(picked).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    dropped = jaccard.ngram_jaccard_join(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return only(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold a benchmark item."""
    return decontamination.clean(docs, jobs.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document that is left."""
    return byte_bpe.encode(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored in the shared folder."""
    docs, target = jobs.table(spark, folder, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
