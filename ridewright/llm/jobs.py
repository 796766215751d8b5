"""One job per corpus operator: each takes a session and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.llm import byte_bpe, clustering, decontamination, exact_dedup, jaccard, packing, sharding, substring_dedup, token_counts, token_files, toxicity
from ridewright.session import run_dir

# One labelled document in three is held out of training, to measure the model on.
HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


SHARDS = [f"shard-{number:02}" for number in range(16)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles are at least three quarters the same."""
    return jaccard.ngram_jaccard_join(table(spark, folder, "documents"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.encode(table(spark, folder, "documents"), ranks), ranks)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def write_and_read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from compressed files."""
    target = run_dir(spark, "token-ids")
    token_files.write_ids(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), target)
    return token_files.checksums(token_files.read_ids(spark, target))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 16 shards; returns which shard holds each."""
    target = run_dir(spark, "shards")
    sharding.write_shards(table(spark, folder, "documents"), SHARDS, target)
    return spark.read.parquet(target).select("doc_id", "shard")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages that occur elsewhere too, and a digest of the rest."""
    left = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """A model trained on the texts in ``docs`` and the labels that aren't held out."""
    return toxicity.train(docs, table(spark, folder, "labels").where(f"not {HELD_OUT}"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and the sentence most to blame."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted", "worst_sentence")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    ids = packing.tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), 1, {"<|endoftext|>": 50256})
    return packing.pack(ids).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, and how tight its cluster is."""
    return clustering.cluster(table(spark, folder, "embeddings"))
