"""Byte-level BPE encoding and decoding of whole documents with a rank file.

Encoding merges bytes inside pre-tokens only, so a text may be cut at any pre-token boundary. Texts
longer than a chunk are: overlapping chunks are split into pre-tokens in parallel, cut where their
boundaries meet again, and the pieces encoded in parallel. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm import resync
from ridewright.llm.memory import given_back
from ridewright.llm.storage import kept

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = "doc_id long, n_tokens long, ids binary"
# Texts encoded at a time, so that a worker never holds the ids of a whole Arrow batch.
ENCODED_ROWS = 256


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pre_token_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all pre-tokens, and of those where the text can be cut without changing any."""
    starts = [m.start() for m in regex.finditer(PATTERN, text)]
    # What follows can lengthen the last match, or join the last two into one contraction. White space
    # before a word is split in another way when it ends a text.
    stable = [s for s in starts[:-1] if not text[max(s - 1, 0) : s].isspace()]
    return np.array(starts, np.int64), np.array(stable, np.int64)


@given_back
def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, keep: list[str]) -> Iterator[pa.RecordBatch]:
    encoder = encoding(ranks)
    for batch in (whole.slice(first, ENCODED_ROWS) for whole in batches for first in range(0, len(whole), ENCODED_ROWS)):
        ids = [np.array(encoder.encode_ordinary(text or ""), np.uint32) for text in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [*(batch.column(c) for c in keep), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
            [*keep, "n_tokens", "ids"],
        )


def _join_pieces(group: pa.Table) -> pa.Table:
    group = group.sort_by("start")
    ids = b"".join(group["ids"].to_pylist())
    return pa.table({"doc_id": group["doc_id"][:1], "n_tokens": pa.array([len(ids) // 4], pa.int64()), "ids": pa.array([ids], pa.binary())})


def encode(docs: DataFrame, rank_file: str, chunk: int = resync.CHUNK, overlap: int = resync.OVERLAP) -> DataFrame:
    """(doc_id, n_tokens, ids) per row of ``docs`` (doc_id, text, ...); ids are little-endian uint32.

    A null text is an empty one, with no tokens. Strings of special tokens are ordinary text. Rows
    that repeat, or have no doc_id, are encoded like any other.
    """
    ranks = Path(rank_file).read_bytes()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    whole = docs.where(~resync.is_huge(chunk)).mapInArrow(lambda batches: _encode(batches, ranks, ["doc_id"]), TOKENS)
    # Stored with their row numbers, as a repeated task may number rows in another way.
    huge = kept(docs.where(resync.is_huge(chunk)).withColumn("row", F.monotonically_increasing_id()))
    cuts = resync.splice(huge.select("row", "text"), pre_token_starts, chunk, overlap)
    start, stop = F.expr("concat(array(0L), cuts)"), F.expr("concat(cuts, array(cast(length(text) as long)))")
    pieces = (
        huge.join(cuts, "row")
        .select("row", "doc_id", "text", F.explode(F.arrays_zip(start.alias("start"), stop.alias("stop"))).alias("at"))
        .select("row", "doc_id", "at.start", F.expr("substring(text, cast(at.start as int) + 1, cast(at.stop - at.start as int))").alias("text"))
        .repartition("row", "start")
        .mapInArrow(
            lambda batches: _encode(batches, ranks, ["row", "doc_id", "start"]),
            "row long, doc_id long, start long, n_tokens long, ids binary",
        )
    )
    return whole.union(pieces.groupBy("row").applyInArrow(_join_pieces, TOKENS))


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    decoder = encoding(ranks)
    for batch in batches:
        content = [decoder.decode_bytes(np.frombuffer(x.as_buffer(), np.uint32).tolist()) for x in batch.column("ids")]
        yield pa.record_batch([*batch.columns, pa.array(content, pa.binary())], [*batch.schema.names, "content"])


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``content``, the UTF-8 bytes of each row's ids, to the result of ``encode``."""
    ranks = Path(rank_file).read_bytes()
    return tokens.mapInArrow(lambda batches: _decode(batches, ranks), f"{TOKENS}, content binary")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([str(i) for i in range(1 << 17)], object)
    for batch in batches:
        ids = (np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("ids"))
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                batch.column("n_tokens"),
                pa.array([hashlib.sha256(",".join(names[x].tolist()).encode()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("content")], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def digests(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Digests of ids (decimal, joined by commas) and of the bytes they decode to, for the result of ``encode``.

    They compare runs without moving texts: each batch is decoded and digested in one go.
    """
    ranks = Path(rank_file).read_bytes()
    return tokens.mapInArrow(
        lambda batches: _digest(_decode(batches, ranks)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
