"""Exact deduplication of documents by content-defined chunk recipes.

A text, with each run of white space as one space, is cut into chunks after words whose hash has a
certain form, so equal passages give equal chunks wherever they stand. A document's recipe is the
ordered list of its chunks' digests. Different recipes mean different texts, so only texts whose
recipe repeats are read again: their chunks are compared byte by byte, each distinct chunk once per
task, and a digest that stands for one content is a verified identifier. Should a digest ever stand
for two, recipes name those chunks by their content. Equal recipes then mean equal texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm.memory import given_back
from ridewright.llm.storage import join_groups, kept, only
from ridewright.llm.words import text_chunks, word_hashes, word_spans

# A chunk ends after one word in so many, on average: about 2 KB of text.
WORDS_PER_CHUNK = 256
DIGEST_BYTES = 16
_SPACES = bytes(range(9, 14))


def normalised(text: str | None) -> bytes:
    """UTF-8 text with each run of ASCII white space as one space; null is empty."""
    content = (text or "").encode().translate(bytes.maketrans(_SPACES, b" " * len(_SPACES)))
    while b"  " in content:
        content = content.replace(b"  ", b" ")
    return content


def chunks(contents: list[bytes]) -> Iterator[list[bytes]]:
    """Cut each normalised text after the words that end a chunk; an empty text has none."""
    for row, bounds, data in text_chunks(pa.array(contents, pa.binary()).cast(pa.string())):
        starts, ends, _ = word_spans(bounds, data)
        cuts = ends[word_hashes(data, starts, ends, lower=False) % np.uint64(WORDS_PER_CHUNK) == 0]
        limits = np.searchsorted(cuts, bounds, "right").tolist()
        for content, begin, a, b in zip(contents[row:], bounds.tolist(), limits, limits[1:]):
            at = [0, *(cuts[a:b] - begin).tolist(), len(content)]
            yield [content[x:y] for x, y in zip(at, at[1:]) if x < y]


def _digest(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


@given_back
def _recipes(batches: Iterator[pa.RecordBatch], size: int, clashing: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recipes, shas = [], []
        contents = [normalised(text) for text in batch.column("text").to_pylist()]
        for content, parts in zip(contents, chunks(contents)):
            names = []
            for chunk in parts:
                name = _digest(chunk, size)
                names.append(name + len(chunk).to_bytes(8, "big") + chunk if name in clashing else name)
            recipes.append(b"".join(names))
            shas.append(hashlib.sha256(content).hexdigest())
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(shas, pa.string())],
            ["doc_id", "recipe", "text_sha256"],
        )


@given_back
def _contents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every chunk with its digest, once per batch."""
    for batch in batches:
        contents = {normalised(text) for text in batch.column("text").to_pylist()}
        found = {chunk for parts in chunks(list(contents)) for chunk in parts}
        names = [_digest(chunk, size) for chunk in found]
        yield pa.record_batch([pa.array(names, pa.binary()), pa.array(list(found), pa.binary())], ["digest", "chunk"])


def _groups(recipes: DataFrame) -> DataFrame:
    """The first row and the size of each group of equal recipes."""
    return kept(
        recipes.groupBy("recipe").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
            F.count("*").alias("group_size"),
        )
    )


def exact_duplicates(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text, ...).

    Of equal texts the row with the smallest doc_id is kept; rows without one come last, and of rows
    that repeat a doc_id and its text one is kept. Null texts equal empty ones. ``text_sha256`` is
    that of the normalised text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    columns = "doc_id long, recipe binary, text_sha256 string"

    def described(clashing: frozenset[bytes] = frozenset()) -> DataFrame:
        found = docs.mapInArrow(lambda batches: _recipes(batches, digest_bytes, clashing), columns)
        # Stored with their row numbers, as a repeated task may number rows in another way.
        return kept(found.withColumn("row", F.monotonically_increasing_id()))

    recipes = described()
    groups = _groups(recipes)
    repeated = only(recipes, groups.where("group_size > 1").select("recipe"), "recipe").select("doc_id").distinct()
    # Texts without a doc_id can't be looked up by it, so all of those are compared.
    unnamed = docs.where("doc_id is null")
    clashing = (
        only(docs, repeated.where("doc_id is not null"), "doc_id")
        .union(unnamed)
        .mapInArrow(lambda batches: _contents(batches, digest_bytes), "digest binary, chunk binary")
        .groupBy("digest")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low <> high")
        .select("digest")
        .collect()  # no two contents with one 16-byte digest are known
    )
    if clashing:
        recipes = described(frozenset(bytes(r.digest) for r in clashing))
        groups = _groups(recipes)
    return join_groups(recipes, groups, ["recipe"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
