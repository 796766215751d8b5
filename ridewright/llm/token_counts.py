"""Token counts of whole documents with a SentencePiece BPE model.

No piece of the model has a space after another character, so the words of a text, each with the
spaces before it, are encoded independently, and a word that repeats is encoded once. Huge texts are
encoded as overlapping chunks with character offsets and spliced where both chunks start a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm import resync
from ridewright.llm.storage import kept

SPACE = "▁"
REMEMBERED_WORDS = 400_000
_WORD = re.compile(" *[^ ]+| +")


class Counter:
    """Counts tokens; remembers the counts of up to ``REMEMBERED_WORDS`` words."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or len(self.model.encode("a  a ")) != 4:
            raise ValueError("the model joins words or drops spaces, so words can't be encoded on their own")
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        # The model puts a space before a text, which stands for the space that split() took.
        first = _WORD.match(text)[0]
        rest = text[len(first) :]
        if "  " in rest or rest.endswith(" "):
            words = [word[1:] for word in _WORD.findall(rest)]
        else:
            words = rest.split(" ")[1:]
        words.append(first)
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({word for word in words if word not in known})
            known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            known[""] = 1  # a single space at the end
            return sum(map(known.__getitem__, words)) if len(known) else 0

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start of every token, and the starts of words that lie wholly inside the chunk."""
        starts = np.array([begin for begin, _ in self.model.encode(text, return_type="offset_mapping")["offsets"]], np.int64)
        words = np.array([m.start() for m in _WORD.finditer(text)], np.int64)[1:-1]
        return starts, np.intersect1d(starts, words)


@cache
def counter(model: bytes) -> Counter:
    return Counter(model)


def _count(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    count = counter(model).count
    for batch in batches:
        found = [count(text or "") for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, chunk: int = resync.CHUNK, overlap: int = resync.OVERLAP
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row of ``docs`` (doc_id, text, ...).

    Tokens are those of the library's plain ``encode``: no begin or end token. A null text is empty
    and has none. Rows that repeat, or have no doc_id, are counted like any other.
    """
    model = Path(model_file).read_bytes()
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("text").cast("string").alias("text"),
    )
    whole = docs.where(~resync.is_huge(chunk)).mapInArrow(
        lambda batches: _count(batches, model), "doc_id long, n_bytes long, n_tokens long"
    )
    # Stored with their row numbers, as a repeated task may number rows in another way.
    huge = kept(docs.where(resync.is_huge(chunk)).withColumn("row", F.monotonically_increasing_id()))
    spliced = resync.splice(huge.select("row", "text"), lambda text: counter(model).boundaries(text), chunk, overlap)
    counted = whole.union(huge.join(spliced, "row").select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
