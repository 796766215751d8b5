"""Token ids of a corpus as compressed files: blocks of Huffman-coded ids that decode independently.

A folder holds ``codes`` (the code length of every id, from counts over the whole corpus) and
``blocks``. A block has the ids of consecutive documents in the order of doc_id, with the place of its
first id among those of its part, so any document's place in the corpus follows from the parts' totals.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewright.llm.huffman import Code, code_lengths
from ridewright.llm.storage import kept

END_ID = 2
BLOCK_IDS = 1_000_000
REMEMBERED_WORDS = 400_000
PIECES_PER_CALL = 1_000
# What a piece's last token ends with in the vocabulary.
PIECE_END = "</w>"
# Printable characters up to Latin Extended-B. Lower case and composed forms of these are the same in every
# version of Unicode; the capital I with a dot, whose lower case is two characters, is left out.
PLAIN_WORD = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
# Stands between the ids of two words. Ids are below 0xFF00, so no two bytes of theirs look like it.
BETWEEN = b"\xff\xff"
# Texts encoded at a time, so that a worker never holds the words of a whole Arrow batch.
ENCODED_ROWS = 256
BLOCKS = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints binary"


def _piece_pattern(definition: bytes) -> regex.Pattern | None:
    """How the tokenizer cuts lower-cased words into pieces that it encodes on their own, if it is of that kind."""
    steps = json.loads(definition)
    normalizers = (steps["normalizer"] or {}).get("normalizers", [])
    split, *others = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    kind = (split.get("type"), split.get("behavior"), split.get("invert"), *(x["type"] for x in others))
    if [x["type"] for x in normalizers] != ["NFC", "Replace", "Lowercase"] or kind != ("Split", "Removed", True, "ByteLevel"):
        return None
    if steps["model"].get("end_of_word_suffix") != PIECE_END:
        return None
    return regex.compile(split["pattern"]["Regex"] + "| ")


def _with_room(known: dict[str, bytes]) -> dict[str, bytes]:
    """``known``, or its older half once it is full: frequent words are met first."""
    return known if len(known) <= REMEMBERED_WORDS else dict(islice(known.items(), REMEMBERED_WORDS // 2))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of about ``REMEMBERED_WORDS`` words, and as many pieces.

    Right for tokenizers that drop white space and never look across it. Most new words are made of
    pieces (runs of letters or of punctuation) that others have too, so the library gets each piece once.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_buffer(definition)
        joined, parts = (self._ids(texts) for texts in (["of the  end\n it's"], ["of", "the", "end", "it's"]))
        if joined[0] != b"".join(parts):
            raise ValueError("the tokenizer keeps white space, so words can't be encoded on their own")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern = _piece_pattern(definition)
        self.known: dict[str, bytes] = {}
        self.pieces = {" ": BETWEEN}
        # The same model without the steps that pieces have behind them.
        self.piece_tokenizer = Tokenizer(self.tokenizer.model)
        self.piece_tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(1 << 16, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(PIECE_END)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint16).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode many pieces in one call, which costs far less than a call for each."""
        (found,) = self.piece_tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint16)
        content, ends = ids.tobytes(), (2 * np.flatnonzero(self.last[ids]) + 2).tolist()
        self.pieces.update(zip(pieces, (content[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def _by_pieces(self, words: list[str]) -> list[bytes]:
        parts = self.pattern.findall(" ".join(words).lower())
        self.pieces = _with_room(self.pieces)
        new = list(set(parts).difference(self.pieces))
        for first in range(0, len(new), PIECES_PER_CALL):
            self._learn_pieces(new[first : first + PIECES_PER_CALL])
        return b"".join(map(self.pieces.__getitem__, parts)).split(BETWEEN)

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self.known = _with_room(self.known)
        new = set().union(*words).difference(self.known)
        plain = list(filter(PLAIN_WORD.fullmatch, new)) if self.pattern else []
        if any(string in text for text in texts for string in self.special):
            plain = [word for word in plain if not any(string in word for string in self.special)]
        others = list(new.difference(plain))
        self.known.update(zip(plain, self._by_pieces(plain)) if plain else ())
        self.known.update(zip(others, self._ids(others)))
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


@cache
def encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition: bytes, end: bytes) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition).encode
    for batch in (whole.slice(first, ENCODED_ROWS) for whole in batches for first in range(0, len(whole), ENCODED_ROWS)):
        ids = [found + end for found in encode([text or "" for text in batch.column("text").to_pylist()])]
        yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        ids = b"".join(batch.column("ids").to_pylist())
        counts += np.bincount(np.frombuffer(ids, np.uint16), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    part, start = TaskContext.get().partitionId(), 0
    names: list[int | None] = []
    waiting: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        ids = np.concatenate(waiting)
        bits, checkpoints = code.encode(ids)
        row = (part, start, len(ids), names, [len(x) for x in waiting], bits, checkpoints.tobytes())
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        columns = ["part", "start", "n_ids", "doc_ids", "lengths", "bits", "checkpoints"]
        return pa.record_batch([pa.array([v], t) for v, t in zip(row, kinds)], columns)

    size = 0
    for batch in batches:
        for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            names.append(name)
            waiting.append(np.frombuffer(ids.as_buffer(), np.uint16))
            size += len(waiting[-1])
            if size >= BLOCK_IDS:
                yield block()
                start, size, names, waiting = start + size, 0, [], []
    if waiting:
        yield block()


def write_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (doc_id, text, ...) and write the ids, each text's followed by ``end_id``.

    Null texts are empty. Rows without a doc_id come first; rows that repeat one follow each other.
    """
    definition, end = Path(tokenizer_file).read_bytes(), np.uint16(end_id).tobytes()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = kept(docs.mapInArrow(lambda batches: _encode(batches, definition, end), "doc_id long, ids binary"))
    # As many rows as the vocabulary has ids.
    counted = ids.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << 16, np.int64)
    for row in counted:
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, length int").coalesce(1).write.parquet(f"{folder}/codes")
    code = spark.sparkContext.broadcast(lengths)
    # The second key spreads rows that share a doc_id.
    order = [F.col("doc_id"), F.xxhash64("ids")]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        ids.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _blocks(batches, Code(code.value)), BLOCKS)
        .write.parquet(f"{folder}/blocks")
    )


def _read(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = code.decode(block["bits"], np.frombuffer(block["checkpoints"], np.int64), block["n_ids"])
            ends = np.cumsum(block["lengths"])
            starts = ends - block["lengths"]
            yield pa.record_batch(
                [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + block["start"] + block["before"], pa.int64()),
                    pa.array(block["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document written; ids are little-endian uint32."""
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.parquet(f"{folder}/codes").collect():
        lengths[row.id] = row.length
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per part, of which there are as many as tasks wrote.
    totals = sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before = np.cumsum([0, *(row.n for row in totals)]).tolist()
    parts = spark.createDataFrame([(row.part, n) for row, n in zip(totals, before)], "part int, before long")
    shared = spark.sparkContext.broadcast(lengths)
    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        lambda batches: _read(batches, Code(shared.value)), "doc_id long, start long, n_tokens long, ids binary"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """The result of ``read_ids`` with a CRC-32 in place of the ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
