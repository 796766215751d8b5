"""Packing of token ids into training sequences of one length, almost without padding.

Documents are cut at multiples of the sequence length, and the pieces counted by size. Column
generation over these counts gives patterns, the combinations of sizes that fill sequences best, and
how many sequences follow each. The n-th piece of a size then goes where the n-th place for that size
is, so only counts pass through the driver. Sizes are multiples of a unit, which leaves a few tokens
free in most sequences. In blocks of sequences, the emptiest are taken apart to fill these gaps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewright.llm import byte_bpe, cutting_stock
from ridewright.llm.storage import stored

CAPACITY = 2048
# Sizes that pieces are counted by; more sizes leave smaller gaps but make the linear program larger.
SIZES = 128
BLOCK_SEQUENCES = 1_000
PLACES = "row long, start long, length long, sequence_id long, offset long"


def _encode_special(batches: Iterator[pa.RecordBatch], ranks: bytes, special: Mapping[str, int]) -> Iterator[pa.RecordBatch]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("special", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens=dict(special))
    for batch in batches:
        ids = [np.array(encoder.encode(text, allowed_special="all"), np.uint32).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def tokens(docs: DataFrame, rank_file: str, end_id: int, special: Mapping[str, int]) -> DataFrame:
    """(doc_id, ids) per row of ``docs`` (doc_id, text, ...): the text's ids as uint32, then ``end_id``.

    Strings in ``special`` become their id wherever they stand in a text. A null text is an empty one.
    """
    ranks = Path(rank_file).read_bytes()
    has_special = F.lit(False)
    for string in special:
        has_special = has_special | F.coalesce(F.col("text").contains(string), F.lit(False))
    ordinary = byte_bpe.encode(docs.where(~has_special), rank_file).select("doc_id", "ids")
    others = docs.where(has_special).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = ordinary.union(others.mapInArrow(lambda batches: _encode_special(batches, ranks, special), "doc_id long, ids binary"))
    return encoded.withColumn("ids", F.concat("ids", F.lit(np.uint32(end_id).tobytes())))


def _sequences(pieces: DataFrame) -> tuple[DataFrame, int]:
    """Give every piece (size, ...) a ``sequence``; also returns how many there are."""
    spark = pieces.sparkSession
    ranked = stored(
        pieces.repartitionByRange("size", "row", "start").sortWithinPartitions("size").withColumn("at", F.monotonically_increasing_id()),
        "packing-pieces",
    )
    # The upper bits of ``at`` number the partition. Partitions hold ranges of sizes, so there are
    # no more runs of one size than partitions and sizes together.
    part = F.shiftright("at", 33)
    runs = ranked.groupBy("size", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).collect()
    counts, skips = np.zeros(SIZES, np.int64), []
    for run in sorted(runs):
        skips.append((run.size, run.part, int(counts[run.size - 1]) - run.first))
        counts[run.size - 1] += run.n
    places, taken, total = [], np.zeros(SIZES, np.int64), 0
    for pattern, times in cutting_stock.patterns(counts, SIZES):
        for size in np.flatnonzero(pattern).tolist():
            copies, start = int(pattern[size]), int(taken[size])
            places.append((size + 1, start, start + copies * times, copies, total))
            taken[size] += copies * times
        total += times
    skip = spark.createDataFrame(skips, "size long, part long, skip long")
    place = spark.createDataFrame(places, "size long, start_rank long, end_rank long, copies long, first_sequence long")
    numbered = ranked.withColumn("part", part).join(F.broadcast(skip), ["size", "part"]).withColumn("rank", F.col("at") + F.col("skip"))
    found = numbered.join(F.broadcast(place), "size").where("rank >= start_rank and rank < end_rank")
    return found.withColumn("sequence", F.expr("first_sequence + (rank - start_rank) div copies")), total


def fill_gaps(block: pa.Table, capacity: int, new_ids: int) -> pa.Table:
    """Places of a block's pieces (row, start, length, sequence) once its emptiest sequences fill the others.

    Tokens that don't fill a whole sequence go to shorter ones, whose lengths are powers of two;
    their ids start at ``new_ids``.
    """
    sequence, length, row, start = (block[name].to_numpy() for name in ("sequence", "length", "row", "start"))
    order = np.lexsort((start, row, sequence))
    sequence, length, row, start = (x[order] for x in (sequence, length, row, start))
    ids, first, number = np.unique(sequence, return_index=True, return_inverse=True)
    sums = np.add.reduceat(length, first)
    full, rest = divmod(int(sums.sum()), capacity)
    fullest = np.argsort(-sums, kind="stable")[:full]
    is_kept = np.zeros(len(ids), bool)
    is_kept[fullest] = True
    stays = is_kept[number]
    offset = np.cumsum(length) - length
    offset -= offset[first][number]

    powers = np.array([1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], np.int64)
    room = np.concatenate([capacity - sums[fullest], powers])
    room_sequence = np.concatenate([ids[fullest], new_ids + np.arange(len(powers))])
    room_offset = np.concatenate([sums[fullest], np.zeros(len(powers), np.int64)])
    # Lay the loose pieces and the rooms side by side, each end to end: every end is a cut.
    loose_length, loose_row, loose_start = length[~stays], row[~stays], start[~stays]
    piece_ends, room_ends = np.cumsum(loose_length), np.cumsum(room)
    ends = np.union1d(piece_ends, room_ends[room > 0])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    piece, target = np.searchsorted(piece_ends, begins, "right"), np.searchsorted(room_ends, begins, "right")
    into_piece, into_room = begins - (piece_ends - loose_length)[piece], begins - (room_ends - room)[target]
    columns = {
        "row": (row[stays], loose_row[piece]),
        "start": (start[stays], loose_start[piece] + into_piece),
        "length": (length[stays], ends - begins),
        "sequence_id": (sequence[stays], room_sequence[target]),
        "offset": (offset[stays], room_offset[target] + into_room),
    }
    return pa.table({name: np.concatenate(parts).astype(np.int64) for name, parts in columns.items()})


def pack(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``tokens`` (doc_id, ids; little-endian uint32) into sequences of ``capacity`` ids.

    Returns a row per piece: doc_id, start and length in the document's ids, ids, doc_tokens (ids of
    the whole document), sequence_id and offset there. Every id is in exactly one piece, and pieces
    fill their sequence without gaps. All sequences are full, but for a few shorter ones per thousand
    whose lengths are powers of two. Rows without ids have no piece. Rows that repeat, or have no
    doc_id, are packed like any other.
    """
    rows = stored(tokens.select("doc_id", "ids", F.monotonically_increasing_id().alias("row")), "packing-tokens")
    counted = rows.select("row", F.expr("octet_length(ids) div 4").alias("n")).where("n > 0")
    pieces = counted.select("row", "n", F.explode(F.expr(f"sequence(0L, n - 1, {capacity}L)")).alias("start")).select(
        "row", "start", F.least(F.lit(capacity), F.col("n") - F.col("start")).alias("length")
    )
    found, total = _sequences(pieces.withColumn("size", F.expr(f"(length * {SIZES} + {capacity - 1}) div {capacity}")))
    blocks = total // BLOCK_SEQUENCES + 1

    def fill(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        return fill_gaps(block, capacity, total + key[0].as_py() * 64)

    places = (
        found.select(F.pmod("sequence", F.lit(blocks)).alias("block"), "row", "start", "length", "sequence")
        .groupBy("block")
        .applyInArrow(fill, PLACES)
    )
    # One list per document, so that its ids are moved once and never copied for each piece.
    cuts = places.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("cuts"))
    cut = """inline(transform(cuts, c -> named_struct(
        'start', c.start, 'length', c.length, 'ids', substring(ids, cast(c.start * 4 + 1 as int), cast(c.length * 4 as int)),
        'doc_tokens', octet_length(ids) div 4L, 'sequence_id', c.sequence_id, 'offset', c.offset)))"""
    return rows.join(cuts, "row").selectExpr("doc_id", cut)
