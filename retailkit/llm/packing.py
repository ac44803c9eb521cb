"""Packing tokenized documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence; only the number of
pieces of each length matters for packing them.  That histogram, at most one
entry per length, is packed by shortest-pack-first: lengths are placed longest
first, each into the packs with the most room left, and equal packs are held
once with their count.  The patterns are then joined back to the pieces by
each piece's rank among those of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.tokens import WordCachedTokenizer
from retailkit.operators.ranking import global_positions
from retailkit.session import checkpoint_root

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Pack ``histogram`` (length to count) into (number of packs, lengths in each).

    The second part maps a length to how often each of these packs holds it.
    Work and result depend on the number of different lengths, not on counts.
    """
    # packs[room] holds [count, lengths] of packs that have this much room left.
    packs: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    rooms: list[int] = []  # heap of rooms, largest first

    def store(room: int, count: int, lengths: dict[int, int]) -> None:
        if count:
            if room not in packs or not packs[room]:
                heapq.heappush(rooms, -room)
            packs[room].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            room = -rooms[0] if rooms else 0
            if room >= length:
                count, lengths = packs[room].pop()
                used = min(count, left)
                store(room, count - used, lengths)
                store(room - length, used, {**lengths, length: lengths.get(length, 0) + 1})
                left -= used
            else:  # new packs, as full of this length as they get
                each = min(capacity // length, left)
                count = left // each
                store(capacity - each * length, count, {length: each})
                left -= each * count
    return [pack for same in packs.values() for pack in same]


def _slots(patterns: list[tuple[int, dict[int, int]]], first: dict[int, int]) -> np.ndarray:
    """Rows (first position, sequence, packs, offset, length) sorted by position.

    A row covers the pieces of one length that one pattern takes; ``first`` maps
    a length to the position of its first piece.
    """
    position, sequence, rows = dict(first), 0, []
    for packs, lengths in patterns:
        offset = 0
        for length, each in sorted(lengths.items(), reverse=True):
            rows.append((position[length], sequence, packs, offset, length))
            position[length] += packs * each
            offset += length * each
        sequence += packs
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    piece_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and cut them into pieces of ``piece_length`` and a shorter rest."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachedTokenizer.load(SparkFiles.get(name))
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            done = 0
            for ids, bounds in tokenizer.encode(batch.column(1)):
                rows = []
                view = memoryview(ids).cast("B")
                for k in range(len(bounds) - 1):
                    begin, tokens = int(bounds[k]), int(bounds[k + 1] - bounds[k]) + 1
                    doc, start = batch.column(0)[done + k].as_py(), 0
                    while start < tokens:
                        length = min(piece_length, tokens - start)
                        stop = start + length
                        crc = zlib.crc32(view[4 * (begin + start) : 4 * (begin + min(stop, tokens - 1))])
                        if stop == tokens:
                            crc = zlib.crc32(end, crc)
                        rows.append((doc, start, length, crc, tokens))
                        start = stop
                done += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    ["id", "start", "length", "ids_crc32", "doc_tokens"],
                )
        pa.default_memory_pool().release_unused()  # the worker stays for later stages

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(
        cut, PIECES
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  ``start`` counts the document's ids before the
    piece, ``ids_crc32`` is the checksum of its ids as little-endian unsigned
    32-bit numbers, ``doc_tokens`` includes the closing ``end_id``, and
    ``offset`` is the piece's place in its sequence, without gaps from 0.  Null
    and empty texts are documents of ``end_id`` alone; repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col)
    pieces = pieces.checkpoint()  # sorting reads them twice
    placed, _ = global_positions(pieces, ["length", "id", "start", "ids_crc32"])
    placed = placed.drop("_total")
    # At most ``capacity`` rows, whatever the number of documents.
    lengths = placed.groupBy("length").agg(F.count(F.lit(1)), F.min("_pos")).collect()
    patterns = pack_histogram({n: count for n, count, _ in lengths}, capacity)
    slots = _slots(patterns, {n: first for n, _, first in lengths})
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        for batch in batches:
            position = batch.column("_pos").to_numpy()
            if not len(position):
                continue
            first, sequence, packs, offset, length = slots[
                np.searchsorted(slots[:, 0], position, side="right") - 1
            ].T
            turn = position - first
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "start", "length", "ids_crc32", "doc_tokens")),
                    pa.array(sequence + turn % packs),
                    pa.array(offset + turn // packs * length),
                ],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return placed.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
