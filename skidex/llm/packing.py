"""Harmonic packing of tokenized documents into sequences of fixed capacity.

A piece of length L belongs to the class k = capacity // L, and every sequence of class k holds
exactly k pieces of that class.  So each worker fills sequences of its own with one counter per
class and never looks at the others.  Where a class would waste more than ``slack`` of a sequence,
the piece is cut to the largest length that fills the next class; what is left of it shrinks so fast
that a document is cut at most a few times.  Half-filled sequences are given up at the end of a
task: their pieces are gathered by class and filled again, and the few left after that (fewer than
k of each class) are packed by first-fit decreasing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load, stored
from skidex.llm.word_tokens import encoder, tokenizer_file

# Packing often follows other steps in the same workers, so its encoder stays small.
REMEMBERED = 300_000
COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
BATCH = 20_000


def cut(length: int, capacity: int, slack: float = 0.025) -> list[int]:
    """Piece lengths of a document: their sum is ``length``."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        piece = rest if capacity - k * rest <= slack * capacity else min(rest, capacity // (k + 1))
        pieces.append(piece)
        rest -= piece
    return pieces


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _fill(pieces: Iterator[tuple], capacity: int, step: int) -> Iterator[tuple]:
    """Give each (doc_id, start, length, crc, doc_tokens) its sequence and offset.

    Pieces of sequences that never fill come last, with null for both.
    """
    waiting: dict[int, list[tuple]] = {}
    sequence = (step << 24 | TaskContext.get().partitionId()) << 36
    for piece in pieces:
        k = capacity // piece[2]
        held = waiting.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            offset = 0
            for one in held:
                yield (*one, sequence, offset)
                offset += one[2]
            sequence += 1
            waiting[k] = []
    for held in waiting.values():
        for one in held:
            yield (*one, None, None)


def _fit(pieces: list[tuple], capacity: int, step: int) -> Iterator[tuple]:
    """First-fit decreasing."""
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[3], p[1])):
        at = next((i for i, free in enumerate(room) if free >= piece[2]), len(room))
        if at == len(room):
            room.append(capacity)
        yield (*piece, (step << 60) + at, capacity - room[at])
        room[at] -= piece[2]


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their sequence and offset in it.

    A document's ids are those of its text (null: empty) and an end id, so every document has at
    least one piece; repeated rows are packed each.  Sequences are gapless from offset 0.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in COLUMNS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                types[:] = [batch.schema.field("doc_id").type]
                for i in range(0, batch.num_rows, 1000):
                    part = batch.slice(i, 1000)
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                           encoder(tokenizer, REMEMBERED).encode(part.column("text").to_pylist())):
                        start, total = 0, len(ids) // 4
                        for length in cut(total, capacity):
                            crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                            yield doc_id, start, length, crc, total
                            start += length

        yield from _typed(_fill(pieces(), capacity, 0), types)

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _typed(_fill(_rows(batches, types := []), capacity, 1), types)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _typed(_fit(list(_rows(batches, types := [])), capacity, 2), types)

    first = stored(docs.select("doc_id", "text").mapInArrow(encode, schema), "packed")
    left = first.where(F.col("sequence_id").isNull()).withColumn("k", F.floor(F.lit(capacity) / F.col("length")))
    second = stored(left.repartition("k").drop("k").mapInArrow(refill, schema), "packed-rest")
    # fewer than k pieces of each class k are left, whatever the size of the input
    last = second.where(F.col("sequence_id").isNull()).repartition(1).mapInArrow(finish, schema)
    done = F.col("sequence_id").isNotNull()
    return first.where(done).unionByName(second.where(done)).unionByName(last)


def _rows(batches: Iterator[pa.RecordBatch], types: list[pa.DataType]) -> Iterator[tuple]:
    for batch in batches:
        types[:] = [batch.schema.field("doc_id").type]
        yield from zip(*[column.to_pylist() for column in batch.columns[:5]])


def _typed(rows: Iterator[tuple], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    first = next(rows, None)
    if first is None:
        return
    schema = pa.schema([("doc_id", types[0]), *[(name, pa.int64()) for name in COLUMNS]])

    def all_rows() -> Iterator[tuple]:
        yield first
        yield from rows

    yield from _batches(all_rows(), schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
