"""Token ids of a corpus as patched frame-of-reference blocks on shared storage.

Ids are written in ascending document order, in chunks of whole documents.  A chunk's ids are cut
into blocks.  Each block subtracts its minimum and packs the differences at a width that holds most
of them; the others are exceptions, listed with their place and full difference.  An index holds
each block's start in the packed bits, so any block can be read by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load, part_offsets
from skidex.llm.word_tokens import encoder, tokenizer_file
from skidex.session import work_dir

BLOCK = 256
CHUNK_IDS = 1 << 18
EXCEPTION_BITS = 48

CHUNK = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("minimum", pa.binary()), ("width", pa.binary()), ("block_start", pa.binary()),
    ("packed", pa.binary()), ("exception_at", pa.binary()), ("exception", pa.binary()),
])
CHUNK_SQL = ("part int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, minimum binary, "
             "width binary, block_start binary, packed binary, exception_at binary, exception binary")


def encode_blocks(ids: np.ndarray, block: int = BLOCK) -> dict[str, bytes]:
    """Pack unsigned 32-bit ids; an empty array gives no blocks."""
    padded = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % block)]).astype(np.uint32).reshape(-1, block)
    minimum = padded.min(axis=1) if len(padded) else np.zeros(0, dtype=np.uint32)
    rest = padded - minimum[:, None]
    bits = np.frexp(rest.astype(np.float64))[1]
    # the width that costs least: packed bits and the exceptions that do not fit
    ordered = np.sort(bits, axis=1)
    cost = ordered * block + EXCEPTION_BITS * np.arange(block - 1, -1, -1)
    width = np.take_along_axis(ordered, cost.argmin(axis=1)[:, None], 1)[:, 0].astype(np.uint8)
    sizes = width.astype(np.int64) * (block // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        low = (rest[own, :, None] >> np.arange(w, dtype=np.uint32)) & 1
        rows = np.packbits(low.astype(np.uint8).reshape(len(own), -1), axis=1)
        packed[starts[own][:, None] + np.arange(rows.shape[1])] = rows
    at = np.flatnonzero(bits > width[:, None])
    return {"minimum": minimum.astype("<u4").tobytes(), "width": width.tobytes(), "block_start": starts.astype("<i8").tobytes(),
            "packed": packed.tobytes(), "exception_at": at.astype("<u4").tobytes(),
            "exception": rest.reshape(-1)[at].astype("<u4").tobytes()}


def decode_blocks(chunk: dict[str, bytes], n_ids: int, block: int = BLOCK) -> np.ndarray:
    """The ids that ``encode_blocks`` packed."""
    minimum, width = np.frombuffer(chunk["minimum"], "<u4"), np.frombuffer(chunk["width"], np.uint8)
    starts, packed = np.frombuffer(chunk["block_start"], "<i8"), np.frombuffer(chunk["packed"], np.uint8)
    rest = np.zeros((len(minimum), block), dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        rows = packed[starts[own][:, None] + np.arange(w * block // 8)]
        low = np.unpackbits(rows, axis=1).reshape(len(own), block, w)
        value = np.zeros((len(own), block), dtype=np.uint32)
        for bit in range(w):
            value |= low[:, :, bit].astype(np.uint32) << np.uint32(bit)
        rest[own] = value
    flat = rest.reshape(-1)
    flat[np.frombuffer(chunk["exception_at"], "<u4")] = np.frombuffer(chunk["exception"], "<u4")
    return (rest + minimum[:, None]).reshape(-1)[:n_ids]


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all texts (null: empty), each with an end id, to ``path``.

    Rows are ordered by doc_id (an integer, nulls first), equal ids by text; repeated rows are
    written each.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            row = {"part": part, "first_id": written, "n_ids": len(ids), "doc_ids": doc_ids,
                   "doc_lengths": [len(x) // 4 for x in held], **encode_blocks(ids)}
            return pa.RecordBatch.from_pylist([row], schema=CHUNK)

        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                texts = batch.slice(i, 200)
                doc_ids += texts.column("doc_id").to_pylist()
                held += encoder(tokenizer).encode(texts.column("text").to_pylist())
                if (size := sum(map(len, held)) // 4) >= CHUNK_IDS:
                    yield chunk()
                    written, doc_ids, held = written + size, [], []
        if held:
            yield chunk()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(chunks, CHUNK_SQL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): ids as little-endian unsigned 32-bit bytes, start over the whole store."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = decode_blocks(row, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["first_id"], pa.int64()),
                     pa.array([data[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["_part", "doc_id", "_start", "ids"])

    chunks = spark.read.schema(CHUNK_SQL).parquet(path)
    offsets = part_offsets(chunks.withColumnRenamed("part", "_part"), F.sum("n_ids"))
    return (chunks.mapInArrow(documents, "_part int, doc_id long, _start long, ids binary")
            .join(F.broadcast(offsets), "_part")
            .select("doc_id", (F.col("_start") + F.col("_before")).alias("start"), "ids"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents and describe each document as read back from the files."""
    path = work_dir(spark, "tokens")
    write_tokens(load(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
