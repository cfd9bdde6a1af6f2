"""Token ids in compressed binary blocks.

A token file is a folder of Parquet files whose rows are *segments*: runs of whole documents in
ascending doc_id order, so that Spark's writer commits them safely and any store Spark knows can
hold them.  A segment's ``payload`` is a sequence of blocks of ``BLOCK`` ids in patched
frame-of-reference coding, and ``block_starts`` says where each begins:

    lowest id u32 | bits per id u8 | exceptions n u16 | ids less the lowest, packed | n places u16 | n values u32

The width holds the ``PERCENTILE`` share of a block's ids; the others are exceptions, stored
whole.  The last block is filled up with its lowest id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.texts import documents, slices
from tablelab.llm.tokens import ID, TOKEN_BYTES, token_table, tokenizer_file
from tablelab.session import run_dir, ship_package

BLOCK = 1024
PERCENTILE = 0.98
#: A segment is closed at the first document end behind this many ids.
SEGMENT_IDS = 1 << 20
SCHEMA = "shard int, shard_start long, doc_ids array<long>, doc_lengths array<long>, block_starts array<long>, payload binary"
_HEAD = np.dtype([("lowest", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64-bit words holding rows of ``BLOCK`` values of ``width`` bits; lane j of every
    group of 64 values is shifted into place for all groups at once."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for j in range(64 if width else 0):
        word, shift = divmod(j * width, 64)
        words[word] |= lanes[j] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[j] >> np.uint64(64 - shift)
    return words.T.reshape(len(values), -1)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The reverse of ``pack_bits``."""
    if not width:
        return np.zeros((len(words), BLOCK), np.uint32)
    columns = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((64, columns.shape[1]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for j in range(64):
        word, shift = divmod(j * width, 64)
        value = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= columns[word + 1] << np.uint64(64 - shift)
        lanes[j] = value & mask
    return lanes.T.reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Where each block starts, and the blocks."""
    if not len(ids):
        return np.zeros(0, np.int64), b""
    spare = -len(ids) % BLOCK
    tail = ids[len(ids) - (BLOCK - spare):] if spare else ids[:1]
    blocks = np.append(ids, np.full(spare, tail.min(), ID)).reshape(-1, BLOCK)
    lowest = blocks.min(axis=1)
    rest = blocks - lowest[:, None]
    place = min(BLOCK - 1, int(PERCENTILE * BLOCK))
    widths = np.ceil(np.log2(np.partition(rest, place, axis=1)[:, place].astype(np.float64) + 1)).astype(int)
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        over = rest[rows] >> np.uint32(width) != 0 if width < 32 else np.zeros((len(rows), BLOCK), bool)
        packed = pack_bits(np.where(over, 0, rest[rows]), width)
        places = np.nonzero(over)[1].astype("<u2")
        values = blocks[rows][over].astype("<u4")
        ends = np.append(0, np.cumsum(over.sum(axis=1)))
        for i, row in enumerate(rows.tolist()):
            a, b = ends[i], ends[i + 1]
            head = np.array((lowest[row], width, b - a), _HEAD)
            out[row] = b"".join((head.tobytes(), packed[i].tobytes(), places[a:b].tobytes(), values[a:b].tobytes()))
    sizes = np.fromiter(map(len, out), np.int64, len(out))
    return np.cumsum(sizes) - sizes, b"".join(out)


def decode_blocks(starts: np.ndarray, payload: bytes) -> np.ndarray:
    """All ids of the blocks that begin at ``starts``, which may be any of a segment's blocks."""
    heads = [np.frombuffer(payload, _HEAD, 1, start)[0] for start in starts]
    widths = np.fromiter((head["width"] for head in heads), int, len(heads))
    out = np.empty((len(heads), BLOCK), ID)
    for width in np.unique(widths).tolist():
        rows, size = np.flatnonzero(widths == width), width * BLOCK // 64
        words = np.array([np.frombuffer(payload, "<u8", size, starts[row] + _HEAD.itemsize) for row in rows])
        out[rows] = unpack_bits(words, width)
    for row, head in enumerate(heads):
        out[row] += head["lowest"]
        if n := int(head["exceptions"]):
            at = starts[row] + _HEAD.itemsize + widths[row] * BLOCK // 8
            out[row, np.frombuffer(payload, "<u2", n, at)] = np.frombuffer(payload, "<u4", n, at + 2 * n)
    return out.reshape(-1)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each and write token files to ``folder``.

    Documents are ordered by doc_id over all files (rows with the same doc_id by their text;
    null ids first).  A null text counts as empty, so it has only the end id.  Columns other
    than doc_id and text are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = token_table(content.value), np.array([end_id], ID).tobytes()
        shard, written, held, names = TaskContext.get().partitionId(), 0, [], []

        def segment() -> pa.RecordBatch:
            starts, payload = encode_blocks(np.frombuffer(b"".join(held), ID))
            row = [shard, written, names, [len(x) // ID.itemsize for x in held], starts.tolist(), payload]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              names=[field.split(" ")[0] for field in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for part in slices(batch, TOKEN_BYTES):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), table.ids(part["text"])):
                    held.append(ids + end)
                    names.append(doc_id)
                    size += len(held[-1]) // ID.itemsize
                    if size >= SEGMENT_IDS:
                        yield segment()
                        written, size, held, names = written + size, 0, [], []
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "uncompressed").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in token files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    ship_package(spark)
    files = spark.read.schema(SCHEMA).parquet(folder)
    # One number per written partition: how many ids the partitions before it hold.
    shards = files.selectExpr("shard", "aggregate(doc_lengths, 0L, (a, b) -> a + b) as n").groupBy("shard").sum("n")
    before, total = {}, 0
    for shard, n in sorted(shards.collect()):
        before[shard], total = total, total + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                lengths = np.array(row["doc_lengths"].as_py(), np.int64)
                data = decode_blocks(np.array(row["block_starts"].as_py()), row["payload"].as_py()).tobytes()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(memoryview(data)[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                start = before[row["shard"].as_py()] + row["shard_start"].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files under the session's shared folder and read them back."""
    folder = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), folder, tokenizer_file(), end_id=2)
    return read_token_files(spark, folder)
