"""Packing documents into training sequences of a fixed length by bin completion."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.texts import documents, map_documents
from tablelab.llm.tokens import ID, TOKEN_BYTES, token_table, tokenizer_file
from tablelab.operators.rows import consecutive_position, materialize
from tablelab.session import ship_package

#: A filling and how many sequences use it.
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing: each piece, longest first, goes where it leaves least room."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: [((), int(counts.sum()))]}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            room = min(r for r in open_bins if r >= size)
            filling, n = open_bins[room].pop()
            used = min(n, left)
            if n > used:
                open_bins[room].append((filling, n - used))
            if not open_bins[room]:
                del open_bins[room]
            open_bins.setdefault(room - size, []).append(((*filling, size), used))
            left -= used
    return [(filling, n) for group in open_bins.values() for filling, n in group if filling]


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: pieces over half the capacity exclude each other, and
    shorter ones only help to fill what room those leave."""
    size = np.arange(len(counts))
    total, best = counts * size, -(-int((counts * size).sum()) // capacity)
    for small in range(capacity // 2 + 1):
        alone, half = counts[size > capacity - small].sum(), (size <= capacity - small) & (size > capacity // 2)
        room = capacity * counts[half].sum() - total[half].sum()
        rest = total[(size >= small) & (size <= capacity // 2)].sum()
        best = max(best, int(alone + counts[half].sum() + max(0, -(-(rest - room) // capacity))))
    return best


def fillings(counts: np.ndarray, largest: int, room: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` beside the ``largest`` piece, least waste first.

    Every size is tried as the second piece (then every pair, if no filling is perfect), each
    completed by the longest pieces that still fit.  Of fillings with equal waste the one of
    longer pieces is kept: it leaves the short pieces, which fit anywhere, for later.
    """
    sizes = np.flatnonzero(counts[: room + 1])
    if not len(sizes):
        return [(largest,)]
    below = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    for heads in (sizes[::-1, None], None):
        if heads is None:
            a, b = np.meshgrid(sizes[::-1], sizes[::-1], indexing="ij")
            heads = np.stack([a, b], axis=-1)[(a >= b) & (a + b <= room)]
            if not len(heads):
                break
        left, chosen = room - heads.sum(axis=1), [heads]
        while (step := below[left]).any():
            chosen.append(step[:, None])
            left = left - step
        rows, found = np.concatenate(chosen, axis=1), []
        for i in np.argsort(left, kind="stable").tolist():
            filling = (largest, *sorted((x for x in rows[i].tolist() if x), reverse=True))
            if filling not in found and all(n <= counts[x] for x, n in Counter(filling).items()):
                found.append(filling)
                if len(found) == width or sum(filling) == largest + room:
                    break
        if found and sum(found[0]) == largest + room:
            break
    return found or [(largest,)]


def complete_bins(counts: np.ndarray, capacity: int, width: int = 3, max_nodes: int = 6_000) -> Plan:
    """Pack ``counts[s]`` pieces of each length s into few bins of ``capacity``.

    Bin completion: branch on the undominated fillings around the longest piece left, each used
    for as many bins as the counts allow; drop a branch whose waste so far rules out beating the
    best packing known, which best-fit decreasing gives first.  The search ends at the lower
    bound or after ``max_nodes`` steps.  Its work depends on the capacity, not on the number of
    pieces.
    """
    best = best_fit(counts, capacity)
    fewest, bound = sum(n for _, n in best), least_bins(counts, capacity)
    lengths, nodes = np.arange(len(counts)), 0
    stack: list[tuple[np.ndarray, tuple | None, int]] = [(counts.copy(), None, 0)]
    while stack and fewest > bound and nodes < max_nodes:
        left, chain, used = stack.pop()
        nodes += 1
        if used - (-int((left * lengths).sum()) // capacity) >= fewest:
            continue
        some = np.flatnonzero(left)
        if not len(some):
            fewest, best = used, []
            while chain:
                filling, n, chain = chain
                best.append((filling, n))
            continue
        largest = int(some[-1])
        for filling in reversed(fillings(left, largest, capacity - largest, width)):
            parts = Counter(filling)
            n = min(int(left[size]) // k for size, k in parts.items())
            rest = left.copy()
            for size, k in parts.items():
                rest[size] -= n * k
            stack.append((rest, (filling, n, chain), used + n))
    return best


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every whole text, append ``end_id``, and cut what is longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 for each piece; only the first piece of a
    cut document is shorter than ``capacity``.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        end, rows = np.array([end_id], ID).tobytes(), []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_table(content.value).ids(batch["text"])):
            ids += end
            n = len(ids) // ID.itemsize
            stops = range((n - 1) % capacity + 1, n + 1, capacity)
            for piece, stop in enumerate(stops):
                start = max(0, stop - capacity)
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_documents(docs.select("doc_id", "text"), cut,
                         "doc_id long, piece int, start long, length long, ids_crc32 long", TOKEN_BYTES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place the pieces of all documents in as few sequences of ``capacity`` tokens as the search
    finds; adds sequence_id and offset to the columns of ``token_pieces``.

    The packing is planned on the number of pieces of each length, at most ``capacity`` numbers.
    Pieces are then numbered in order of length, and the plan's slots, also a small table, say
    where number i goes.  Repeated rows are packed once each; other columns are left out.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    # Slots: pieces number first, first + 1, ... go to sequences sequence, sequence + 1, ...
    following = np.cumsum(counts) - counts
    slots, sequence = [], 0
    for filling, n in complete_bins(counts, capacity):
        offset = 0
        for size in filling:
            slots.append((int(following[size]), sequence, offset))
            following[size] += n
            offset += size
        sequence += n
    table = spark.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 3))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches):
        first, start, offset = table.value.T
        for batch in batches:
            number = batch["number"].to_numpy()
            slot = np.searchsorted(first, number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(start[slot] + number - first[slot]), pa.array(offset[slot])], names=names)

    numbered = consecutive_position(pieces, ["length", "doc_id", "piece", "ids_crc32"], "number")
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file())
