"""Removal of passages that occur earlier in the corpus, by super-k-mer partitioning.

A *window* is ``k`` consecutive words.  Each window has a minimiser, the lowest hash among its
short word runs; equal windows have equal minimisers.  Neighbouring windows mostly share theirs,
so they travel to its bucket together, as one string.  Windows whose minimiser occurs once in
the corpus cannot repeat and stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.texts import (WordHashes, documents, gram_hashes, hash_words, map_documents, slices, split_words,
                                whole_groups)
from tablelab.operators.rows import materialize
from tablelab.session import ship_package

#: Words in the runs that minimisers are chosen from.
RUN = 5
#: From this many super-k-mers with one minimiser on, its windows travel one by one, each to a
#: bucket of its own content, so that no bucket outgrows a task.
BUSY = 10_000
#: Super-k-mers that a task compares at once.
CHUNK = 40_000
_HASHES = WordHashes()


def super_kmers(words: np.ndarray, starts: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows and minimiser of each run of neighbouring
    windows that have their minimiser at one place; ``words`` are word hashes, ``starts`` where
    texts start."""
    run = min(RUN, k)
    span, size = k - run + 1, 1
    grams = gram_hashes(words, run)
    # The place of the first lowest run in each stretch of 1, 2, 4, ... and at last ``span`` runs.
    lowest = np.arange(len(grams))
    while size < span:
        step = min(size, span - size)
        left, right = lowest[:max(0, len(lowest) - step)], lowest[step:]
        lowest, size = np.where(grams[right] < grams[left], right, left), size + step
    counts = np.maximum(np.diff(starts) - k + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    lowest = lowest[starts[text] + window]
    new = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]))[:len(text)])
    return text[new], window[new], np.diff(np.append(new, len(text))), grams[lowest[new]]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, in bytes."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.concatenate(([0], (~((data == 32) | ((data >= 9) & (data <= 13)))).view(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def later_windows(texts: pa.Array, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also occur earlier: number of the text they are in and their place there.

    ``order`` ranks the texts by position in the corpus, equal for copies of one place.  Word runs
    of 1, 2, 4, ... up to ``k`` words get names, two runs the same name exactly if they are equal;
    sorting the pairs of names of two halves gives those of the next length.
    """
    words, starts = split_words(texts)
    names, size = words.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while size < k and len(names) > 0:
        step = min(size, k - size)
        if len(names) <= step:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = names[:-step] * (names.max() + 1) + names[step:]
        names, size = np.unique(pairs, return_inverse=True)[1], size + step
    counts = np.maximum(np.diff(starts) - k + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = names[starts[text] + window]
    place = order[text] + window  # order leaves room for the windows of a text
    first = np.full(names.max() + 1 if len(names) else 0, np.iinfo(np.int64).max)
    np.minimum.at(first, names, place)
    later = place > first[names]
    return text[later], window[later]


def repeated_passages(docs: DataFrame, k: int) -> DataFrame:
    """doc_id, start and end (in words) of passages made of windows that also start earlier: in a
    document with a smaller doc_id, or before in the same one."""
    texts = docs.select("doc_id", "text")

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, starts = split_words(batch["text"])
        text, window, n, lowest = super_kmers(hash_words(words, _HASHES), starts, k)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(text)), pa.array(window, pa.int32()), pa.array(n, pa.int32()), pa.array(lowest.view(np.int64))],
            names=["doc_id", "start", "n", "minimiser"])

    found = materialize(map_documents(texts.filter("doc_id is not null"), find, "doc_id long, start int, n int, minimiser long"), "super_kmers")
    # Written, so that the join reads two plain exchanges and can split a minimiser with very many uses.
    shared = materialize(found.groupBy("minimiser").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1"), "minimisers")
    travelling = found.join(shared, "minimiser").groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "n", "minimiser", (F.col("uses") > BUSY).alias("busy"))).alias("runs"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                # The first row of equal strings travels with its text; the others are known to be later.
                first: dict[bytes, tuple] = {}
                rows = []
                for doc_id, text, runs in sorted(zip(*(part[c].to_pylist() for c in ("doc_id", "text", "runs"))),
                                                 key=lambda row: (row[2] is None, row[0])):
                    if runs is None:
                        break
                    begins, ends = word_bounds(text)
                    for run in sorted(runs, key=lambda run: run["start"]):
                        start, n = run["start"], run["n"]
                        for at, count in [(i, 1) for i in range(start, start + n)] if run["busy"] else [(start, n)]:
                            words = text[begins[at]:ends[at + count + k - 2]]
                            place = first.setdefault(words, (doc_id, at))
                            if place < (doc_id, at):
                                before = rows[-1] if rows else (None,) * 5
                                if before[1] == doc_id and before[4] is None and before[2] + before[3] == at:
                                    rows[-1] = (*before[:3], before[3] + count, None)
                                else:
                                    rows.append((hash((doc_id, at)), doc_id, at, count, None))
                            else:
                                bucket = xxhash.xxh3_64_intdigest(b" ".join(words.split())) if run["busy"] else run["minimiser"]
                                rows.append((bucket - (1 << 64) if bucket >= 1 << 63 else bucket, doc_id, at, count, words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["bucket", "doc_id", "start", "n", "words"])

    packed = texts.join(travelling, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "runs").mapInArrow(
        pack, "bucket long, doc_id long, start int, n int, words binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", CHUNK):
            known = table.filter(pc.is_null(table["words"]))
            table = table.filter(pc.is_valid(table["words"])).combine_chunks()
            doc_id, start, n = (table[c].to_numpy() for c in ("doc_id", "start", "n"))
            # Ranks of (doc_id, start), with room for each one's windows; equal places share a rank.
            by_place = np.lexsort((start, doc_id))
            room = np.append(0, np.cumsum(np.maximum(n[by_place], 1)))[:-1]
            new = np.append(True, (np.diff(doc_id[by_place]) != 0) | (np.diff(start[by_place]) != 0))[:len(room)]
            order = np.empty(len(room), np.int64)
            order[by_place] = np.maximum.accumulate(np.where(new, room, 0))
            texts = pa.chunked_array([table["words"].cast(pa.large_binary())]).combine_chunks() if len(order) else pa.array([], pa.large_binary())
            text, window = later_windows(texts, order, k)
            new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(window) != 1))[:len(text)])
            last = np.append(new[1:], len(text)) - 1 if len(text) else new
            first = start[text[new]] + window[new]
            for a, b, c in ((doc_id[text[new]], first, start[text[new]] + window[last] + k),
                            (known["doc_id"].to_numpy(), known["start"].to_numpy(), known["start"].to_numpy() + known["n"].to_numpy() + k - 1)):
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int32()), pa.array(c, pa.int32())],
                                                 names=["doc_id", "start", "end"])

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "doc_id long, start int, end int")


def remove_repeated_passages(docs: DataFrame, k: int = 20) -> DataFrame:
    """Remove every word of a window of ``k`` words that also starts earlier in the corpus.

    Returns doc_id, n_words, n_removed and kept_text (the other words, joined by single spaces).
    Windows are judged on the input, not on what is left.  A null text has no words.  Rows with
    the same doc_id count as one document: copies of it are not earlier than each other.  A row
    without a doc_id has no place in the order and keeps all its words.
    """
    ship_package(docs.sparkSession)
    passages = repeated_passages(docs, k).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "end")).alias("passages"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text, passages in zip(part["text"].to_pylist(), part["passages"].to_pylist()):
                    words = text.split()
                    n, end = len(words), 0
                    if passages:
                        kept = []
                        for passage in sorted(passages, key=lambda p: p["start"]):
                            kept += words[end:passage["start"]]
                            end = max(end, passage["end"])
                        words = kept + words[end:]
                    rows.append((n, n - len(words), b" ".join(words)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    joined = docs.select("doc_id", "text").join(passages, F.col("doc_id") == F.col("id"), "left")
    cleaned = joined.select("doc_id", "text", "passages").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text binary")
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal leaves of all documents."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
