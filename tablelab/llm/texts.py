"""What the text operators share: the definition of a word, and streaming of documents to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: the space and the characters from tab to carriage return.
SPACE = r"\x20\x09-\x0D"
#: A word is a run of anything else.  ``bytes.split()`` cuts UTF-8 text into the same words.
WORD = f"[^{SPACE}]+"
#: Bytes of text that a Python worker handles at once (or one document, if that is longer).
SLICE_BYTES = 2_000_000
#: Entries a worker keeps in a lookup table of words before it starts the table anew.
TABLE_LIMIT = 500_000
#: The same for hashes of words, which are quick to compute again.
HASH_LIMIT = 100_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{SPACE}]")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null: each word with the space around it becomes one
    character, which needs no array of words."""
    words = F.length(F.regexp_replace(text, f"[{SPACE}]*+[^{SPACE}]++[{SPACE}]*+", "w"))
    return F.when(has_word(text), words).otherwise(0).cast("bigint")


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column so that memory follows ``size``, in bytes, not the number
    of rows.  Texts become UTF-8 bytes, a null text empty bytes."""
    at = batch.schema.get_field_index("text")
    text = pc.fill_null(batch.column(at).cast(pa.large_binary()), b"")
    batch = batch.set_column(at, "text", text)
    before = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False)) // size
    cuts = np.flatnonzero(np.diff(before)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def map_documents(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to ``df`` in ``slices``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(function, slices(batch, size))

    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """64-bit hash of each word asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HASH_LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts (UTF-8 bytes) in one array, and where each text's words start in it,
    with the end added."""
    lists = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    starts = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(starts[0], starts[-1] - starts[0])
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at the ends gives empty ones
    return words.filter(pa.array(real)), np.append(0, np.cumsum(real))[starts - starts[0]]


def hash_words(words: pa.Array, hashes: WordHashes) -> np.ndarray:
    """The hash of each word; every distinct one is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(hashes.__getitem__, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, given theirs."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - n + 1 + i]
    return mix(total)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``key`` into tables of about ``rows`` rows that never split a key."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(part.num_rows for part in held) < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        column = table[key].combine_chunks()
        last = pc.index(column, column[-1]).as_py()
        if last:
            yield table.slice(0, last)
        held = [table.slice(last)]
    if held:
        yield pa.concat_tables(held).combine_chunks()
