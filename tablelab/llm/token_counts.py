"""Token counts of documents by rank-synchronous merging of pre-tokens in arrays."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.texts import documents, map_documents
from tablelab.llm.tokens import PieceTable, tokenizer_file
from tablelab.session import ship_package

#: The split pattern of byte-level BPE.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary uses for each byte: printable ones stand for
    themselves, the rest follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class MergeTable(PieceTable):
    """Counts the tokens of texts for a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.base = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank]
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        super().__init__()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        places, firsts, index, starts, whole = self.cut(texts)
        sizes = np.append(self.sizes[places], np.array(firsts, np.int64))
        counts = np.add.reduceat(sizes[index], starts[:-1]) if len(texts) else np.zeros(0, np.int64)
        counts[list(whole)] = list(whole.values())
        return counts

    def whole(self, text: str) -> int:
        """Special strings count as one token each; the text between them is split on its own."""
        parts = self.special.split(text) if self.special else [text]
        tokens = [token for part in parts for token in PRE_TOKEN.findall(part)]
        return len(parts) - 1 + int(self.symbols(tokens).sum())

    def pieces(self, words: list[str]) -> tuple[list[int], list[int]]:
        odd = {i: self.whole(word) for i, word in enumerate(words) if self.special and self.special.search(word)}
        tokens = PRE_TOKEN.findall("".join(" -" if i in odd else word for i, word in enumerate(words)))
        opens = np.fromiter((token[0] == " " for token in tokens), bool, len(tokens))
        counts = np.add.reduceat(self.symbols(tokens), np.flatnonzero(opens)).tolist()
        return [odd.get(i, count) for i, count in enumerate(counts)], []

    def symbols(self, tokens: list[str]) -> np.ndarray:
        """Symbols left of each pre-token after all merges.

        The tokens' symbols lie in one array.  Each step finds the lowest-ranked pair of every
        sequence and merges all its occurrences, from the left where they overlap; sequences
        without a known pair leave the array.  A merged symbol only takes part in pairs of
        higher rank, so this equals merging one occurrence at a time.
        """
        encoded = [token.encode() for token in tokens]
        left = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbol = self.base[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), left)
        while len(symbol) > 1:
            key = symbol[:-1] * self.width + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.rank[at], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            going = lowest != NO_PAIR
            merge = going & (rank == lowest)
            # In a run of overlapping pairs (a a a a) only every second one merges.
            place = np.flatnonzero(merge)
            if len(place) == 0:
                break
            first = np.append(True, np.diff(place) > 1)
            order = np.arange(len(place))
            place = place[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            symbol[place] = self.merged[rank[place]]
            np.subtract.at(left, owner[place], 1)
            going[place + 1] = False
            symbol, owner = symbol[going], owner[going]
        return left


_TABLES: dict[int, MergeTable] = {}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text for the byte-level BPE ``tokenizer`` (a file's content).

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one row per
    row of ``docs``, repeated ones included; its other columns are left out.  A null text
    counts as empty: no bytes, no tokens.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = hash(content.value)
        table = _TABLES.get(key) or _TABLES.setdefault(key, MergeTable(content.value))
        tokens = table.counts(batch["text"])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pc.binary_length(batch["text"]), pa.array(tokens), pa.array(tokens > limit)],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_documents(docs.select("doc_id", "text"), count,
                         "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return token_counts(documents(spark, data_dir), tokenizer_file())
