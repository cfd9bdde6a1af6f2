"""Token ids of whole documents, by way of a table of the words they are made of.

A byte-level BPE tokenizer with the usual split pattern never joins a character with a space
behind it, so a text cut before single spaces gives the same ids piece by piece.  Each distinct
piece is encoded once per worker; a text is then a join of its pieces' ids.  Texts with other
runs of white space around a cut are encoded as a whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablelab.llm.texts import TABLE_LIMIT

#: Token ids are held as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Pieces that a worker keeps before it drops those not used for longest.
PIECE_LIMIT = 1_000_000
#: New words that are encoded as one text.
TEXT_WORDS = 50
#: Bytes of text that are looked up at once when texts are encoded.
TOKEN_BYTES = 4_000_000


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceTable:
    """Tokens of pieces of text, kept for as long as the worker lives, up to a bound.

    Subclasses compute them: ``pieces`` gives the number of tokens of each of many new words, each with
    the space before it and no other white space at its ends, and all their ids if those are kept;
    ``whole`` takes a text that cannot be cut.  When the table is full, the half used last stays: most
    words of a large corpus are rare, and the common ones come again at once.
    """

    def __init__(self):
        self.known = pa.array([], pa.large_binary())
        self.sizes, self.ids_held = np.zeros(0, np.int64), np.zeros(0, ID)
        self.used, self.turn = np.zeros(0, np.int32), 0
        self.first: dict[bytes, object] = {}

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Where the table has each of these distinct pieces; one with white space at its ends has no tokens there."""
        self.turn += 1
        if len(self.known) > PIECE_LIMIT:
            stays = np.zeros(len(self.known), bool)
            stays[np.argsort(self.used, kind="stable")[-(PIECE_LIMIT // 2):]] = True
            if len(self.ids_held):
                self.ids_held = self.ids_held[np.repeat(stays, self.sizes)]
            self.known, self.sizes, self.used = self.known.filter(pa.array(stays)), self.sizes[stays], self.used[stays]
        place = pc.fill_null(pc.index_in(pieces, self.known), -1).to_numpy().copy()
        missing = np.flatnonzero(place < 0)
        new = pieces.take(pa.array(missing))
        words = [piece.decode("utf-8", "replace") for piece in new.to_pylist()]
        regular = [i for i, word in enumerate(words) if word and not word[0].isspace() and not word[-1].isspace()]
        sizes = np.zeros(len(words), np.int64)
        if regular:
            sizes[regular], ids = self.pieces([f" {words[i]}" for i in regular])
            self.ids_held = np.append(self.ids_held, np.asarray(ids, ID))
        place[missing] = len(self.known) + np.arange(len(missing))
        self.known = pa.concat_arrays([self.known, new])
        self.sizes, self.used = np.append(self.sizes, sizes), np.append(self.used, np.zeros(len(missing), np.int32))
        self.used[place] = self.turn
        return place

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, list, np.ndarray, np.ndarray, dict[int, object]]:
        """Places of the distinct pieces in ``texts``, values of those that begin a text, which of both each
        text consists of, where each text starts in that list, and the values of texts that had to be taken whole."""
        lists = pc.split_pattern(texts, " ")
        starts = lists.offsets.to_numpy()
        starts, base = starts - starts[0], starts[0]
        coded = lists.values.slice(base, starts[-1]).dictionary_encode()
        distinct, index = coded.dictionary, coded.indices.to_numpy().copy()
        places = self.look_up(distinct)
        irregular = self.sizes[places] == 0
        uncut = np.logical_or.reduceat(irregular[index], starts[:-1]) if len(texts) else np.zeros(0, bool)
        whole = {i: self.whole(texts[i].as_py().decode("utf-8", "replace")) for i in np.flatnonzero(uncut).tolist()}
        # The first piece of a text has no space before it.
        if len(self.first) > TABLE_LIMIT:
            self.first = {}
        heads, place = np.unique(index[starts[:-1]], return_inverse=True)
        index[starts[:-1]] = len(distinct) + place
        firsts = []
        for piece in distinct.take(pa.array(heads)).to_pylist():
            if piece not in self.first:
                self.first[piece] = self.whole(piece.decode("utf-8", "replace"))
            firsts.append(self.first[piece])
        return places, firsts, index, starts, whole


class TokenTable(PieceTable):
    """Ids of texts as bytes of ``ID`` integers, as ``Tokenizer.encode`` gives them without added
    special tokens."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.opens = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.opens[i] = token.startswith("Ġ")  # how the vocabulary writes a space
        super().__init__()

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text."""
        places, firsts, index, starts, whole = self.cut(texts)
        first_sizes = np.fromiter(map(len, firsts), np.int64, len(firsts)) // ID.itemsize
        sizes = np.append(self.sizes[places], first_sizes)
        begins = np.append((np.cumsum(self.sizes) - self.sizes)[places], len(self.ids_held) + np.cumsum(first_sizes) - first_sizes)
        pool = np.append(self.ids_held, np.frombuffer(b"".join(firsts), ID))
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        # Token j of a text's piece lies j places behind where the pool has the piece.
        shift = np.repeat(begins[index] - (ends - lengths), lengths)
        data = pool[np.arange(len(shift)) + shift].tobytes()
        bounds = (np.append(0, ends)[starts] * ID.itemsize).tolist()
        return [whole[i] if i in whole else data[a:b] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words are encoded many to a text; each begins at the one token that opens with a space."""
        found: list[int] = []
        for start in range(0, len(words), 100 * TEXT_WORDS):
            here = range(start, min(len(words), start + 100 * TEXT_WORDS), TEXT_WORDS)
            for encoding in self.tokenizer.encode_batch_fast(["".join(words[i:i + TEXT_WORDS]) for i in here], add_special_tokens=False):
                found += encoding.ids
        ids = np.array(found, ID)
        cuts = np.append(np.flatnonzero(self.opens[ids]), len(ids))
        if len(cuts) != len(words) + 1:
            raise ValueError("the tokenizer joins words across spaces; it can't be used piece by piece")
        return np.diff(cuts), ids


_TABLES: dict[int, TokenTable] = {}


def token_table(content: str) -> TokenTable:
    """The table for a tokenizer, kept for as long as the worker lives."""
    key = hash(content)
    if key not in _TABLES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TABLES[key] = TokenTable(content)
    return _TABLES[key]
