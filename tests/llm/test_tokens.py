"""Counts, ids, files and packing against the tokenizers library itself."""

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelab.llm import tokens
from tablelab.llm.packing import complete_bins, least_bins, pack_documents
from tablelab.llm.token_counts import token_counts
from tablelab.llm.token_files import BLOCK, decode_blocks, encode_blocks, read_token_files, write_token_files


@pytest.fixture(scope="module")
def ids(sample, tokenizer):
    encoder = Tokenizer.from_str(tokenizer)
    return [encoder.encode(text or "", add_special_tokens=False).ids for text in sample]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts(corpus, sample, ids, tokenizer):
    got = {r.doc_id: r for r in token_counts(corpus(sample), tokenizer, limit=5).collect()}
    for i, text in enumerate(sample):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(ids[i])), text
        assert got[i].over_limit == (len(ids[i]) > 5)


def test_empty_table_and_repeated_rows(corpus, tokenizer):
    assert token_counts(corpus([]), tokenizer).collect() == []
    assert pack_documents(corpus([]), tokenizer).collect() == []
    assert [r.n_tokens for r in token_counts(corpus(["a b", "a b"], ids=[4, 4]), tokenizer).collect()] == [2, 2]


def test_token_files_round_trip(spark, corpus, sample, ids, tokenizer, tmp_path):
    folder = str(tmp_path / uuid.uuid4().hex)
    write_token_files(corpus(sample), folder, tokenizer, end_id=2)
    start = 0
    for row, expected in zip(read_token_files(spark, folder).orderBy("doc_id").collect(), ids, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected) + 1, crc([*expected, 2]))
        start += row.n_tokens


@pytest.mark.parametrize("values", [[], [7], [5] * BLOCK, [0, 2**32 - 1] * 700, range(BLOCK * 2 + 1), [1] * 5000 + [2**31]])
def test_blocks_round_trip(values):
    ids = np.array(list(values), "<u4")
    starts, payload = encode_blocks(ids)
    assert (decode_blocks(starts, payload)[:len(ids)] == ids).all()
    if len(starts) > 1:  # one block alone
        assert (decode_blocks(starts[1:2], payload)[:len(ids) - BLOCK] == ids[BLOCK:2 * BLOCK]).all()


def test_packing(corpus, sample, ids, tokenizer):
    capacity, sequences, pieces = 64, {}, {}
    for row in pack_documents(corpus(sample), tokenizer, capacity).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, expected in enumerate(ids):
        whole, start = [*expected, 2], 0
        for k, row in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (k, start, crc(whole[start:start + row.length]))
            assert row.length == capacity or k == 0
            start += row.length
        assert start == len(whole)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    counts = np.bincount([length for parts in sequences.values() for _, length in parts], minlength=capacity + 1)
    assert len(sequences) <= 1.01 * least_bins(counts, capacity) + 1


def test_bin_completion_beats_best_fit():
    # Best-fit decreasing puts the two fours together and needs three bins of 10; two are enough.
    counts = np.bincount([4, 4, 3, 3, 3, 3], minlength=11)
    plan = complete_bins(counts, 10)
    assert sum(n for _, n in plan) == 2
    assert sorted(size for filling, n in plan for size in filling * n) == [3, 3, 3, 3, 4, 4]


def test_common_words_stay_in_a_full_table(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_LIMIT", 40)
    table, encoder, asked = tokens.TokenTable(tokenizer), Tokenizer.from_str(tokenizer), []
    encode = table.pieces
    monkeypatch.setattr(table, "pieces", lambda words: asked.extend(words) or encode(words))
    for turn in range(12):
        text = "so the cat  sat" if turn == 7 else " ".join(["so", "the", "cat", *(f"rare{turn}x{i}" for i in range(9))])
        ids, = table.ids(pa.array([text.encode()], pa.large_binary()))
        assert np.frombuffer(ids, tokens.ID).tolist() == encoder.encode(text, add_special_tokens=False).ids
    assert [asked.count(f" {word}") for word in ("the", "cat", "rare0x1")] == [1, 1, 1]
    assert len(table.known) <= 40 + 12
