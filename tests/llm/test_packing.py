"""Tests that sequence packing includes every token exactly once and limits padding."""

import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopmill.llm.packing import (
    Packer,
    PackingSettings,
    Piece,
    _to_piece_batches,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import create_df, records, to_tuples


def piece(length):
    return Piece(0, length, 0, memoryview(bytes(4 * length)))


def get_piece_lengths(windows):
    return [[p.length for p in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(PackingSettings(sequence_length=10, open_windows=2, max_padding=1))
    assert [
        get_piece_lengths(packer.place(piece(size))) for size in (5, 7, 2, 6, 8, 23)
    ] == [
        [],
        [],
        [],
        [[7, 2]],
        [[6, 4]],
        [[10], [10]],
    ]
    assert get_piece_lengths(packer.close()) == [[5, 4], [3]]


@pytest.mark.parametrize("open_windows", [1, 4, 64])
def test_buffer_is_bounded_and_only_last_window_is_underfilled(open_windows):
    rng = random.Random(open_windows)
    packer, buffered_tokens, windows = (
        Packer(PackingSettings(100, open_windows, 2)),
        0,
        [],
    )
    for size in (rng.randint(1, 250) for _ in range(2000)):
        closed_windows = get_piece_lengths(packer.place(piece(size)))
        buffered_tokens += size - sum(map(sum, closed_windows))
        assert buffered_tokens <= 100 * open_windows
        windows += closed_windows
    flushed_windows = get_piece_lengths(packer.close())
    assert sum(map(sum, flushed_windows)) == buffered_tokens
    assert all(98 <= sum(window) <= 100 for window in (windows + flushed_windows)[:-1])


def test_pieces_cover_every_token_once_and_fill_sequences(spark, encoding, encode):
    settings = PackingSettings(sequence_length=512, open_windows=3, max_padding=4)
    pieces = records(
        pack_documents(documents(spark, generate_edge_case_rows()), encoding, settings)
    )
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in (
            (doc_id, encode(text)) for doc_id, text in generate_edge_case_rows()
        )
        for token in enumerate(ids)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row["offset"]):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["length"], row["offset"]) == (
            len(ids),
            sequence_lengths[row["sequence_id"]],
        )
        sequence_lengths[row["sequence_id"]] += len(ids)
        actual.update(
            (row["doc_id"], row["doc_tokens"], *t) for t in enumerate(ids, row["start"])
        )
    assert actual == expected
    assert all(508 <= size <= 512 for size in sorted(sequence_lengths.values())[1:])


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 2, to_bytes(8, 9)),
    ]
    pieces = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    actual = sorted(to_tuples(assemble_sequences(pieces, 6, pad_id=1)))
    assert actual == [
        (0, 3, [0, 2], to_bytes(5, 6, 7, 1, 1, 1)),
        (1, 2, [0], to_bytes(8, 9)),
    ]


def test_empty_table_produces_no_sequences(spark, encoding):
    assert pack_documents(documents(spark, []), encoding).count() == 0


def test_emitted_rows_do_not_retain_document_buffers():
    ids = bytes(4000)
    initial_refcount = sys.getrefcount(ids)
    packer = Packer(PackingSettings(sequence_length=10))
    (batch,) = _to_piece_batches(packer.place(Piece(0, 1000, 0, memoryview(ids))), 0)
    assert (len(batch), sys.getrefcount(ids)) == (100, initial_refcount)
