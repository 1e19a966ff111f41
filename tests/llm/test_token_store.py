"""Test the wavelet matrix against NumPy arrays, and token store write/read round trips."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shopmill.llm.token_store import TokenStore
from shopmill.llm.wavelet import WaveletMatrix
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows, records, to_tuples


@pytest.mark.parametrize("length", [1, 63, 256, 257, 5000])
@pytest.mark.parametrize("vocabulary", [1, 7, 50_257, 200_000])
def test_wavelet_access_count_and_occurrences_match_numpy(length, vocabulary):
    token_ids = np.random.default_rng(length).integers(
        0, vocabulary, length, dtype=np.uint32
    )
    planes = [plane.packed for plane in WaveletMatrix.build(token_ids).planes]
    matrix = WaveletMatrix(planes, length)
    assert np.array_equal(matrix.decode(), token_ids)
    assert np.array_equal(matrix.access(np.arange(length)), token_ids)
    for token_id in (int(token_ids[0]), int(token_ids[-1]), 0, 5, 2**20):
        assert matrix.count(token_id) == (token_ids == token_id).sum()
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(token_ids == token_id)
        )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens")


@pytest.fixture(scope="module")
def store(spark, encoding, folder):
    return TokenStore.write(
        documents(spark, generate_edge_case_rows()),
        str(folder),
        encoding,
        shard_tokens=3000,
    )


@pytest.fixture(scope="module")
def stored(store):
    rows = sorted(records(store.documents()), key=lambda row: row["start"])
    return [row | {"ids": np.frombuffer(row["ids"], "<u4").tolist()} for row in rows]


def test_round_trip_preserves_documents_in_doc_id_order(stored, encode, folder):
    actual = [(row["doc_id"], row["ids"]) for row in stored]
    assert_same_rows(
        actual, [(doc_id, encode(text)) for doc_id, text in generate_edge_case_rows()]
    )
    doc_ids = [row["doc_id"] for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    token_counts = [len(row["ids"]) for row in stored]
    assert [row["n_tokens"] for row in stored] == token_counts
    assert [row["start"] for row in stored] == [0, *np.cumsum(token_counts)[:-1]]
    assert len(list(folder.glob("shards/*.zstd.parquet"))) > 3


def test_range_count_and_occurrence_lookups_match_stored_tokens(store, stored):
    token_stream = [
        (row["doc_id"], *token) for row in stored for token in enumerate(row["ids"])
    ]
    token_ids = [token_id for _, _, token_id in token_stream]
    start = len(token_ids) - 7000
    assert_same_rows(
        store.tokens(start, len(token_ids) + 9), enumerate(token_ids[start:], start)
    )
    assert dict(to_tuples(store.counts([2, 13, 49_999]))) == {
        n: token_ids.count(n) for n in (2, 13, 49_999)
    }
    expected_occurrences = [
        (doc_id, offset, position)
        for position, (doc_id, offset, token_id) in enumerate(token_stream)
        if token_id == 13
    ]
    assert_same_rows(store.occurrences(13), expected_occurrences)


def test_token_positions_are_contiguous_across_partitions(
    spark, encoding, encode, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = generate_edge_case_rows()[:20]
    store = TokenStore.write(documents(session, rows), str(tmp_path), encoding)
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 1
    start_positions = [0, *np.cumsum([len(encode(text)) for _, text in rows]).tolist()]
    assert_same_rows(
        store.documents().select("doc_id", "start"), zip(range(10, 30), start_positions)
    )


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, encoding, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), encoding)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, []), str(tmp_path), encoding)
