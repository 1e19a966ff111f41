"""Store a tokenized corpus as wavelet matrices, with one compressed file per shard.

    <store>/shards/*.zstd.parquet   one row per file: the shard's bit planes and document offsets
    <store>/parts/*.parquet         the global start position of each write partition

Token ids are stored only as bit planes. The same file supports decoding whole documents, random
access by position, and counting or locating a token id. Parquet is only the container format: it
lets Spark commit the files on any file system, and task retries do not create duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.llm.common.arrays import to_binary_array, lengths_to_offsets
from shopmill.llm.common.corpus import select_texts
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.tokens import ID_TYPE, Encoding
from shopmill.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 22
SHARD_COLUMNS = """
    part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, bounds array<bigint>,
    planes array<binary>"""
FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


def _split_into_shards(
    batches: Batches, encoding: Encoding, shard_tokens: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Group consecutive encoded documents into shards, flushing once one reaches `shard_tokens`."""
    documents, n_tokens = [], 0
    for doc_ids, token_ids, doc_offsets in encoding.encode(batches):
        for doc_id, doc_token_ids in zip(
            doc_ids.to_pylist(), np.split(token_ids, doc_offsets[1:-1])
        ):
            documents.append((doc_id, doc_token_ids))
            if (n_tokens := n_tokens + len(doc_token_ids)) >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _write_partition(
    batches: Batches, encoding: Encoding, shard_tokens: int
) -> Batches:
    offset = 0
    for documents in _split_into_shards(batches, encoding, shard_tokens):
        doc_ids, token_ids = zip(*documents)
        matrix = WaveletMatrix.build(np.concatenate(token_ids))
        shard = {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "bounds": [lengths_to_offsets(list(map(len, token_ids)))],
            "planes": [[plane.packed for plane in matrix.planes]],
        }
        yield pa.record_batch(shard)
        offset += matrix.length


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def _open_shards(batches: Batches) -> Iterator[_Shard]:
    for batch in batches:
        for start, doc_ids, doc_offsets, planes in zip(*batch.columns):
            doc_offsets = doc_offsets.values.to_numpy()
            matrix = WaveletMatrix(planes.as_py(), int(doc_offsets[-1]))
            yield _Shard(start.as_py(), doc_ids.values, doc_offsets, matrix)


def _read_documents(batches: Batches) -> Batches:
    for start, doc_ids, doc_offsets, matrix in _open_shards(batches):
        token_ids = to_binary_array(matrix.decode().astype(ID_TYPE), doc_offsets)
        columns = [doc_ids, start + doc_offsets[:-1], np.diff(doc_offsets), token_ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_positions(batches: Batches, first: int, end: int) -> Batches:
    for start, _, _, matrix in _open_shards(batches):
        positions = np.arange(max(first - start, 0), min(end - start, matrix.length))
        yield pa.record_batch(
            {"position": start + positions, "token_id": matrix.access(positions)}
        )


def _count_ids(batches: Batches, token_ids: Sequence[int]) -> Batches:
    for shard in _open_shards(batches):
        counts = [shard.matrix.count(token_id) for token_id in token_ids]
        yield pa.record_batch(
            list(np.array([token_ids, counts], np.int64)), ["token_id", "count"]
        )


def _find_id(batches: Batches, token_id: int) -> Batches:
    for start, doc_ids, doc_offsets, matrix in _open_shards(batches):
        positions = matrix.occurrences(token_id)
        doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
        columns = [
            doc_ids.take(doc_indices),
            positions - doc_offsets[doc_indices],
            start + positions,
        ]
        yield pa.record_batch(columns, ["doc_id", "offset", "position"])


class TokenStore:
    """Stores the token ids of all documents as a single stream, ordered by ascending `doc_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoding: Encoding,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize `docs` and write a new store. Fails if one already exists at `path`.

        Null or empty text is encoded as just the end token, and a document never spans two shards.
        Rows with a null `doc_id` sort last, rows with the same `doc_id` are ordered by text hash,
        and duplicates are kept.
        """
        sort_cols = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
        hashed_docs = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
        sorted_docs = hashed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        partition_fn = partial(
            _write_partition, encoding=encoding, shard_tokens=shard_tokens
        )
        shards = map_batches(sorted_docs, partition_fn, SHARD_COLUMNS)
        shards.write.options(**FILE_OPTIONS).parquet(f"{path}/shards")

        # The unpartitioned window is safe because there is only one row per shuffle partition.
        store = cls(docs.sparkSession, path)
        partition_sizes = (
            store._files().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        partition_sizes.select("part", start.alias("part_start")).write.parquet(
            f"{path}/parts"
        )
        return store

    def _files(self) -> DataFrame:
        return self._spark.read.schema(SHARD_COLUMNS).parquet(f"{self._path}/shards")

    def _shards(self) -> DataFrame:
        reader = self._spark.read.schema("part bigint, part_start bigint")
        shards = self._files().join(
            F.broadcast(reader.parquet(f"{self._path}/parts")), "part"
        )
        start = F.col("part_start") + F.col("offset")
        return shards.select(start.alias("start"), "doc_ids", "bounds", "planes")

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(self._shards(), _read_documents, schema)

    def tokens(self, first: int, end: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[first, end)`, decoding only that range."""
        shard_end = F.col("start") + F.element_at("bounds", -1)
        shards = self._shards().where((F.col("start") < end) & (shard_end > first))
        partition_fn = partial(_read_positions, first=first, end=end)
        return map_batches(shards, partition_fn, "position bigint, token_id bigint")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the `count` of each `token_id`, using two rank queries per plane and shard."""
        partition_fn = partial(_count_ids, token_ids=sorted(set(token_ids)))
        shard_counts = map_batches(
            self._shards(), partition_fn, "token_id bigint, count bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `doc_id`, in-document `offset` and global `position` of each occurrence."""
        partition_fn = partial(_find_id, token_id=token_id)
        return map_batches(
            self._shards(),
            partition_fn,
            "doc_id bigint, offset bigint, position bigint",
        )
