"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each partition keeps a bounded number of sequences open. A piece is assigned to the best-fitting
sequence; if none fits, the fullest sequence is emitted to free a slot. Sequences still open at the
end of a partition are repacked with the leftovers of neighbouring partitions.
"""

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.corpus import select_texts
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.tokens import ID_TYPE, Encoding
from shopmill.sources.scratch import materialize

NUMBER_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")
PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(NUMBER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "leftover": pa.bool_(),
    }
)
PIECE_COLUMNS = " bigint, ".join([*NUMBER_COLUMNS, "ids binary, leftover boolean"])

# A sequence id is the packer id shifted left by this many bits, plus a serial number.
# Partition packers have even ids; packers that merge leftovers have odd ids.
SERIAL_BITS = 32
PARTITIONS_PER_MERGE = 16
SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and the trade-off between memory, document splits and padding."""

    sequence_length: int = 2048
    open_windows: int = 64
    # An evicted sequence that needs more padding than this is first filled by splitting a piece.
    max_padding: int = 16


class Piece(NamedTuple):
    """A slice of a document's token ids beginning at `start`, stored as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder, which may be empty."""
        num_bytes = length * ID_TYPE.itemsize
        remainder = self._replace(start=self.start + length, ids=self.ids[num_bytes:])
        return self._replace(ids=self.ids[:num_bytes]), remainder


@dataclass
class OpenSequence:
    """A sequence that is still being filled."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def take(self, piece: Piece) -> Piece:
        """Append as much of `piece` as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class Packer:
    """Best-fit bin packer over a bounded number of open sequences, sorted fullest first."""

    def __init__(self, settings: PackingSettings):
        self._settings = settings
        self._open: list[OpenSequence] = []

    def place(self, piece: Piece) -> Iterator[OpenSequence]:
        """Pack all of `piece` and yield any sequences closed as a result."""
        sequence_length = self._settings.sequence_length
        while piece.length:
            best_fit_idx = bisect.bisect_left(
                self._open, piece.length, key=attrgetter("room")
            )
            if best_fit_idx < len(self._open):
                sequence = self._open.pop(best_fit_idx)
            elif (
                piece.length >= sequence_length
                or len(self._open) < self._settings.open_windows
            ):
                sequence = OpenSequence(sequence_length)
            elif (sequence := self._open.pop(0)).room <= self._settings.max_padding:
                yield sequence
                continue
            piece = sequence.take(piece)
            if sequence.room:
                bisect.insort(self._open, sequence, key=attrgetter("room"))
            else:
                yield sequence

    def leftovers(self) -> Iterator[OpenSequence]:
        """Yield the open sequences, flagging those that exceed `max_padding` for repacking."""
        for sequence in self._open:
            yield replace(sequence, leftover=sequence.room > self._settings.max_padding)

    def close(self) -> Iterator[OpenSequence]:
        """Flush sequences, filling the fullest from the emptiest so only the last can be short."""
        while self._open:
            sequence = self._open.pop(0)
            while self._open and sequence.room > self._settings.max_padding:
                emptiest = self._open[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (remainder := sequence.take(piece)).length:
                    emptiest.take(remainder)
                if not emptiest.pieces:
                    self._open.pop()
            yield sequence


def _to_piece_batches(sequences: Iterable[OpenSequence], packer_id: int) -> Batches:
    numbered = enumerate(sequences, packer_id << SERIAL_BITS)
    while batch := list(islice(numbered, SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, sequence in batch:
            offset = 0
            for piece in sequence.pieces:
                placement = piece.start, piece.length, sequence_id, offset
                # Copy to bytes because Arrow never releases a memoryview passed to it.
                ids = bytes(piece.ids)
                rows.append(
                    (piece.doc_id, piece.doc_tokens, *placement, ids, sequence.leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=PIECE_SCHEMA)


def _pack_partition(
    batches: Batches, encoding: Encoding, settings: PackingSettings
) -> Batches:
    documents = (
        Piece(doc_id, end - start, 0, memoryview(ids[start:end].tobytes()))
        for doc_ids, ids, offsets in encoding.encode(batches)
        for doc_id, (start, end) in zip(doc_ids.to_pylist(), pairwise(offsets.tolist()))
    )
    packer = Packer(settings)
    sequences = chain(
        chain.from_iterable(map(packer.place, documents)), packer.leftovers()
    )
    yield from _to_piece_batches(sequences, 2 * TaskContext.get().partitionId())


def _repack_leftovers(table: pa.Table, settings: PackingSettings) -> pa.Table:
    """Repack the leftover sequences from a group of partitions, longest piece first."""
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    pieces = (
        Piece(row["doc_id"], row["doc_tokens"], row["start"], memoryview(row["ids"]))
        for row in table.sort_by(sort_keys).to_pylist()
    )
    packer = Packer(
        replace(settings, open_windows=settings.open_windows * PARTITIONS_PER_MERGE)
    )
    sequences = chain(chain.from_iterable(map(packer.place, pieces)), packer.close())
    return pa.Table.from_batches(
        _to_piece_batches(sequences, 2 * table["merge"][0].as_py() + 1), PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame, encoding: Encoding, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Each row has `doc_id`, the document's token count (`doc_tokens`), the piece's `start` and
    `length` in the document, its `sequence_id` and `offset`, and its `ids` as little-endian 32-bit
    integers. Every token belongs to exactly one piece. Null or empty text produces only the end
    token. Duplicate rows and rows with a null id are packed normally. Sequence ids are unique but
    not consecutive. Only each partition's leftover sequences are shuffled, never the text.
    """
    if (
        min(settings.sequence_length, settings.open_windows) < 1
        or settings.max_padding < 0
    ):
        raise ValueError(f"cannot pack with {settings}")
    pack_fn = partial(_pack_partition, encoding=encoding, settings=settings)
    pieces = materialize(map_batches(select_texts(docs), pack_fn, PIECE_COLUMNS))
    partition_id = F.shiftright("sequence_id", SERIAL_BITS + 1)
    repacked = (
        pieces.where("leftover")
        .withColumn("merge", F.floor(partition_id / PARTITIONS_PER_MERGE))
        .groupBy("merge")
        .applyInArrow(lambda table: _repack_leftovers(table, settings), PIECE_COLUMNS)
    )
    return pieces.where(~F.col("leftover")).union(repacked).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return `sequence_id`, `n_tokens`, `piece_offsets` and `ids` for each packed sequence.

    Sequences are padded to `sequence_length` unless their token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_len = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), pad_len
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.unhex(F.concat(F.array_join("pieces.ids", ""), padding)).alias("ids"),
    )
