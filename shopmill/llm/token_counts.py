"""Count Unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass then tracks only
the best score and its token count for each prefix, so no lattice, backpointers or token ids are
needed. Counts match the `tokenizers` library's Unigram model with the Metaspace pre-tokenizer,
including tie-breaking and unknown character handling.
"""

import json
import math
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from shopmill.llm.common.arrays import lengths_to_offsets, split_text_batches
from shopmill.llm.common.corpus import select_texts
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.words import WordMapper
from shopmill.sources import files

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Unigram pieces and scores. With `byte_fallback`, unknown text costs one token per byte."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model or a Unigram `.json` definition."""
        content = files.read_bytes(spark, path)
        if path.endswith(".json"):
            model = json.loads(content)["model"]
            if model["type"] != "Unigram":
                raise ValueError(
                    f"{path} holds a {model['type']} model, which has no scores"
                )
            return cls(
                tuple(map(tuple, model["vocab"])), model.get("byte_fallback", False)
            )
        model = SentencePieceProcessor(model_proto=content)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = tuple(
            (model.id_to_piece(piece_id), model.get_score(piece_id))
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        )
        return cls(pieces, any(map(model.is_byte, piece_ids)))


class PieceCounter:
    """Counts the pieces in a word's highest-scoring segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def _admit(self, characters: set[str]) -> None:
        """Add unknown characters to the automaton so that a match ends at every position in a word.

        Without byte fallback, consecutive unknown characters are fused into one token. A token
        count of 0 is the sentinel for this case.
        """
        for character in characters:
            if character not in self._automaton:
                n_tokens = len(character.encode()) if self._byte_fallback else 0
                self._automaton.add_word(character, (1, self._unknown_score, n_tokens))
        self._automaton.make_automaton()

    def _count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, and only a strictly higher score
        # replaces an earlier one. As in the tokenizer, ties therefore favor the longer last piece.
        # The extra element at index -1 of each list represents the empty prefix.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(scores)
        last_unknown_end = None
        for end, (length, score, n_tokens) in self._automaton.iter(word):
            score += scores[end - length]
            if score > scores[end]:
                if not n_tokens:
                    n_tokens = last_unknown_end != end - 1
                    last_unknown_end = end
                scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-2]

    def count(self, spans: list[str]) -> pa.LargeListArray:
        """Return the per-word piece counts for each text span."""
        self._admit(set("".join(spans)) | {WORD_BOUNDARY_MARKER})
        marked_spans = (
            text.replace(" ", WORD_BOUNDARY_MARKER).removeprefix(WORD_BOUNDARY_MARKER)
            for text in spans
        )
        counts = [
            [
                self._count(WORD_BOUNDARY_MARKER + word)
                for word in text.split(WORD_BOUNDARY_MARKER)
            ]
            for text in marked_spans
        ]
        return pa.array(counts, pa.large_list(pa.int32()))


@lru_cache(maxsize=2)
def _get_count_mapper(vocabulary: Vocabulary) -> WordMapper:
    counter = PieceCounter(vocabulary)
    return WordMapper(
        lambda data: data == ord(" "), counter.count, width=1, slots=1 << 22
    )


def _count_partition(batches: Batches, vocabulary: Vocabulary) -> Batches:
    mapper = _get_count_mapper(vocabulary)
    for batch in split_text_batches(batches):
        counts, doc_offsets = mapper(batch["text"])
        token_offsets = lengths_to_offsets(counts)[doc_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": token_offsets[1:] - token_offsets[:-1],
            }
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each input row, without a shuffle.

    Text is not normalized, and every space starts a new word. Null or empty text has zero tokens.
    """
    partition_fn = partial(_count_partition, vocabulary=vocabulary)
    return map_batches(
        select_texts(docs), partition_fn, "doc_id bigint, n_tokens bigint"
    )
