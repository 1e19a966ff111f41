"""Full-document tokenization that produces the same token IDs as the `tokenizers` library."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopmill.llm.common.arrays import lengths_to_offsets, split_text_batches
from shopmill.llm.common.words import WordMapper
from shopmill.sources import files

# Tasks serialize token IDs as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 512
GAPS, PUNCTUATION = " \n", ".,;:!?#$%&*)"


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve `file_name` in `tokenizer_dir`, defaulting to the local `TOKENIZER_DIR` directory."""
    if tokenizer_dir:
        return f"{tokenizer_dir}/{file_name}"
    if not (local_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass tokenizer_dir or set the environment variable TOKENIZER_DIR"
        )
    return f"file://{os.path.abspath(local_dir)}/{file_name}"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition and its end-of-document token ID."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Read the definition once. It is serialized with tasks, so executors need no file."""
        return cls(files.read_text(spark, path), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id` values, flattened token IDs and document offsets, batch by batch."""
        mapper = _get_token_id_mapper(self.definition)
        for batch in split_text_batches(batches):
            ids, offsets = mapper(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], self.end_id).astype(
                ID_TYPE, copy=False
            )
            yield batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))


@cache
def _build_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two boolean lookup tables indexed by the last two bytes of a text.

    The first flags text that may end in whitespace; the second, text that must end in a letter.
    """
    spaces, letters = np.zeros((2, 256, 256), bool)
    for table, predicate, limit in (
        (spaces, str.isspace, 0x10000),
        (letters, str.isalpha, 0x250),
    ):
        for character in filter(predicate, map(chr, range(limit))):
            *leading_bytes, last_byte = character.encode()
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return spaces, letters


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where whitespace begins or punctuation follows a letter.

    A byte-level tokenizer never merges across these boundaries, so the text on each side can be
    encoded independently.
    """
    spaces, letters = _build_suffix_tables()
    is_start = np.zeros(len(data), bool)
    for characters, allowed_after in ((GAPS, ~spaces), (PUNCTUATION, letters)):
        positions = np.flatnonzero(
            reduce(or_, (data[2:] == ord(char) for char in characters))
        )
        is_start[positions + 2] = allowed_after[data[positions], data[positions + 1]]
    return is_start


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer compatible with `_find_word_starts`."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(GAPS + PUNCTUATION)
            for token in settings["added_tokens"]
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level tokenizer, indexed by token ID."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


@lru_cache(maxsize=2)
def _get_token_id_mapper(definition: str) -> WordMapper:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = _token_byte_lengths(tokenizer)

    def encode_texts(texts: list[str]) -> pa.LargeListArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )

    def encode_words(words: list[str]) -> pa.LargeListArray:
        id_list = []
        for start in range(0, len(words), WORDS_PER_CALL):
            (encoding,) = tokenizer.encode_batch_fast(
                [words[start : start + WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_list += encoding.ids
        ids = np.array(id_list, np.uint32)
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    if _is_plain_byte_level(json.loads(definition)):
        return WordMapper(_find_word_starts, encode_words, width=8)
    return WordMapper(lambda data: np.zeros(len(data), bool), encode_texts, width=1)
