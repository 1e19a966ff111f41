"""Test token counts against the Unigram model from the `tokenizers` library."""

import itertools
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shopmill.llm.queries import SCORED_VOCABULARY_FILE, TOKENIZER_FILE
from shopmill.llm.token_counts import WORD_BOUNDARY_MARKER, Vocabulary, count_tokens
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows


def build_reference_tokenizer(vocabulary):
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = models.Unigram(
        [*reserved_tokens, *vocabulary.pieces], 0, vocabulary.byte_fallback
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def assert_token_counts_match(spark, rows, vocabulary):
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), vocabulary), expected)


def test_edge_case_token_counts_with_pretrained_vocabulary(spark, tokenizer_dir):
    vocabulary = Vocabulary.from_file(
        spark, f"{tokenizer_dir}/{SCORED_VOCABULARY_FILE}"
    )
    assert vocabulary.byte_fallback and len(vocabulary.pieces) > 30_000
    assert_token_counts_match(spark, generate_edge_case_rows(), vocabulary)
    assert_token_counts_match(spark, [], vocabulary)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    spark, byte_fallback
):
    rng = random.Random(byte_fallback)
    char_ngrams = (
        itertools.product(f"abé{WORD_BOUNDARY_MARKER}", repeat=size)
        for size in (2, 3, 4)
    )
    multi_char_pieces = rng.sample(
        ["".join(chars) for chars in itertools.chain(*char_ngrams)], 90
    )
    # Scoring pieces by negative length makes nearly all segmentations tie, with different token counts.
    pieces = tuple(
        (piece, -float(len(piece)))
        for piece in ["a", "b", WORD_BOUNDARY_MARKER, *multi_char_pieces]
    )
    chars = f"aaabbbé😀\n  {WORD_BOUNDARY_MARKER}"
    rows = [(n, "".join(rng.choices(chars, k=n % 40))) for n in range(2000)]
    assert_token_counts_match(spark, rows, Vocabulary(pieces, byte_fallback))


def test_vocabulary_loads_only_from_unigram_tokenizer_file(
    spark, tmp_path, tokenizer_dir
):
    build_reference_tokenizer(Vocabulary((("a", -1.5),), True)).save(
        f"{tmp_path}/unigram.json"
    )
    vocabulary = Vocabulary.from_file(spark, f"{tmp_path}/unigram.json")
    assert vocabulary.byte_fallback and vocabulary.pieces[-1] == ("a", -1.5)
    with pytest.raises(ValueError, match="no scores"):
        Vocabulary.from_file(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")
