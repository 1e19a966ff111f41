"""Tests for the helpers shared by the corpus operators."""

import operator
import random
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmill.llm.common.columns import prefix_scan
from shopmill.llm.common.components import find_connected_components
from shopmill.llm.common.skew import salted_left_join, with_group_aggregates
from shopmill.llm.common.tokens import Encoding, vocabulary_path
from shopmill.llm.common.words import WordMapper
from tests.support import create_df, to_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé中😀7.,!×'",
    "'s",
    "  ",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, file_name):
    definition = Path(tokenizer_dir, file_name).read_text(encoding="utf-8")
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(4000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in Encoding(definition, 1).encode(
            [batch[:2000], batch[2000:]]
        )
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == [encoded.ids + [1] for encoded in expected]


def word_lengths(words):
    return pa.array(
        [[len(word)] * (len(word) % 4) for word in words], pa.large_list(pa.int64())
    )


def test_word_mapper_caches_conversions():
    convert = Mock(side_effect=word_lengths)
    mapper = WordMapper(lambda data: data == ord(" "), convert, width=3)
    for _ in range(2):
        values, offsets = mapper(pa.array([" a a bb", "", " a"]))
        assert (values.tolist(), offsets.tolist()) == (
            [2, 2, 2, 2, 3, 3, 3, 2, 2],
            [0, 7, 7, 9],
        )
    assert [word for call in convert.call_args_list for word in call.args[0]] == [
        " a",
        " bb",
    ]


@pytest.mark.parametrize("slots", [1, 50])
def test_word_mapper_handles_cache_collisions_and_oversized_words(slots):
    rng = random.Random(slots)
    mapper = WordMapper(
        lambda data: data == ord(" "), word_lengths, width=2, slots=slots
    )
    for _ in range(200):
        words = [
            " " + rng.choice("a\0") * rng.randrange(20) for _ in range(rng.randrange(9))
        ]
        values, _ = mapper(pa.array(["".join(words)]))
        assert values.tolist() == word_lengths(words).values.to_pylist()


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")


def test_prefix_scan_computes_running_sums_for_any_array_length(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 7, 8, 9, 300)]
    df = create_df(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    actual = to_tuples(df.select(prefix_scan(F.col("numbers"), operator.add)))
    assert actual == [(list(accumulate(numbers)),) for numbers in arrays]


def test_salted_joins_match_unsalted_joins_on_hot_key(spark):
    df = spark.range(3000).withColumn("key", F.greatest(F.col("id") - 2000, F.lit(0)))
    with_sizes = with_group_aggregates(df, ["key"], ["id"], size=F.count("*"))
    joined = salted_left_join(
        with_sizes,
        create_df(spark, "key bigint, name string", [(0, "hot")]),
        ["key"],
        ["id"],
    )
    actual = to_tuples(joined.groupBy("size", "name").count())
    assert set(actual) == {(2001, "hot", 2001), (1, None, 999)}


def test_finds_chain_and_star_components_across_partitions(spark):
    chain_edges = [(node, node + 1) for node in range(-150, 150)]
    star_edges = [(node, 1000) for node in range(1001, 1300)]
    components = dict(
        to_tuples(
            find_connected_components(
                create_df(spark, "src bigint, dst bigint", chain_edges + star_edges), 16
            )
        )
    )
    assert len(components) == 601
    assert len({components[node] for node in range(-150, 151)}) == 1
    assert len({components[node] for node in range(1000, 1300)}) == 1
    assert components[0] != components[1000]
