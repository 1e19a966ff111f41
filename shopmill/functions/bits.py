"""Helpers for bitsets stored in a single `bigint`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bit_mask(bit_index: Column) -> Column:
    """Return a mask with only the bit at `bit_index` modulo `WORD_BITS` set."""
    shift = bit_index.bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
