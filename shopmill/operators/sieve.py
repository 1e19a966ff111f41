"""Bloom filter that avoids shuffling wide rows when only a few of them have relevant keys.

Each key sets three bits in a size-bounded table, which is broadcast. A row with any of its bits
unset definitely does not match. The remaining rows go on to the exact join or window, so false
positives from a saturated filter increase shuffle size but never affect correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.bits import bit_mask
from shopmill.sources.scratch import materialize

# Number of 64-bit words. Seven million keys give a false positive rate of about 2.5%.
SIEVE_WORDS = 2**20


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))


def _bloom_mask(key_hash: Column) -> Column:
    # Use hash bits that are not part of the word index.
    first, second, third = (
        bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 52, 58)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


class KeyBloomFilter:
    """Bloom filter over the `key` values in `rows`, or only the duplicated ones if `repeated`."""

    def __init__(self, rows: DataFrame, key: str, repeated: bool = False):
        self._hashed = F.xxhash64(key)
        hashes = rows.select(self._hashed.alias("hash"))
        key_hash = F.col("hash")
        if repeated:
            hashes = hashes.groupBy(key_hash).count().where(F.col("count") > 1)
        hashes_by_word = hashes.groupBy(_word(key_hash).alias("_word"))
        self._words = materialize(
            hashes_by_word.agg(F.bit_or(_bloom_mask(key_hash)).alias("_bits"))
        )

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether the row's key might be in the filter."""
        joined_df = rows.join(
            F.broadcast(self._words), _word(self._hashed) == F.col("_word"), "left"
        )
        mask = _bloom_mask(self._hashed)
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
        return joined_df.select(*rows.columns, might_contain.alias(flag_column))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Equal keys stay together."""
        flagged_df = self.mark(rows, "_found")
        is_candidate = F.col("_found")
        return flagged_df.where(is_candidate).select(rows.columns), flagged_df.where(
            ~is_candidate
        ).select(rows.columns)
