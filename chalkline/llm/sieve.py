"""A Bloom filter over a table's join keys, used to avoid shuffling rows that cannot match.

The filter is a table of 64-bit words, and each key sets three bits of one word. The word count
bounds the broadcast size regardless of the number of keys. More keys only raise the false positive
rate: at the default size, about 1% at 4 million keys and 25% at 20 million. A saturated filter
passes every row, leaving all the work to the exact join that follows.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)


@dataclass(frozen=True)
class BloomFilter:
    """Splits rows into possible matches and definite non-matches on the integer column ``key``."""

    words: DataFrame
    key: str
    max_words: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_words: int = 1 << 20) -> Self:
        """Build a filter from all keys in ``df``. Each use of the filter reads ``df`` again."""
        word_index, bitmask = _word_and_bitmask(key, max_words)
        words_df = df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return cls(words_df, key, max_words)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of :meth:`passed`."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _word_and_bitmask(self.key, self.max_words)
        condition = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(self.words), condition, how)


def _word_and_bitmask(key: str, max_words: int) -> tuple[Column, Column]:
    """Hash a key to a word index and a bitmask within that word."""
    key_hash = xxhash64(col(key).cast("bigint"))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    return shiftrightunsigned(key_hash, 18) % max_words, bit1.bitwiseOR(bit2).bitwiseOR(
        bit3
    )
