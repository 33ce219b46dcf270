"""A Bloom filter built from DataFrame operations, used to prefilter rows that a later join would drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter. Keeps the broadcast under about 100 MB regardless of input size.
MAX_WORDS = 1 << 21


class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) over 64-bit hashes: three bits of one word per member.

    ``hash_col`` is evaluated on both the members and the rows to filter. There are no false negatives, but the false
    positive rate degrades beyond tens of millions of members. Only non-zero words are stored, so the members need not
    be counted. If ``count`` is already known, passing it roughly halves the size of a small filter.
    """

    def __init__(
        self, members: DataFrame, hash_col: Column, count: int = 2 * MAX_WORDS
    ):
        self._word = F.shiftrightunsigned(hash_col, 18) % min(
            max(count // 2, 1), MAX_WORDS
        )
        self._mask = _mask(hash_col)
        self._bits = members.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose hash might be in the filter."""
        return self._join(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are definitely not members, i.e. the complement of ``sift``."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (self._word == self._bits["_word"]) & (
            self._bits["_bits"].bitwiseAND(self._mask) == self._mask
        )
        return df.join(F.broadcast(self._bits), might_contain, how)


def _mask(hash_col: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
