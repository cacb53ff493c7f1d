"""A bounded-size Bloom filter over hashed keys, built and applied with DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

from wagelens.operators.checkpoints import checkpoint

_KEYS_PER_WORD = 4

# A million 64-bit words keep the false positive rate below 10% for up to ten million keys.
_MAX_WORDS = 1 << 20


class KeyFilter:
    """A Bloom filter that tests rows for membership in ``keys_df[key]`` without a shuffle.

    The key must be a well-mixed 64-bit hash. Excess keys only raise the false positive rate.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self._key = key
        self._size = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        words = keys_df.groupBy(self._word().alias("_word")).agg(
            bit_or(self._bits()).alias("_bits")
        )
        self._words = checkpoint(words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        joined = df.join(broadcast(self._words), self._word() == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())
        return joined.filter(may_match).select(df.columns), joined.filter(
            ~may_match
        ).select(df.columns)

    def _word(self) -> Column:
        return shiftrightunsigned(self._key, 18) % self._size

    def _bits(self) -> Column:
        bits = [
            f"shiftleft(1L, int(({self._key} >> {shift}) & 63))" for shift in (0, 6, 12)
        ]
        return expr(" | ".join(bits))
