"""A Bloom filter made of built-in functions. It spares most rows the shuffle of an exact join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.workspace import checkpoint_dataframe

FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Six bits of a hash name one of a word's 64.
_PLACE_BITS = 6


def _bit_mask(hashed: Column, number: int) -> Column:
    place = F.shiftright(hashed, number * _PLACE_BITS).bitwiseAND(2**_PLACE_BITS - 1)
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


class BloomFilter:
    """The values of ``key`` in the stored table ``members``. Each sets a few bits in one 64-bit word.

    The words are broadcast, and there are never more than ``most_words``. A member always passes; null is a
    key like any other. With up to four members a word, under 1% of other keys pass, and beyond that more.
    """

    def __init__(
        self, members: DataFrame, key: str, most_words: int = FILTER_WORDS
    ) -> None:
        hashed = F.xxhash64(column(key))
        words = min(members.count() // _KEYS_PER_WORD + 1, most_words)
        self._word = F.pmod(F.shiftright(hashed, _BITS_PER_KEY * _PLACE_BITS), words)
        mask = reduce(
            lambda bits, bit: bits.bitwiseOR(bit),
            (_bit_mask(hashed, number) for number in range(_BITS_PER_KEY)),
        )
        self._passes = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
        self._words = checkpoint_dataframe(
            members.groupBy(self._word.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        return joined.filter(condition).drop("_word", "_bits")

    def possible_members(self, rows: DataFrame) -> DataFrame:
        """The rows whose key passes."""
        return self._where(rows, self._passes)

    def certain_strangers(self, rows: DataFrame) -> DataFrame:
        """All other rows. None of their keys is a member."""
        return self._where(rows, ~self._passes)
