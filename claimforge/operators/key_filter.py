"""Bloom filter join pruning, to avoid shuffling wide rows that cannot match.

A key set too large to broadcast is encoded as a Bloom filter, stored as a bounded table of 64-bit
words. The filter only selects the input of the exact join, so false positives never affect results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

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
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimforge.operators.skew import fits_broadcast, skew_aware_join
from claimforge.schema import project_schema
from claimforge.storage import materialize

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Beyond about ten million keys the filter saturates and its false positive rate rises.
MAX_WORDS = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a table's join keys."""

    key: StructType
    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build the filter from a materialized table. Null is treated as a key value."""
        key = project_schema(table.schema, keys)
        word_count = min(MAX_WORDS, table.count() // KEYS_PER_WORD + 1)
        word_index, mask = _bloom_position(key, word_count)
        words = table.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(key, materialize(words), word_count)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate matches and definite non-matches. Each scans `rows` with no shuffle."""
        word_index, mask = _bloom_position(self.key, self.word_count)
        joined_df = rows.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
        candidate_df = joined_df.where(may_match)
        unmatched_df = joined_df.where(~may_match)
        return candidate_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune `rows` for an inner or semi join if the materialized `table` cannot be broadcast."""
    return rows if fits_broadcast(table) else KeyFilter.of(table, keys).split(rows)[0]


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join `rows` to `table`. Both should be materialized. Null keys never match."""
    table = table.select(*keys)
    if fits_broadcast(table):
        return skew_aware_join(rows, table, keys, "left_anti")
    candidate_df, unmatched_df = KeyFilter.of(table, keys).split(rows)
    return unmatched_df.unionByName(
        skew_aware_join(candidate_df, table, keys, "left_anti")
    )


def _bloom_position(key: StructType, word_count: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Keys are cast so numeric width has no effect."""
    key_hash = xxhash64(*(col(field.name).try_cast(field.dataType) for field in key))
    bit_offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    masks = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % word_count
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
