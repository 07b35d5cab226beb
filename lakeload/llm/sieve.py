"""Join documents to a lookup table of ids or digests while avoiding a shuffle of unmatched documents.

A small lookup table is broadcast. For a larger one, a split-block Bloom filter of bounded size is broadcast
instead, and only the rows that pass the filter are shuffled for the exact join. A table that would saturate the
filter falls back to a regular join. All three strategies return the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from lakeload.llm.corpus import MAX_BROADCAST_ROWS

# At this load, the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32
# At this load, the false positive rate is about one in three and the filter is no longer worth its cost.
MAX_KEYS_PER_BLOCK = 128

# A key sets one bit in each 64-bit word of its block.
_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilterLookup:
    """Match rows on ``key`` against the narrow lookup table ``listed``, which is read repeatedly and should be persisted.

    At most ``max_broadcast`` rows are broadcast, whether lookup rows or 64-byte Bloom filter blocks. Null keys
    on either side never match.
    """

    listed: DataFrame
    key: str
    max_broadcast: int = MAX_BROADCAST_ROWS

    @cached_property
    def size(self) -> int:
        """The number of rows in the lookup table."""
        return self.listed.count()

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the inner join of ``df`` and the lookup table."""
        if self._needs_filter():
            df = self._sifted(df, "left_semi")
        return self._joined(df, "inner")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table. ``df`` is read twice if the Bloom filter is used."""
        if self._needs_filter():
            false_positives_df = self._joined(
                self._sifted(df, "left_semi"), "left_anti"
            )
            return false_positives_df.unionByName(self._sifted(df, "left_anti"))
        return self._joined(df, "left_anti")

    def _needs_filter(self) -> bool:
        return self.max_broadcast < self.size <= self.max_broadcast * MAX_KEYS_PER_BLOCK

    def _typed_like(self, df: DataFrame) -> DataFrame:
        """Cast the lookup table's key to its type in ``df``, since equal values of different types hash differently."""
        return self.listed.withColumn(
            self.key, col(self.key).try_cast(df.schema[self.key].dataType)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        lookup_df = self._typed_like(df)
        return df.join(
            broadcast(lookup_df) if self.size <= self.max_broadcast else lookup_df,
            self.key,
            how,
        )

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join ``df`` to the Bloom filter, which has no false negatives."""
        num_blocks = min(-(-self.size // KEYS_PER_BLOCK), self.max_broadcast)
        block_index = pmod(xxhash64(self.key), num_blocks)
        masks = _bloom_bit_masks(self.key)
        word_aggs = (bit_or(mask).alias(name) for name, mask in masks.items())
        bloom_df = (
            self._typed_like(df)
            .dropna(subset=self.key)
            .groupBy(block_index.alias("_block"))
            .agg(*word_aggs)
        )
        bit_conditions = [
            bloom_df[name].bitwiseAND(mask) != 0 for name, mask in masks.items()
        ]
        return df.join(
            broadcast(bloom_df),
            [
                col(self.key).isNotNull(),
                bloom_df["_block"] == block_index,
                *bit_conditions,
            ],
            how,
        )


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word in a block."""
    bit_positions = {
        f"_word{word}": pmod(xxhash64(key, lit(word)), 64).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    }
    return {
        name: call_function("shiftleft", lit(1).cast("long"), position)
        for name, position in bit_positions.items()
    }
