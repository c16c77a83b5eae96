"""A size-bounded Bloom filter for dropping non-matching hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from barlake.operators.relational import stack

_BITS_PER_HASH = 256
_MAX_BITS = 2**28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets two bits per 64-bit hash, indexed by its low and high halves."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "BloomFilter":
        """Build and broadcast a filter from a column of hashes.

        The size is capped at 32 MiB. Exceeding its capacity only raises the false positive rate.
        """
        num_bits = min(2 ** (df.count() * _BITS_PER_HASH + 63).bit_length(), _MAX_BITS)
        halves = col(hash_col), shiftright(hash_col, 32)
        bit_indices = stack(
            *(df.select(half.bitwiseAND(num_bits - 1).alias("bit")) for half in halves)
        )
        nonzero_words = (
            bit_indices.groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("value"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self.words.value

        def is_set(half: np.ndarray) -> np.ndarray:
            return (words[(half >> 6) & (len(words) - 1)] >> (half & 63) & 1).astype(
                bool
            )

        indices = np.flatnonzero(is_set(hashes))
        return indices[is_set(hashes[indices] >> 32)]
