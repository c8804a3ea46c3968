"""A size-bounded broadcast Bloom filter that lets tasks skip most lookups against a distributed table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

MAX_WORDS = 2**21


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter. It has no false negatives, and its false positive rate grows with the set size."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, words_per_hash: int = 4) -> "Sieve":
        """Build a filter from a DataFrame with a single column of 64-bit hashes."""
        words = np.zeros(min(words_per_hash * hashes.count() + 1, MAX_WORDS), np.uint64)
        grouped = hashes.toDF("hash").groupBy(
            (shiftrightunsigned("hash", 6) % len(words)).alias("word")
        )
        table = grouped.agg(
            expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        ).toArrow()
        words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        return (
            self.words[(hashes >> 6) % len(self.words)] >> (hashes & 63) & 1
        ).astype(bool)
