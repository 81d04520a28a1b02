"""A size-bounded blocked Bloom filter for discarding non-matching fingerprints before a join.

It has no false negatives. Exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At one 64-bit word per member, the false positive rate is about 1 in 10,000. The filter is capped at 32 MiB.
MAX_WORDS = 2**22

# The low bits of a hash select a word, and the 6-bit fields at these offsets select bits within it.
_BIT_SHIFTS = (34, 40, 46, 52, 58)


def build_bloom_filter(hashes: DataFrame, at_most: int) -> np.ndarray:
    """Build a Bloom filter from a column of up to ``at_most`` well-mixed 64-bit hashes.

    Only the filter's words are collected to the driver.
    """
    words = np.zeros(min(1 << at_most.bit_length(), MAX_WORDS), np.int64)
    hash_col = F.col(hashes.columns[0])
    positions = (
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
    word_masks = (
        hashes.groupBy(hash_col.bitwiseAND(len(words) - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned ``hashes`` that may be in the filter."""
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    matches = np.ones(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        matches &= words >> ((hashes >> shift) & 63)
    return matches.astype(bool)
