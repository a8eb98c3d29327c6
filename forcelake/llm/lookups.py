"""Bounded-size lookup table and membership filter that let tasks query the 64-bit keys of a table of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

_BITS_PER_KEY = 128


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Argsort unsigned keys that differ in their high bits, using NumPy's much faster value sort."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort((keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order.take(np.argsort(keys.take(order), kind="stable"))


@dataclass(frozen=True)
class HashLookupTable:
    """Sorted hashes with their value columns, and the start offset of each hash prefix of ``64 - shift`` bits.

    Each column ends with a sentinel 0, which is the value for missing keys.
    """

    keys: np.ndarray
    columns: dict[str, np.ndarray]
    starts: np.ndarray
    shift: int

    @classmethod
    def of(cls, table: pa.Table) -> HashLookupTable:
        keys = table["key"].to_numpy().view(np.uint64)
        order = argsort_keys(keys)
        prefix_bits = max(1, len(keys).bit_length() - 1)
        keys = np.append(keys[order], ~np.uint64(0))
        columns = {
            name: np.append(table[name].to_numpy()[order], 0)
            for name in table.column_names
            if name != "key"
        }
        starts = np.searchsorted(
            keys, np.arange(1 << prefix_bits, dtype=np.uint64) << (64 - prefix_bits)
        )
        return cls(keys, columns, starts.astype(np.int32), 64 - prefix_bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into the columns, or -1 if it is missing."""
        indices = self.starts.take((keys >> self.shift).view(np.int64)).astype(np.intp)
        pending = np.flatnonzero(self.keys.take(indices) < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys.take(indices[pending]) < keys[pending]]
        return np.where(self.keys.take(indices) == keys, indices, -1)


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> KeyFilter:
        """Build a filter from the ``key`` column, whose values must be hashes. The bits are set on the executors."""
        n_words = (
            1
            << max(
                1, min(df.count() * _BITS_PER_KEY // 64, max_bytes // 8)
            ).bit_length()
            - 1
        )
        word_index = shiftrightunsigned("key", 6) % n_words
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), col("key").bitwiseAND(63).cast("int")
        )
        nonzero_words = (
            df.groupBy(word_index.alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 6).view(np.int64) & (len(self.words) - 1)]
        return ((words >> (keys & 63)) & 1).astype(bool)
