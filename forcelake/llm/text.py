"""Vectorised word and character n-gram extraction, using flat arrays with offsets."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

from forcelake.llm.tasks import SLICE_BYTES, lengths_to_offsets, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BOUNDARY = re.compile(rb"[\x20\x09-\x0D]")
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xBF]")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def is_long(texts: pa.Array) -> bool:
    """Return whether the slice is a single text that is too large for per-character arrays and should be chunked."""
    return len(texts) == 1 and texts[0].as_buffer().size > SLICE_BYTES


def iter_text_chunks(texts: pa.Array, boundary: re.Pattern[bytes]) -> Iterator[str]:
    """Yield consecutive chunks of a single-text slice, each ending at the first ``boundary`` match after 1 MiB."""
    data, start = memoryview(texts[0].as_buffer()), 0
    while start < len(data):
        match = boundary.search(data, start + SLICE_BYTES // 2)
        stop = match.start() if match else len(data)
        yield str(data[start:stop], "utf-8")
        start = stop


def flatten_non_empty(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, dropping empty strings, and return the values with per-list offsets."""
    flat = parts.flatten()
    mask = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(mask),
        lengths_to_offsets(mask)[
            lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        ],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the distinct ASCII-lowercased words, each word's index into them, and text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        encoded.indices.to_numpy(),
        offsets,
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points with per-text offsets."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, orders: range, bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each character.

    N-grams that would extend past the end of their text get the sentinel bucket ``1 << bits``.
    """
    hashes = np.ones(len(code_points), np.uint32)
    for order in range(1, orders.stop):
        next_chars = code_points[order - 1 :]
        hashes[: len(next_chars)] ^= next_chars
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint32(15)
        if order in orders:
            buckets = (hashes >> np.uint32(32 - bits)).astype(np.intp)
            for distance_to_end in range(1, order):
                buckets[
                    offsets[1:][np.diff(offsets) >= distance_to_end] - distance_to_end
                ] = (1 << bits)
            yield buckets
