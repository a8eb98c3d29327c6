"""Utilities for broadcasting a tokenizer's JSON definition and encoding texts with a per-word cache."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forcelake.llm.tasks import lengths_to_offsets, flatten_bytes
from forcelake.llm.text import split_words

ID_TYPE = np.dtype("<i4")
_WORD_BATCH_SIZE = 4096
_MAX_PARTS = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON so executors need no local copy. Its size depends on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer treats whitespace only as a delimiter, so words can be encoded independently."""
    if tokenizer.pre_tokenizer is None:
        return False
    pieces = [
        piece
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            " a  b\tc\nd\ve\ff\rg . , 1 2 "
        )
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return pieces == list("abcdefg.,12") and all(
        len(token.split()) == 1 for token in added_tokens
    )


class TextEncoder:
    """Batch text encoder built on ``encode_batch``, which maps strings to packed token ids.

    If the tokenizer ignores whitespace, texts are encoded word by word and up to ``memory`` words are cached. Otherwise
    each text is encoded whole. Both modes produce the same ids.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_batch: Callable[[list[str]], list[bytes]],
        memory: int = 1_500_000,
    ):
        self._by_word = _ignores_whitespace(tokenizer)
        self._encode_units = encode_batch
        self._memory = memory
        self._words: list[pa.Array] = []
        self._packed: list[pa.Array] = []

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of ``words``, which must be distinct, encoding and caching any cache misses."""
        # Evict the newest chunks first: frequent words tend to appear early, so older chunks get more hits.
        while (
            sum(map(len, self._words)) > self._memory or len(self._words) > _MAX_PARTS
        ):
            del self._words[-1], self._packed[-1]
        # This argument order builds the hash table on the small input rather than on the large cache.
        indices = (
            pc.index_in(pa.chunked_array(self._words, pa.string()), words)
            .fill_null(-1)
            .to_numpy()
        )
        starts = lengths_to_offsets([len(chunk) for chunk in self._words])
        hits = [
            chunk.filter(indices[start:stop] >= 0)
            for chunk, start, stop in zip(self._packed, starts, starts[1:])
        ]
        hit_idx = indices[indices >= 0]
        miss_idx = np.flatnonzero(np.bincount(hit_idx, minlength=len(words)) == 0)

        new_words = words.take(miss_idx)
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(miss_idx), _WORD_BATCH_SIZE)
        )
        encoded = [
            pa.array(self._encode_units(batch.to_numpy(False).tolist()), pa.binary())
            for batch in batches
        ]
        if encoded:
            self._words.append(new_words)
            self._packed.append(pa.concat_arrays(encoded))
        packed = pa.concat_arrays([pa.array([], pa.binary()), *hits, *encoded])
        return packed.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return a flat array of token ids with per-text offsets."""
        if self._by_word:
            words, offsets = split_words(texts)
            dict_encoded = words.cast(pa.string()).dictionary_encode()
            packed = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            offsets = np.arange(len(texts) + 1)
            packed = pa.array(self._encode_units(texts.to_pylist()), pa.large_binary())
        data, byte_offsets = flatten_bytes(packed)
        return data.view(ID_TYPE), byte_offsets[offsets] // ID_TYPE.itemsize
