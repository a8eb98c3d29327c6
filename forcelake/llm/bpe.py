"""Byte-pair encoding (BPE) using longest-match backtracking, and decoding using an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens. The encoder therefore never replays merges. It takes the longest
Aho-Corasick match at the current position, falls back to shorter tokens while the match is incompatible with the
previous token, and backtracks from dead ends. Each position is entered once, so runtime is linear in the text length.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from forcelake.llm.tasks import (
    to_list_array,
    as_text,
    slice_by_size,
    flatten_list_array,
    prepare_workers,
    flatten_bytes,
    make_text_udf,
    split_text_batches,
)
from forcelake.llm.tokenizer_files import (
    TextEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)

# Added to the code point of a word's last character to make it a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x10000
_NO_TOKEN = -1
# Worker memory must fit the automaton, the decoding table, and each slice as input text, token IDs and decoded text.
_WORD_CACHE_SIZE = 600_000
_SLICE_BYTES = 1 << 20


@cache
def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        chr(
            0x100 + invisible_bytes.index(byte) if byte in invisible_bytes else byte
        ): byte
        for byte in range(256)
    }


class BacktrackingEncoder:
    """Byte-level BPE encoder for the ``model`` section of a tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, model: dict):
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, options))
        if (
            not is_plain_bpe
            or not _build_byte_alphabet().keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                f"The tokenizer must be a byte-level BPE without {', '.join(options)}."
            )
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        token_symbols = {
            vocabulary[symbol]: symbol for symbol in _build_byte_alphabet()
        }
        token_symbols |= {
            vocabulary[symbol + self._suffix]: self._marked(symbol)
            for symbol in _build_byte_alphabet()
        }

        self._rank = [-1] * (max(vocabulary.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._rank[token], self._halves[token] = rank, (left, right)
            self._merge_rank[left, right] = rank

        self._automaton = ahocorasick.Automaton()
        for token, symbols in token_symbols.items():
            self._automaton.add_word(symbols, (token, len(symbols) - 1))
        self._automaton.make_automaton()
        self._length = {token: len(symbols) for token, symbols in token_symbols.items()}
        self._shorter = {
            token: self._longest_prefix(symbols)
            for token, symbols in token_symbols.items()
        }
        # A full pair compatibility table would have billions of entries, so compute and cache them on demand.
        self._compatible = lru_cache(1 << 17)(self._stay_apart)

    def _marked(self, piece: str) -> str:
        return (
            piece[:-1] + chr(ord(piece[-1]) + _WORD_END_OFFSET)
            if self._suffix
            else piece
        )

    def _longest_prefix(self, symbols: str) -> int:
        prefixes = (
            self._automaton.get(symbols[:end], None)
            for end in range(len(symbols) - 1, 0, -1)
        )
        return next((match[0] for match in prefixes if match), _NO_TOKEN)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges latest first."""
        rank = self._rank
        halves = self._halves
        merge_rank = self._merge_rank
        while merge_rank.get((left, right), math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], halves[left][1]
            elif rank[right] >= 0:
                # If a merge applies at two positions, the leftmost takes priority. Here that is the token boundary.
                rank_limit = rank[right] + 1
                right = halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Encode one non-empty piece of pre-tokenizer output as token IDs."""
        longest_match = [_NO_TOKEN] * (len(piece) + 1)
        for end, (token, end_offset) in self._automaton.iter(self._marked(piece)):
            longest_match[end - end_offset] = token
        length = self._length
        prefix_token = self._shorter
        is_compatible = self._compatible
        dead_end = bytearray(len(longest_match))
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < len(piece):
            if token == _NO_TOKEN:
                dead_end[position] = True
                last_token = tokens.pop()
                position = position - length[last_token]
                token = prefix_token[last_token]
            elif dead_end[position + length[token]] or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = prefix_token[token]
            else:
                tokens.append(token)
                position += length[token]
                token = longest_match[position]
        return tokens


def _get_added_tokens(config: dict) -> dict[str, int]:
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError(
            "Added tokens must match as they are written, whatever surrounds them."
        )
    return {token["content"]: token["id"] for token in config["added_tokens"]}


@lru_cache(1)
def _build_text_encoder(definition: str) -> TextEncoder:
    """Build a backtracking BPE encoder that delegates normalization and pre-tokenization to the tokenizers library."""
    config = json.loads(definition)
    encoder = BacktrackingEncoder(config["model"])
    added_tokens = _get_added_tokens(config)
    tokenizer = load_tokenizer(
        json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )
    added_token_re = re.compile(
        "("
        + (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        + ")"
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(text: str) -> bytes:
        ids = array("i")
        for segment in added_token_re.split(text):
            if segment in added_tokens:
                ids.append(added_tokens[segment])
            elif segment:
                for piece, _ in pre_tokenize(normalize(segment)):
                    ids.extend(encoder.encode(piece))
        return ids.tobytes()

    return TextEncoder(
        tokenizer, lambda texts: list(map(encode, texts)), _WORD_CACHE_SIZE
    )


class OffsetTableDecoder:
    """Decoder that stores all token bytes in one buffer with an offset table, for vectorized lookup by token ID."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"A decoder of type {decoder_type} is not supported.")
        # Without a decoder, tokens are emitted verbatim and separated by spaces.
        self._separator = b"" if decoder_type else b" "
        vocabulary = config["model"]["vocab"] | _get_added_tokens(config)
        alphabet = _build_byte_alphabet()
        entries = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_level = decoder_type and all(symbol in alphabet for symbol in token)
            entries[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            ) + self._separator
        self._table = pa.array(entries, pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids, offsets = flatten_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._table)), ids, len(self._table) - 1
        ).astype(np.int32)
        data, byte_offsets = flatten_bytes(self._table.take(ids))
        for start, end in zip(byte_offsets[offsets[:-1]], byte_offsets[offsets[1:]]):
            yield data[start:end].tobytes().removesuffix(self._separator).decode(
                errors="replace"
            )


@lru_cache(1)
def _build_decoder(definition: str) -> OffsetTableDecoder:
    return OffsetTableDecoder(definition)


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Encode each text as token IDs in ``output_column``, replacing any column of that name. Requires no shuffle.

    The IDs match those from the tokenizers library without special tokens, truncation or padding. An added token
    that appears literally in the text maps to its ID. Null or empty text yields no IDs, and encoding is deterministic.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: to_list_array(*_build_text_encoder(definition.value)(texts)),
        "array<int>",
    )
    return docs.withColumn(output_column, encode_udf(text_column))


def decode_ids(
    docs: DataFrame,
    tokenizer_file: str,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode token IDs to text in ``output_column``, keeping special tokens and replacing any column of that name.

    A null or empty array yields an empty string, and null or unknown IDs are skipped. Requires no shuffle.
    """
    prepare_workers(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        decoder = _build_decoder(definition.value)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                pa.array(decoder(id_lists[rows]), pa.string())
                for rows in slice_by_size(lengths, 1 << 19)
            ]
        )

    return docs.withColumn(output_column, arrow_udf(decode, "string")(ids_column))


def encode_and_decode(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's document ID, ``ids`` (see :func:`encode_texts`) and ``decoded`` (see :func:`decode_ids`).

    Both steps run in one pass, a slice at a time, which uses far less memory than running them separately. Document
    IDs are passed through unchanged, so they may be null or duplicated. Other columns are dropped.
    """
    prepare_workers(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids = to_list_array(*_build_text_encoder(definition.value)(batch["text"]))
            decoded = pa.array(_build_decoder(definition.value)(ids), pa.string())
            yield pa.record_batch({"id": batch["id"], "ids": ids, "decoded": decoded})

    texts_df = docs.select(
        col(id_column).alias("id"), as_text(text_column).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
    return texts_df.mapInArrow(round_trip, schema).withColumnRenamed("id", id_column)
