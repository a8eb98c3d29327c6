"""Test byte-pair encoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forcelake.llm import queries
from forcelake.llm.bpe import (
    BacktrackingEncoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from forcelake.llm.elias_fano import EliasFano
from forcelake.llm.token_files import ShardIndex, read_token_files, write_token_files
from forcelake.llm.tokenizer_files import TextEncoder, resolve_tokenizer_path
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def backtracking(name: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(
        json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))[
            "model"
        ]
    )


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=1000, deadline=None)
@given(
    piece=st.text("aaeinrst!.0Ġâ", min_size=1, max_size=40)
    | st.text("ab", min_size=1, max_size=60)
)
def test_backtracking_encoder_matches_library(name, piece):
    assert backtracking(name).encode(piece) == [
        token.id for token in library(name).model.tokenize(piece)
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_backtracking_encoder_matches_library_on_full_vocabulary(name):
    for piece in filter(
        None, {token.removesuffix("</w>") for token in library(name).get_vocab()}
    ):
        assert backtracking(name).encode(piece) == [
            token.id for token in library(name).model.tokenize(piece)
        ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encodes_and_decodes_edge_case_texts(spark, name):
    rng = random.Random(1)
    alphabet = " \t\n'.<|>\u00a0\u0301\u2028ſKΣİ1aé"
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT[:2_500_000], "ab" * 50_000]
    texts += ["".join(rng.choices(alphabet, k=30)) for _ in range(200)]
    path = resolve_tokenizer_path(name)
    rows = collect_by_id(
        decode_ids(encode_texts(make_documents_df(spark, texts), path), path)
    )
    single_pass = collect_by_id(
        encode_and_decode(make_documents_df(spark, texts), path)
    )
    assert {n: tuple(row) for n, row in single_pass.items()} == {
        n: (n, r.ids, r.decoded) for n, r in rows.items()
    }
    for n, text in enumerate(texts):
        assert rows[n].ids == reference_token_ids(text, name)
        assert rows[n].decoded == library(name).decode(
            rows[n].ids, skip_special_tokens=False
        )
        assert name == WORD_BPE or rows[n].decoded == (text or "")


def test_decoding_skips_invalid_token_ids(spark):
    path = resolve_tokenizer_path(WORD_BPE)
    ids_df = create_local_df(
        spark,
        [(0, None), (1, []), (2, [0, None, -4, 10**6, 1])],
        "doc_id long, ids array<int>",
    )
    assert [
        row.decoded for row in decode_ids(ids_df, path).orderBy("doc_id").collect()
    ] == ["", "", '! "']
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), path), path).collect()
        == []
    )


def test_word_cache_eviction_does_not_change_token_ids():
    encode = TextEncoder(
        library(WORD_BPE),
        lambda words: [
            np.array(reference_token_ids(word), "<i4").tobytes() for word in words
        ],
        memory=8,
    )
    for seed in range(5):
        text = generate_text(random.Random(seed), 40)
        assert encode(pa.array([text]))[0].tolist() == reference_token_ids(text)


@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 50)))
def test_elias_fano_round_trip(values):
    values.sort()
    data = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    restored, end_offset = EliasFano.from_bytes(b"pad" + data + b"more", 3)
    assert end_offset == 3 + len(data)
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_selects_across_gaps():
    lengths = np.random.default_rng(2).integers(1, 2000, 100_000)
    lengths[500] = 10**7
    values = np.cumsum(lengths)
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.2
    )
    assert (encoded.select(np.arange(0, 100_000, 7)) == values[::7]).all()
    with pytest.raises(IndexError):
        encoded.select([100_000])
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_store_edge_case_rows_in_sorted_order(spark, tmp_path, end_id):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "after the long one", "b", "a"]
    ids = [None, -(2**63), -5, 2**63 - 1, None, *range(10, 18), 7, 7]
    output_dir = tmp_path / "with space"
    write_token_files(
        make_documents_df(spark, texts, ids),
        str(output_dir),
        resolve_tokenizer_path(WORD_BPE),
        end_id,
        shard_tokens=5,
    )
    sorted_docs = sorted(
        zip(ids, texts), key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected = [[*reference_token_ids(text), end_id] for _, text in sorted_docs]
    offsets = accumulate(map(len, expected), initial=0)
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert list(map(tuple, rows)) == list(
        zip([doc_id for doc_id, _ in sorted_docs], offsets, expected)
    )

    shards = sorted(output_dir.glob("*.bin"))
    id_bytes = ShardIndex.from_bytes(
        shards[0].with_suffix(".idx").read_bytes()
    ).id_bytes
    assert len(shards) > 1
    assert id_bytes == (2 if end_id == 2 else 4)
    assert np.concatenate(
        [np.fromfile(shard, f"<u{id_bytes}") for shard in shards]
    ).tolist() == sum(expected, [])


def test_reads_only_shards_listed_in_manifest(spark, tmp_path):
    (tmp_path / "shard-0000000-00000-lostattempt.bin").write_bytes(b"half a file")
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ["more"]),
            str(tmp_path),
            resolve_tokenizer_path(WORD_BPE),
            2,
        )


def test_digests_match_reference_on_sample_corpus(spark, small_dir):
    encoded = collect_by_id(queries.bpe_round_trip(spark, small_dir))
    stored = collect_by_id(queries.token_file_contents(spark, small_dir))
    offset = 0
    for doc in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = reference_token_ids(doc.text)
        texts = (
            " ".join(map(str, ids)),
            library(WORD_BPE).decode(ids, skip_special_tokens=False),
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert tuple(encoded[doc.doc_id])[1:] == (len(ids), *digests)
        assert tuple(stored[doc.doc_id])[1:] == (
            offset,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 2], "<u4")),
        )
        offset += len(ids) + 1
