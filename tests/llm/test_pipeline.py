"""Test the corpus pipeline, running each stage on the output of the previous one."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df, materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids_after_each_stage(spark, docs, data_dir: str) -> list[Counter]:
    columns, id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    return id_counts


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # Synthetic documents: 60 clean, 30 low-quality, 10 near-duplicates and 3 with no letters.
    rng = random.Random(1)
    languages = [("en", "de")[n % 2] for n in range(103)]
    clean = [generate_text(rng, 200, language) for language in languages[:60]]
    low_quality = [
        generate_text(rng, 200, language).replace(" ", "$$$ ")
        for language in languages[60:90]
    ]
    texts = [
        *clean,
        *low_quality,
        *[text.replace(" ", "  ", 1) for text in clean[:10]],
        None,
        "",
        "1234",
    ]
    rows = [
        (n, text, languages[n], "big" if n % 6 else None, None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 60)) for n in range(10, 80)]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[20]], DOCUMENTS_SCHEMA)
    )
    language_filtered, quality_filtered, deduped, mixed, encoded = ids_after_each_stage(
        spark, docs, str(tmp_path)
    )
    assert language_filtered == Counter([*range(100), 20])
    assert quality_filtered == Counter([*range(60), *range(90, 100), 20])
    assert deduped == Counter(range(60))
    assert {mixed[n] for n in range(0, 60, 6)} == {3}
    assert mixed.total() == 60
    assert encoded == mixed


def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path):
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = [
        (n, text, "en" if n % 3 else None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    docs = create_local_df(
        spark, [*rows, (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert ids_after_each_stage(spark, docs, str(tmp_path))[-1] == Counter(
        [3, 4, 5, 6, 7, 8, 9, 11, None]
    )
    assert ids_after_each_stage(spark, docs.limit(0), str(tmp_path)) == [Counter()] * 5


def test_pipeline_end_to_end_on_sample_corpus(spark, small_dir):
    result_df = corpus_pipeline.run(spark, small_dir)
    low_quality_df = read_table(spark, small_dir, "labels").filter("quality = 0")
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert result_df.filter("n_tokens > 0").count() > 100
    assert result_df.join(low_quality_df, "doc_id").count() <= 2


def test_language_stage_keeps_all_rows_without_language_labels(spark, tmp_path):
    docs = create_local_df(
        spark,
        [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENTS_SCHEMA,
    )
    assert corpus_pipeline.keep_identified_languages(
        spark, docs, str(tmp_path)
    ).count() == len(EDGE_CASE_TEXTS)


def test_language_stage_handles_a_thousand_languages(spark, tmp_path):
    # Each synthetic language has its own three-letter alphabet and enough documents for some to be used in training.
    texts = {
        f"l{n}": "".join(chr(0x4E00 + 3 * n + offset) for offset in (0, 1, 2, 1, 0))
        for n in range(1000)
    }
    rows = [
        (doc_id, text, lang, None, None)
        for lang, text in texts.items()
        for doc_id in (0, 1)
    ]
    docs = create_local_df(
        spark, [*rows, (2, "123", "l0", None, None)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.keep_identified_languages(
        spark, docs, str(tmp_path)
    ).count() == len(rows)


def test_mix_and_encode_treat_duplicate_rows_identically(spark, tmp_path):
    rows = [(n, "word " * (n + 1), "en", "ab"[n % 2], None) for n in range(20)]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(
            spark, create_local_df(spark, rows * 2, DOCUMENTS_SCHEMA), str(tmp_path)
        )
    )
    copies = Counter(
        row.doc_id
        for row in corpus_pipeline.encode(spark, mixed_df, str(tmp_path)).collect()
    )
    assert copies == Counter(row.doc_id for row in mixed_df.collect()) and set(
        copies.values()
    ) == {2, 4}
    assert (
        corpus_pipeline.encode(spark, mixed_df.limit(0), str(tmp_path)).collect() == []
    )
