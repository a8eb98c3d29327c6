"""Tests for the quality classifier, language identification and the URL filter."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from forcelake.llm import queries
from forcelake.llm.language import identify_language, train_language_model
from forcelake.llm.quality import compute_margins, score_quality, train_quality_model
from forcelake.llm.sparse import CsrMatrix
from forcelake.llm.url_labels import load_labelled_urls
from forcelake.llm.urls import classify_urls, train_url_model
from forcelake.sources.tables import read_table
from forcelake.storage import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 9))
    dense = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.6)
    dense[2] = 0
    sparse = CsrMatrix.summed(*np.nonzero(dense), dense[dense != 0], len(dense))
    interactions = {
        (i, j): parameters[1:, i] @ parameters[1:, j]
        for i, j in combinations(range(9), 2)
    }
    expected = [
        x @ parameters[0] + sum(w * x[i] * x[j] for (i, j), w in interactions.items())
        for x in dense
    ]
    assert compute_margins(parameters, sparse)[0] == pytest.approx(expected)


def test_quality_recall_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    rows = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_quality_model_learns_word_metadata_interaction(spark):
    """Neither the word nor the site is predictive alone, so a linear model could not learn this."""
    rng = random.Random(2)
    texts = [f"{('alpha', 'omega')[n % 2]} {generate_text(rng, 3)}" for n in range(400)]
    docs_df = make_documents_df(spark, texts).withColumn(
        "site", expr("doc_id % 4 >= 2")
    )
    labels = {n: int(n % 2 == n % 4 // 2) for n in range(400)}
    model = train_quality_model(
        docs_df,
        create_local_df(spark, list(labels.items())[:300], LABELS_SCHEMA),
        ["site"],
    )
    scores = collect_by_id(score_quality(docs_df, model, ["site"]))
    assert (
        np.mean([(scores[n].score >= 0.5) == labels[n] for n in range(300, 400)]) > 0.95
    )


def test_quality_model_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs_df = make_documents_df(spark, texts)
    labels_df = create_local_df(
        spark,
        [(0, 0), (3, 1), (3, 1), (4, None), (None, 1), (5, 7), (6, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    metadata = [when(col("doc_id") == 5, "rare")]
    model = train_quality_model(
        docs_df.union(docs_df), labels_df, metadata, max_examples=3, steps=20
    )
    scores_df = score_quality(docs_df, model, metadata)
    rows = collect_by_id(scores_df)
    assert scores_df.columns == docs_df.columns
    assert all(
        0 <= rows[n].score <= 1 and rows[n].id == "mine" for n in range(len(texts))
    )
    assert rows[0].score == rows[1].score
    assert rows[3].score == rows[10].score


def test_quality_model_handles_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert [
        row.score
        for row in score_quality(
            make_documents_df(spark, ["any text", None]), model
        ).collect()
    ] == [0.5, 0.5]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97


def test_language_model_handles_edge_cases(spark):
    rng = random.Random(3)
    training_rows = [
        (generate_text(rng, 50, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    model = train_language_model(
        create_local_df(
            spark,
            [*training_rows, (None, "en"), ("x", None)],
            "text string, lang string",
        )
    )
    ru_with_en_prefix = (
        generate_text(rng, 3000, "en") + " " + generate_text(rng, 400_000, "ru")
    )
    texts = [
        None,
        "",
        "12 ... ½ \U0001f600",
        generate_text(rng, 9, "de").upper(),
        ru_with_en_prefix,
        *EDGE_CASE_TEXTS[3:],
    ]
    rows = collect_by_id(identify_language(make_documents_df(spark, texts), model))
    predictions = [rows[n].language for n in range(len(texts))]
    assert [tuple(pred) for pred in predictions[:3]] == [("und", 0.0)] * 3
    assert [pred.lang for pred in predictions[3:5]] == ["de", "ru"]
    assert all(
        pred.lang in SYLLABLES and 1 / 3 <= pred.score <= 1 for pred in predictions[3:]
    )
    assert predictions[5] == predictions[-1]


def test_language_model_handles_ties_and_empty_training_set(spark):
    same_text_df = create_local_df(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    docs_df = make_documents_df(spark, ["same"])
    assert tuple(
        identify_language(docs_df, train_language_model(same_text_df)).first().language
    ) == ("a", 0.5)
    untrained_model = train_language_model(same_text_df.limit(0))
    assert tuple(identify_language(docs_df, untrained_model).first().language) == (
        "und",
        0.0,
    )
    assert identify_language(docs_df.limit(0), untrained_model).collect() == []
    assert tuple(
        identify_language(docs_df, train_language_model(same_text_df), block_size=1)
        .first()
        .language
    ) == ("a", 0.5)


def test_url_parsing_and_longest_rule_match(spark):
    # Synthetic URLs.
    expected = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/#x": ("net", "/es/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "a\n://b.net/fr/\n://c.com/": ("b.net", "/fr/\n://c.com/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "x://a.org/"
        + "long/" * 100_000: ("a.org", "/" + "long/" * 100_000, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_local_df(
        spark,
        [(url, "mine", "mine") for url in expected],
        "url string, host string, rule string",
    )
    untrained_model = train_url_model(
        pages_df.withColumn("blocked", lit(None).cast("boolean"))
    )
    predictions = classify_urls(
        with_conflicting_columns(pages_df.union(pages_df)),
        untrained_model,
        queries.URL_RULES,
    ).collect()
    assert len(predictions) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in predictions
    } == expected
    assert classify_urls(pages_df.limit(0), untrained_model).collect() == []


def test_url_model_classifies_unseen_urls(spark):
    # Synthetic URLs: blocked ones contain a spam keyword in the host or path.
    rng = random.Random(4)

    def generate_url(blocked: bool) -> str:
        host, path = generate_text(rng, 2).split()
        keyword = rng.choice(["casino", "pills"] if blocked else ["library", "garden"])
        return rng.choice(
            [
                f"https://{keyword}-{host}.example/{path}",
                f"https://{host}.example/{path}/{keyword}",
            ]
        )

    rows = [(generate_url(n % 2 == 0), n % 2 == 0) for n in range(400)]
    schema = "url string, blocked boolean"
    weights = train_url_model(
        create_local_df(spark, [*rows[:200], *rows[:20], (None, None)], schema)
    )
    predictions = classify_urls(
        create_local_df(spark, rows[200:], schema), weights
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.97
    )


def test_classifies_every_page(spark, medium_dir):
    # Synthetic URLs.
    labels = [
        ("https://casino.example/bonus", True),
        ("https://library.example/books", False),
    ]
    pages_df = read_table(spark, medium_dir, "pages")
    rows = collect_by_id(
        queries.classify_pages(
            pages_df, create_local_df(spark, labels, "url string, blocked boolean")
        ),
        "page_id",
    )
    assert len(rows) == pages_df.count()
    assert {row.verdict for row in rows.values()} == {"allow", "block"}


def test_seed_label_model_generalizes_to_unseen_urls(spark):
    # Synthetic URLs.
    expected = {
        "http://mega-casino-bonus.test/slots": "block",
        "http://shop.test/cheap-pills-no-prescription": "block",
        "http://www.town-library.test/en/history": "allow",
        "http://blog.example.org/de/123": "allow",
        None: "allow",
    }
    pages_df = create_local_df(spark, [(url,) for url in expected], "url string")
    predictions = classify_urls(
        pages_df, train_url_model(load_labelled_urls(spark))
    ).collect()
    assert {row.url: row.verdict for row in predictions} == expected


def test_seed_label_model_classifies_every_page(spark, small_dir):
    rows = collect_by_id(queries.url_verdicts(spark, small_dir), "page_id")
    assert len(rows) == read_table(spark, small_dir, "pages").count()
    assert {row.verdict for row in rows.values()} == {"allow", "block"}
