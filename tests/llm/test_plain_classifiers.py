"""Test the language, URL and quality classifiers against Python references and on texts that require windowing."""

from __future__ import annotations

import math
import random
import string
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from forcelake.llm import language, quality, simhash, text, urls
from forcelake.llm.sparse import minimise
from forcelake.storage import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    words_of,
)

NO_METADATA = pa.array([[]], pa.list_(pa.int64()))
# Synthetic text with repeated words, duplicate and empty lines, a long run of whitespace and a very long word.
IRREGULAR_TEXT = (
    "The the end.\n\nSame line\nSame line\n"
    + " " * 90
    + "ü" * 70
    + "\n12 + 3 = 15?! Same line\nSame line"
)


def hash_bucket(ngram: str, bits: int) -> int:
    state = 1
    for character in ngram:
        state = (state ^ ord(character)) * 0x9E3779B1 % 2**32
        state ^= state >> 15
    return state >> 32 - bits


def ngram_counts(characters: str, orders: range, bits: int) -> Counter:
    return Counter(
        hash_bucket(characters[i : i + n], bits)
        for n in orders
        for i in range(len(characters) - n + 1)
    )


def letter_ngrams(document: str | None) -> Counter:
    words = (
        "".join(char.lower()[0] for char in run)
        for is_word, run in groupby(document or "", str.isalpha)
        if is_word
    )
    return ngram_counts(" " + "".join(f"{word} " for word in words), range(1, 5), 16)


@pytest.mark.parametrize("block_size", [256, 2])
def test_language_posteriors_match_reference_naive_bayes(spark, block_size):
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, 3, lang), lang) for lang in [*SYLLABLES, "en", "en"]
    ] + [("the wheel", "xx")]
    counts = defaultdict(Counter)
    priors = Counter(lang for _, lang in labelled)
    for document, lang in labelled:
        counts[lang] += letter_ngrams(document)
    vocabulary = set().union(*counts.values())

    def log_likelihood(document: str, lang: str) -> float:
        total = counts[lang].total() + 0.1 * 2**16
        known = (
            (ngram, n)
            for ngram, n in letter_ngrams(document).items()
            if ngram in vocabulary
        )
        return math.log(priors[lang]) + sum(
            n * math.log((counts[lang][ngram] + 0.1) / total) for ngram, n in known
        )

    texts = ["e", "Ü", "q", "я t", *EDGE_CASE_TEXTS[3:]]
    model = language.train_language_model(
        create_local_df(spark, labelled, "text string, lang string")
    )
    actual = collect_by_id(
        language.identify_language(
            make_documents_df(spark, texts), model, block_size=block_size
        )
    )
    for n, document in enumerate(texts):
        log_scores = {lang: log_likelihood(document, lang) for lang in sorted(counts)}
        best_lang = max(log_scores, key=log_scores.get)
        posterior = 1 / sum(
            math.exp(value - log_scores[best_lang]) for value in log_scores.values()
        )
        assert tuple(actual[n].language) == (
            best_lang,
            pytest.approx(posterior, rel=1e-4),
        )


def test_url_scores_match_dense_logistic_regression(spark):
    # Synthetic URLs.
    labelled = {
        ("casino.example", "/bonus"): 1,
        ("pills.example", ""): 1,
        ("books.example", "/é/1"): 0,
        ("", ""): 0,
    }

    def vectorize(host: str, path: str) -> np.ndarray:
        features = np.append(np.zeros(2 << 15), 1)
        for part_index, part in enumerate((f"^{host}$", f"^{path}$")):
            for ngram, n in ngram_counts(part, range(3, 6), 15).items():
                features[(part_index << 15) + ngram] = n / math.sqrt(len(part))
        return features

    training_data = [
        (f"http://{host}{path}", bool(label))
        for (host, path), label in labelled.items()
    ]
    training_data = create_local_df(spark, training_data, "url string, blocked boolean")
    weights = urls.train_url_model(training_data, penalty=0.1)
    scores = {
        (row.host, row.path): row.block_score
        for row in urls.classify_urls(training_data, weights).collect()
    }
    assert scores == {
        parts: pytest.approx(1 / (1 + math.exp(-vectorize(*parts) @ weights)))
        for parts in labelled
    }

    examples = np.array([vectorize(*parts) for parts in labelled])
    labels = np.array(list(labelled.values()))
    optimum = np.zeros_like(weights)
    for _ in range(300):
        optimum -= 0.5 * (
            (1 / (1 + np.exp(-examples @ optimum)) - labels) @ examples / len(labels)
            + 0.1 * optimum
        )
    assert [scores[parts] for parts in labelled] == pytest.approx(
        1 / (1 + np.exp(-examples @ optimum)), abs=0.02
    )


def reference_features(document: str | None) -> dict[int, float]:
    data = (document or "").encode()
    words = words_of(document)
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    buckets = Counter(xxh3_64_intdigest(word) % 8192 for word in words)
    trigrams = list(zip([None, None, *words], [None, *words], words))
    lines = [line for line in data.split(b"\n") if line]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "!?",
        "'\"():;-",
        "#$%&*+/<=>@[\\]^_`{|}~",
        "\n",
    )
    statistics = [
        *[
            math.sqrt(sum(chr(byte) in char_class for byte in data) / n_bytes)
            for char_class in char_classes
        ],
        math.log(n_words),
        math.log(n_bytes / n_words),
        len(buckets) / n_words,
        sum(n * (n - 1) for n in buckets.values()) / n_words**2,
        sum(word == next_word for word, next_word in pairwise(words)) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    word_offset = 1 + len(statistics) + 1024
    return dict(enumerate([1, *statistics])) | {
        word_offset + bucket: math.sqrt(n / n_words) for bucket, n in buckets.items()
    }


def test_quality_scores_match_reference_factorization_machine(spark):
    texts = [*EDGE_CASE_TEXTS, IRREGULAR_TEXT, generate_text(random.Random(1), 40)]
    docs = make_documents_df(spark, texts)
    labels = [(n, n % 2) for n in range(len(texts))]
    model = quality.train_quality_model(
        docs, create_local_df(spark, labels, "doc_id long, quality int"), steps=10
    )
    scores, (weights, *factors) = (
        collect_by_id(quality.score_quality(docs, model)),
        model.parameters,
    )
    for n, document in enumerate(texts):
        raw_features = reference_features(document)
        x = {
            i: max(-5, min(5, (value - model.mean[i]) / model.spread[i]))
            for i, value in raw_features.items()
        }
        interactions = sum(
            factor[i] * factor[j] * x[i] * x[j]
            for i, j in combinations(x, 2)
            for factor in factors
        )
        assert scores[n].score == pytest.approx(
            1 / (1 + math.exp(-sum(weights[i] * x[i] for i in x) - interactions))
        )


def test_quality_gradient_matches_finite_difference_of_log_loss(spark):
    texts = [IRREGULAR_TEXT, "One two", "three"]
    labels = np.array([0, 1, 1])
    labels_df = create_local_df(
        spark, enumerate(labels.tolist()), "doc_id long, quality int"
    )
    with mock.patch.object(quality, "minimise", wraps=minimise) as minimise_spy:
        model = quality.train_quality_model(
            make_documents_df(spark, texts), labels_df, steps=3
        )
    features = model.standardised(
        quality.features(pa.array(texts), pa.concat_arrays([NO_METADATA] * 3))
    )

    def loss(parameters: np.ndarray) -> float:
        logits = quality.compute_margins(parameters, features)[0]
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + 1e-3 * (parameters**2).sum() / 2
        )

    gradient = minimise_spy.call_args.args[1](model.parameters, np.arange(3))
    step = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
    assert loss(model.parameters + step) - loss(
        model.parameters - step
    ) == pytest.approx(2 * (gradient * step).sum())


def analysed(document: str) -> tuple:
    """Return the quality features, SimHash fingerprint and language n-gram counts of a document."""
    texts = pa.array([document])
    features = quality.features(texts, NO_METADATA)
    ngrams = sum(
        np.bincount(buckets, minlength=2**16 + 1)[:-1]
        for buckets, _ in language._hash_ngrams(texts)
    )
    return (
        features.columns.tolist(),
        features.values.tolist(),
        simhash._compute_fingerprints(texts, 3),
        ngrams.tobytes(),
    )


@pytest.mark.parametrize("window_bytes", [1, 4, 25])
def test_results_are_independent_of_window_size(window_bytes):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        IRREGULAR_TEXT,
        "two" + " " * 99 + "words",
        generate_text(random.Random(2), 30, "ru"),
    ]
    expected = list(map(analysed, texts))
    with mock.patch.object(text, "SLICE_BYTES", 2 * window_bytes):
        assert list(map(analysed, texts)) == expected


def test_peak_memory_is_bounded_for_long_text():
    document = ("Überlangeswort" * 20 + " und so weiter.\n") * 40_000
    analysed("tables that are built once")
    tracemalloc.start()
    try:
        analysed(document)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(document) > 10**7 and peak < 64 << 20
