"""Test phrase counts and collocations against a brute-force n-gram count of every text segment."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forcelake.llm import queries
from forcelake.llm.collocations import rank_collocations
from forcelake.llm.duckdb_sql import COLLOCATIONS_SQL
from forcelake.llm.phrase_counts import PhraseCounts, count_frequent_phrases
from forcelake.storage import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import assert_matches_sql, collect_sorted_rows

MIN_COUNT = 6
# The two long words differ only in the middle.
WORDS = [
    "a",
    "B",
    "b",
    "the",
    "Été",
    "été",
    "x y",
    "longwordof-1-twentyletters",
    "longwordof-2-twentyletters",
]
SEPARATORS = [" "] * 14 + ["  ", "\t", ". ", ",", " ;\n", "?!", "\v", "\r\n", ":"]


def generate_corpus() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n_words)
        )

    corpus = [
        (rng.choice(["en", "en", "de", None]), generate_text(rng.randrange(120)))
        for _ in range(150)
    ]
    corpus += [("en", "rare words in one fixed order here")] * MIN_COUNT + [
        ("en", "once too few")
    ] * (MIN_COUNT - 1)
    corpus += [("fr", text) for text in EDGE_CASE_TEXTS * MIN_COUNT] + [
        ("it", "la " * 40_000),
        ("xx", "..."),
        ("yy", "solo"),
    ]
    rng.shuffle(corpus)
    return corpus


CORPUS = generate_corpus()


def reference_counts(corpus) -> tuple[dict, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in corpus:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            totals[lang or ""] += len(words)
            spans = (
                (start, start + n)
                for n in range(1, 6)
                for start in range(len(words) - n + 1)
            )
            counts.update(
                (lang or "", " ".join(words[start:end])) for start, end in spans
            )
    return {key: count for key, count in counts.items() if count >= MIN_COUNT}, +totals


def reference_collocations(corpus, top: int, fragment_percent: int) -> list[tuple]:
    counts, totals = reference_counts(corpus)
    collocations = []
    for lang, total_words in totals.items():
        lang_counts = {
            phrase: count for (scope, phrase), count in counts.items() if scope == lang
        }
        scored = []
        for phrase, freq in lang_counts.items():
            words = phrase.split(" ")
            superphrase_counts = [
                count
                for other, count in lang_counts.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if (
                len(words) > 1
                and 100 * max(superphrase_counts, default=-1) < fragment_percent * freq
            ):
                split_counts = [
                    (lang_counts[" ".join(words[:k])], lang_counts[" ".join(words[k:])])
                    for k in range(1, len(words))
                ]
                left_freq, right_freq = min(
                    split_counts,
                    key=lambda pair: 1000 * freq * total_words // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left_freq,
                        right_freq,
                        total_words,
                        1000 * freq * total_words // (left_freq * right_freq),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        collocations += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(collocations)


def count_corpus_phrases(spark, corpus, **options) -> PhraseCounts:
    docs_df = with_conflicting_columns(
        create_local_df(spark, corpus, "lang string, text string").repartition(6)
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("scope", "phrase", "shard")}
    )
    return count_frequent_phrases(docs_df, MIN_COUNT, scope=col("lang"), **options)


@pytest.fixture(scope="module")
def counts(spark) -> PhraseCounts:
    return count_corpus_phrases(spark, CORPUS)


def assert_counts_match_reference(counts: PhraseCounts) -> None:
    phrases, totals = reference_counts(CORPUS)
    assert collect_sorted_rows(
        counts.phrases, "scope", "phrase", "occurrences"
    ) == sorted((*key, n) for key, n in phrases.items())
    assert collect_sorted_rows(counts.totals) == sorted(totals.items())


def test_counts_are_exact(counts):
    assert_counts_match_reference(counts)


@pytest.mark.parametrize(
    "options", [{"n_shards": 1, "block_bytes": 1}, {"n_shards": 2, "max_slot_bits": 6}]
)
def test_counts_are_unaffected_by_block_size_sharding_and_slot_collisions(
    spark, options
):
    assert_counts_match_reference(count_corpus_phrases(spark, CORPUS, **options))


def test_single_scan_counts_multiple_phrase_lengths(counts):
    first_scan_by_length = dict(
        collect_sorted_rows(counts.phrases.groupBy("n_words").agg(F.min("first_scan")))
    )
    assert (
        first_scan_by_length[1] == 0
        and first_scan_by_length[2] == 1
        and first_scan_by_length[3] == 2
    )
    assert (
        counts.phrases.filter("n_words = 2").select("first_scan").distinct().count() > 1
    )


@pytest.mark.parametrize(
    ("top", "fragment_percent"), [(10_000, 100), (7, 100), (10_000, 60)]
)
def test_ranking_matches_reference(counts, top, fragment_percent):
    assert collect_sorted_rows(
        rank_collocations(counts, top, fragment_percent)
    ) == reference_collocations(CORPUS, top, fragment_percent)


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**12 + 1
    left_freq = 7 * 10**12 + 3
    right_freq = 9 * 10**12 + 7
    total_words = 10**15 + 37
    phrases = [("", "x y", 2, freq), ("", "x", 1, left_freq), ("", "y", 1, right_freq)]
    counts = PhraseCounts(
        create_local_df(
            spark,
            phrases,
            "scope string, phrase string, n_words tinyint, occurrences long",
        ),
        create_local_df(spark, [("", total_words)], "scope string, n_words long"),
    )
    assert collect_sorted_rows(rank_collocations(counts)) == [
        (
            "",
            1,
            "x y",
            freq,
            left_freq,
            right_freq,
            total_words,
            1000 * freq * total_words // (left_freq * right_freq),
        )
    ]


def test_empty_table(spark):
    assert collect_sorted_rows(rank_collocations(count_corpus_phrases(spark, []))) == []


def test_query_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        queries.language_collocations(spark, medium_dir), medium_dir, COLLOCATIONS_SQL
    )
