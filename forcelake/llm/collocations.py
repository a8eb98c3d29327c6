"""Collocation extraction: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from forcelake.llm.phrase_counts import PhraseCounts
from forcelake.operators.joins import join_group_stats
from forcelake.operators.numbering import add_row_numbers
from forcelake.storage import materialize


def _as_decimal(column_name: str) -> Column:
    return col(column_name).cast("decimal(19, 0)")


def _slice_phrase(n_words: Column) -> Column:
    """Return the first ``n_words`` words of the phrase, counting from the end if ``n_words`` is negative."""
    return call_function(
        "substring_index", col("phrase"), lit(" "), n_words.cast("int")
    )


def _drop_fragments(candidates: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop fragments by checking only phrases one word longer, as a phrase is never more frequent than its parts."""
    subphrase_length = col("n_words") - 1
    subphrases = explode(
        array(_slice_phrase(subphrase_length), _slice_phrase(-subphrase_length))
    )
    parent_counts_df = candidates.filter(col("n_words") > 2).select(
        "scope", subphrases.alias("phrase"), "a"
    )
    max_parent_counts_df = parent_counts_df.groupBy("scope", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_fragment = _as_decimal("longer") * 100 >= _as_decimal("a") * fragment_percent
    joined_df = candidates.join(max_parent_counts_df, ["scope", "phrase"], "left")
    return joined_df.filter(col("longer").isNull() | ~is_fragment).drop("longer")


def _score_candidates(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    splits_df = candidates.withColumn(
        "k", explode(sequence(lit(1), col("n_words") - 1))
    )
    for side, n_words in (("l", col("k")), ("r", col("k") - col("n_words"))):
        parts_df = counts.phrases.select(
            "scope", col("phrase").alias("part"), col("occurrences").alias(side)
        )
        splits_df = join_group_stats(
            splits_df.withColumn("part", _slice_phrase(n_words)),
            parts_df,
            ["scope", "part"],
        )
    splits_df = join_group_stats(
        splits_df,
        materialize(counts.totals.withColumnRenamed("n_words", "n"), "totals"),
        ["scope"],
    )
    score = call_function(
        "div",
        _as_decimal("a") * _as_decimal("n") * 1000,
        _as_decimal("l") * _as_decimal("r"),
    )
    min_split = F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits_df.groupBy("scope", "phrase", "a", "n")
        .agg(min_split)
        .select("scope", "phrase", "a", "n", "cut.*")
    )


def rank_collocations(
    counts: PhraseCounts, top: int = 2000, fragment_percent: int = 100
) -> DataFrame:
    """Return the ``top`` multi-word phrases per ``scope``, with ``rank``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times in ``n`` words. Each two-way split has parts occurring ``l`` and ``r`` times and scores
    ``floor(1000 a n / (l r))``, computed exactly. The lowest-scoring split is used, taking the first on ties. A phrase
    is dropped as a fragment if a longer frequent phrase contains it and has at least ``fragment_percent`` of its count.
    Score ties are broken by descending frequency, then by byte order. Scopes without phrases produce no rows.
    """
    candidates_df = counts.phrases.filter(col("n_words") > 1).withColumnRenamed(
        "occurrences", "a"
    )
    scored_df = materialize(
        _score_candidates(_drop_fragments(candidates_df, fragment_percent), counts),
        "scores",
    )
    # Number rows globally across range partitions so that no single task has to sort an entire scope.
    numbered_df = add_row_numbers(
        scored_df, ["scope", desc("score"), desc("a"), "phrase"], "number"
    )
    offsets_df = materialize(
        numbered_df.groupBy("scope").agg(F.min("number").alias("first")), "firsts"
    )
    ranked_df = join_group_stats(numbered_df, offsets_df, ["scope"]).withColumn(
        "rank", col("number") - col("first") + 1
    )
    return ranked_df.filter(col("rank") <= top).select(
        "scope", "rank", "phrase", "a", "l", "r", "n", "score"
    )
