"""Pipeline from raw documents to training tokens: language and quality filters, deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last preserve the input columns. Null text is treated as empty, empty input produces
empty output, and each model is trained from scratch on its stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forcelake.llm import queries
from forcelake.llm.language import UNDETERMINED, identify_language
from forcelake.llm.mixing import replicate_rows
from forcelake.llm.simhash import drop_near_duplicates
from forcelake.llm.tasks import unique_column_name
from forcelake.llm.text import word_count
from forcelake.operators.spread import spread
from forcelake.sources.tables import read_table
from forcelake.storage import materialize

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language scores below ``MIN_LANGUAGE_SCORE``.

    A null ``lang`` only excludes a document from training. If no training document is labeled, all documents are
    kept. Duplicate rows are kept or dropped together, and very long texts are scored in full, one window at a time.
    """
    docs, language_col = spread(docs), unique_column_name(docs, "language")
    model = queries.train_language_identifier(docs)
    if not model.n_languages:
        return docs
    is_identified = (col(language_col)["lang"] != UNDETERMINED) & (
        col(language_col)["score"] >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_language(docs, model, output=language_col)
        .filter(is_identified)
        .drop(language_col)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document has a label in ``labels``, all are kept.

    Duplicate rows are kept or dropped together, and very long texts are scored in full, one window at a time.
    """
    quality_col = unique_column_name(docs, "quality")
    scored = queries.add_quality_scores(
        spread(docs), read_table(spark, sf_dir, "labels"), quality_col
    )
    return scored.filter(col(quality_col) >= MIN_QUALITY_SCORE).drop(quality_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest id per group (nulls last).

    Very long texts are hashed in full, one window at a time.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. A document appears zero to three times.

    Duplicate rows are sampled equally often, and texts are never truncated to meet a target, regardless of length.
    """
    mix_col = unique_column_name(docs, "mix")
    return replicate_rows(
        queries.add_mix_plan(docs, word_count("text"), mix_col), mix_col
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row and return ``doc_id``, ``n_tokens``, the token ``ids`` and the ``decoded`` text.

    Duplicate rows are preserved. Very long texts are encoded in full, so their token ids must fit in task memory.
    """
    return queries.round_trip_documents(spread(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
