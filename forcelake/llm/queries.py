"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
)

from forcelake.llm.bpe import encode_and_decode
from forcelake.llm.collocations import rank_collocations
from forcelake.llm.exact_duplicates import find_exact_duplicate_groups
from forcelake.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_language,
    train_language_model,
)
from forcelake.llm.mixing import plan_mix, assign_round_robin_weights
from forcelake.llm.multi_index import find_embedding_duplicate_groups
from forcelake.llm.neighbour_graph import build_neighbour_index, search_neighbours
from forcelake.llm.phrase_counts import count_frequent_phrases
from forcelake.llm.quality import score_quality, train_quality_model
from forcelake.llm.simhash import find_simhash_groups
from forcelake.llm.suffix_tree import score_texts, train_suffix_tree
from forcelake.llm.tasks import flatten_list_array
from forcelake.llm.text import ascii_lower, word_count
from forcelake.llm.token_files import read_token_files, write_token_files
from forcelake.llm.tokenizer_files import resolve_tokenizer_path
from forcelake.llm.url_labels import load_labelled_urls
from forcelake.llm.urls import UrlRule, classify_urls, train_url_model
from forcelake.operators.spread import spread
from forcelake.sources.tables import read_table
from forcelake.storage import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = [1, 2, 3]
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def _in_holdout_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def add_quality_scores(docs: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train on two thirds of the labels and score all documents. The only metadata is a log-scale text size bucket."""
    metadata = [floor(log2(coalesce(octet_length("text"), lit(0)) + 1))]
    model = train_quality_model(docs, labels.filter(~_in_holdout_fold(3, 1)), metadata)
    return score_quality(docs, model, metadata, output=output)


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Train a language identifier on three quarters of the documents, using ``lang`` as the label."""
    return train_language_model(docs.filter(~_in_holdout_fold(4, 2)))


def add_mix_plan(docs: DataFrame, size: Column, output: str) -> DataFrame:
    """Plan a corpus-sized source mix. Upsampling odds grow logarithmically with length, to downweight fragments."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return plan_mix(docs, weights, size, preference=log2(size + 2), output=output)


def round_trip_documents(docs: DataFrame) -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, ``n_tokens``, token ``ids`` and the ``decoded`` text."""
    decoded = encode_and_decode(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scored = add_quality_scores(
        spread(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "labels"),
        "score",
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _in_holdout_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.93, and flag one per group to keep."""
    groups = find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix, across all its copies."""
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix = add_mix_plan(materialize(doc_sizes, "words"), col("size"), "mix").select(
        "doc_id", "source", "mix.*"
    )
    sampled_words = col("size") * col("copies")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_groups(
        spread(_read_documents(spark, data_dir)), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for comparison with another tokenizer."""
    return round_trip_documents(spread(_read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, offsets = flatten_list_array(batch["ids"])
    checksums = [
        zlib.crc32(doc_tokens)
        for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
    ]
    return (
        batch.drop_columns("ids")
        .append_column("n_tokens", np.diff(offsets))
        .append_column("ids_crc32", checksums)
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(
        spark,
        token_dir,
        _compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree on 90% of the documents; return each document's log10 probability under it and its root."""
    docs = spread(_read_documents(spark, data_dir))
    tree = train_suffix_tree(docs.filter(~_in_holdout_fold(10, 0)))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        _in_holdout_fold(10, 0).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = spread(_read_documents(spark, data_dir))
    return identify_language(docs, train_language_identifier(docs)).select(
        "doc_id",
        _in_holdout_fold(4, 2).alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on ``url`` and ``blocked`` labels."""
    classified = classify_urls(
        pages.select("page_id", "url"), train_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page, using the URL rules and a model trained on the seed labels."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), load_labelled_urls(spark)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, excluding itself, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_neighbours(
        build_neighbour_index(embeddings),
        embeddings.filter(col("vec_id") % 50 == 0),
        k=5,
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases occurring at least 100 times."""
    docs = spread(_read_documents(spark, data_dir))
    counts = count_frequent_phrases(
        docs, min_count=100, max_words=5, scope=coalesce("lang", lit(UNDETERMINED))
    )
    return rank_collocations(counts, top=2000, fragment_percent=100).withColumnRenamed(
        "scope", "lang"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", ascii_lower(coalesce("text", lit(""))).alias("text")
    )
    return find_exact_duplicate_groups(
        docs, keep="largest", carry={"text_sha256": sha2("text", 256)}
    )
