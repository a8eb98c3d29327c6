"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from forcelake.llm.sparse import CsrMatrix, minimise, sigmoid
from forcelake.llm.tasks import as_text, offsets_to_segment_ids, make_text_udf
from forcelake.llm.text import ascii_lower, to_code_points, hash_ngrams

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_ORDERS = range(3, 6)
_HASH_BITS = 15
# Hash buckets for the host, hash buckets for the path, and a bias term.
_NUM_FEATURES = 2 * (1 << _HASH_BITS) + 1


class UrlRule(NamedTuple):
    """A rule that allows or blocks URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding query and fragment."""
    host, path = (
        regexp_extract(as_text(url), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Ties go to the first rule."""
    dotted_host = concat(lit("."), host)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_features(hosts: pa.Array, paths: pa.Array) -> CsrMatrix:
    """Hash host and path n-grams with boundary markers, normalized by length so a long path cannot dominate."""
    rows = [np.arange(len(hosts))]
    columns = [np.full(len(hosts), _NUM_FEATURES - 1)]
    values = [np.ones(len(hosts))]
    for part_index, parts in enumerate((hosts, paths)):
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise("^", parts, "$", "")
        )
        for buckets in hash_ngrams(code_points, offsets, _NGRAM_ORDERS, _HASH_BITS):
            is_valid = buckets < 1 << _HASH_BITS
            rows.append(offsets_to_segment_ids(offsets)[is_valid])
            columns.append(buckets[is_valid] + (part_index << _HASH_BITS))
            values.append(np.diff(offsets)[rows[-1]] ** -0.5)
    return CsrMatrix.summed(
        np.concatenate(rows),
        np.concatenate(columns),
        np.concatenate(values),
        len(hosts),
    )


def train_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    max_examples: int = 10_000,
    steps: int = 600,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a logistic regression on URLs labelled true (block) or false (allow) and return its weights.

    Collects at most ``max_examples`` distinct (host, path) pairs, sampled by hash. Labels of duplicates are averaged
    and null labels are ignored. With no training examples the weights are all zero, which allows every URL.
    """
    host, path = extract_host_and_path(url_column)
    examples = (
        labelled_df.select(
            host.alias("host"),
            path.alias("path"),
            col(label_column).cast("double").alias("label"),
        )
        .filter(col("label").isNotNull())
        .groupBy("host", "path")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("host", "path"), "host", "path")
        .limit(max_examples)
        .toArrow()
    )
    if not len(examples):
        return np.zeros(_NUM_FEATURES)
    features = _extract_features(
        examples["host"].combine_chunks(), examples["path"].combine_chunks()
    )
    labels = examples["label"].to_numpy()

    def compute_gradient(weights: np.ndarray, batch_indices: np.ndarray) -> np.ndarray:
        batch = features.take(batch_indices)
        errors = (sigmoid(batch.dot(weights)) - labels[batch_indices]) / len(
            batch_indices
        )
        return batch.transposed_dot(errors, _NUM_FEATURES) + penalty * weights

    return minimise(
        np.zeros(_NUM_FEATURES), compute_gradient, len(features), steps, rate=0.05
    )


def classify_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The longest matching rule sets the verdict. If no rule matches, it is ``block`` when the model's score exceeds
    ``threshold``. A URL that is null or lacks ``://`` gets an empty host and path, and is scored like any other.
    Identical URLs get the same verdict, and no shuffle is needed.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def predict_proba(paths: pa.Array, hosts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_extract_features(hosts, paths).dot(broadcast_weights.value))
        )

    score_udf = make_text_udf(pages.sparkSession, predict_proba, "double")
    host, path = extract_host_and_path(url_column)
    parsed_df = pages.withColumns({"host": host, "path": path})
    scored_df = parsed_df.withColumns(
        {
            "rule": match_longest_rule(col("host"), col("path"), rules),
            "block_score": score_udf("path", "host"),
        }
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored_df.withColumns(
        {"verdict": coalesce("rule.verdict", model_verdict), "rule": col("rule.rule")}
    )
