"""Log template mining, used to detect new kinds of log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from forcelake.functions.log_lines import (
    parse_log_entry,
    parse_entry_timestamp,
    has_entry_header,
)
from forcelake.operators.joins import join_group_stats
from forcelake.storage import materialize

WILDCARD = "<*>"

_ORIGIN_KEYS = ["log_type", "level", "logger"]
_RUN_KEYS = ["application_id", "job_run_id"]
# Exception names are never masked, so a new exception produces a new template.
_EXCEPTION_NAME = r"[\w.$]*(?:Exception|Error):?(?!\S)"
_NUMBER_OR_PATH = rf"(?<!\S)(?=[^\s0-9/]*+[0-9/])(?!{_EXCEPTION_NAME})\S++"
_MIN_WORDS = 3


def count_lines_by_template(lines_df: DataFrame, min_variants: int = 3) -> DataFrame:
    """Count each run's log lines by template. ``lines_df`` holds labelled log lines with a ``modified_at`` column.

    A template is a message with its variable parts replaced by ``<*>``. ``n_runs`` is the number of runs
    that logged the template, and ``is_new`` flags the run that logged it first.
    """
    line = col("line")
    is_entry = col("is_entry")
    entry_fields = parse_log_entry(line)
    messages_df = lines_df.withColumn(
        "is_entry", has_entry_header(line) & parse_entry_timestamp(line).isNotNull()
    ).select(
        *_RUN_KEYS,
        "log_type",
        "modified_at",
        *[
            when(is_entry, entry_fields[name]).alias(name)
            for name in ("level", "logger")
        ],
        _mask_variables(when(is_entry, entry_fields["message"]).otherwise(line)).alias(
            "form"
        ),
    )
    counts_df = messages_df.groupBy(*_RUN_KEYS, *_ORIGIN_KEYS, "form").agg(
        count("*").alias("n_lines"), F.min("modified_at").alias("seen_at")
    )
    forms_df = materialize(counts_df, "log-forms").filter(
        (col("form") != "") | col("level").isNotNull()
    )

    templates_df = materialize(
        learn_templates(
            forms_df.select(*_ORIGIN_KEYS, "form").distinct(), min_variants
        ),
        "templates",
    )
    per_run_df = (
        join_group_stats(forms_df, templates_df, [*_ORIGIN_KEYS, "form"])
        .groupBy(
            *_RUN_KEYS, *_ORIGIN_KEYS, coalesce("template", "form").alias("template")
        )
        .agg(F.sum("n_lines").alias("n_lines"), F.min("seen_at").alias("seen_at"))
    )
    occurrence = struct("seen_at", *_RUN_KEYS)
    stats_df = per_run_df.groupBy(*_ORIGIN_KEYS, "template").agg(
        count("*").alias("n_runs"), F.min(occurrence).alias("first")
    )
    return join_group_stats(per_run_df, stats_df, [*_ORIGIN_KEYS, "template"]).select(
        *_RUN_KEYS,
        *_ORIGIN_KEYS,
        "template",
        "n_lines",
        "n_runs",
        col("first.seen_at").alias("first_seen_at"),
        (occurrence == col("first")).alias("is_new"),
    )


def learn_templates(forms_df: DataFrame, min_variants: int) -> DataFrame:
    """Infer a ``template`` for each distinct ``form`` (masked message) that still contains variable words.

    A word is variable if at least ``min_variants`` forms with the same origin differ only at its position.
    Two forms are enough if one already has a wildcard there. Grouping on a hash of the remaining words
    finds these forms without pairwise comparisons.
    """
    words = split("form", " ")
    word = col("word")
    position = col("position")
    words_hash = aggregate(
        transform(words, _hash_word_position),
        xxhash64(*_ORIGIN_KEYS),
        Column.bitwiseXOR,
    )
    hashed_df = forms_df.filter(array_size(words) >= _MIN_WORDS).withColumn(
        "form_id", xxhash64(*_ORIGIN_KEYS, "form")
    )
    context_hash = xxhash64(
        col("all_words").bitwiseXOR(_hash_word_position(word, position)), position
    )
    tokens_df = (
        hashed_df.select("form_id", "form", words_hash.alias("all_words"))
        .select("form_id", "all_words", posexplode(words).alias("position", "word"))
        .filter(~word.rlike(rf"\A{_EXCEPTION_NAME}"))
        .select(
            "form_id",
            position,
            context_hash.alias("context"),
            (word == WILDCARD).alias("is_wildcard"),
        )
    )
    threshold = when(bool_or("is_wildcard"), 2).otherwise(min_variants)
    variable_contexts_df = (
        tokens_df.groupBy("context")
        .agg((count("*") >= threshold).alias("is_varied"))
        .filter("is_varied")
    )
    variable_tokens_df = join_group_stats(
        tokens_df, variable_contexts_df, ["context"], "left_semi"
    )
    variable_positions_df = variable_tokens_df.groupBy("form_id").agg(
        collect_set(position).alias("variable")
    )

    def mask_if_variable(token: Column, index: Column) -> Column:
        return when(array_contains("variable", index), WILDCARD).otherwise(token)

    template = _collapse_wildcards(array_join(transform(words, mask_if_variable), " "))
    return hashed_df.join(variable_positions_df, "form_id").select(
        *_ORIGIN_KEYS, "form", template.alias("template")
    )


def _hash_word_position(word: Column, position: Column) -> Column:
    return xxhash64(word, position)


def _mask_variables(message: Column) -> Column:
    """Normalize whitespace and replace words containing a digit or slash with a wildcard."""
    normalized = trim(regexp_replace(message, r"\s{2,}+|[^\S ]", " "))
    return _collapse_wildcards(regexp_replace(normalized, _NUMBER_OR_PATH, WILDCARD))


def _collapse_wildcards(text: Column) -> Column:
    """Collapse consecutive wildcards into one, so that lists of any length share a template."""
    return regexp_replace(text, r"<\*>(?: <\*>)++", WILDCARD)
