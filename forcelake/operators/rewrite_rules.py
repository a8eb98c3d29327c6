"""Rewrite a string column using an ordered table of literal find-and-replace rules."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, lit, replace, struct, when

from forcelake.storage import materialize

RULES_PER_PASS = 500


def apply_rewrite_rules(
    df: DataFrame,
    column: str,
    rules_df: DataFrame,
    hits_column: str = "n_rules_hit",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Apply ``rules_df`` (``rule_no``, ``old_text``, ``new_text``) to ``column`` in ``rule_no`` order.

    Each rule operates on the previous rule's output, and ``hits_column`` counts the rules that changed
    the value. Rules are inlined in the query plan as literals, so the input needs no join or shuffle.
    Lists longer than ``rules_per_pass`` are applied in multiple passes to limit the plan size.
    """
    valid_rules_df = rules_df.filter(
        (col("old_text") != "") & col("new_text").isNotNull()
    )
    sorted_rules_df = valid_rules_df.orderBy("rule_no").select("old_text", "new_text")
    first_rules = sorted_rules_df.take(rules_per_pass + 1)
    rule_iter = (
        iter(first_rules)
        if len(first_rules) <= rules_per_pass
        else sorted_rules_df.toLocalIterator()
    )

    result_df = df.withColumn(hits_column, lit(0))
    for pass_index, rule_batch in enumerate(
        iter(lambda: list(islice(rule_iter, rules_per_pass)), [])
    ):
        source_df = materialize(result_df, "rewritten") if pass_index else result_df
        rule_array = array(
            *[
                struct(lit(old).alias("old"), lit(new).alias("new"))
                for old, new in rule_batch
            ]
        )
        initial_state = struct(
            col(column).alias("text"), col(hits_column).alias("hits")
        )
        result_df = (
            source_df.withColumn(
                "_state", aggregate(rule_array, initial_state, _apply_rule)
            )
            .withColumns({column: col("_state.text"), hits_column: col("_state.hits")})
            .drop("_state")
        )
    return result_df


def _apply_rule(state: Column, rule: Column) -> Column:
    changes_text = state["text"].contains(rule["old"]) & (rule["old"] != rule["new"])
    rewritten = replace(state["text"], rule["old"], rule["new"])
    return when(
        changes_text, struct(rewritten.alias("text"), (state["hits"] + 1).alias("hits"))
    ).otherwise(state)
