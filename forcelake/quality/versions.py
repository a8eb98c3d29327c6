"""Audits of ``measurement_id``, which the apps declare as a key but which is not unique in practice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from forcelake.functions.dates import start_day
from forcelake.operators.joins import join_lookup
from forcelake.plans.transform import KEY
from forcelake.schemas import quoted
from forcelake.storage import materialize

VERSION_FIELDS = ("startTime", "exercise_type", "year", "user_id")


def find_duplicate_ids(measurements_df: DataFrame) -> DataFrame:
    """Return duplicate IDs with their counts of rows, distinct versions and distinct dates.

    Duplicates are identified from the key column alone. Only their rows are then compared, by SHA-256 digest.
    """
    content_cols = [
        # Adding zero normalizes -0.0 to 0.0 so that equal values serialize identically.
        (col(quoted(name)) + 0.0 if dtype == "double" else col(quoted(name))).alias(
            name
        )
        for name, dtype in measurements_df.dtypes
        if name not in (KEY, "received_at")
    ]
    digest = unhex(
        sha2(to_json(struct(*content_cols), {"ignoreNullFields": "false"}), 256)
    )
    duplicate_ids_df = materialize(
        measurements_df.groupBy(KEY).count().filter(col("count") > 1).select(KEY),
        "repeated-ids",
    )
    return (
        join_lookup(measurements_df, duplicate_ids_df, KEY, "left_semi")
        .groupBy(KEY, start_day(col("startTime")).alias("date"), digest.alias("digest"))
        .count()
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_variants"),
            # Dates have low cardinality, so the set stays small. The struct preserves the null date.
            array_size(collect_set(struct("date"))).cast("long").alias("n_dates"),
        )
    )


def detect_delivery_changes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Classify each ID in ``batch_df`` as ``new``, ``unchanged`` or ``changed``, and flag date changes.

    The inputs are unioned and aggregated by version, then by date, then by ID. Joining them
    directly would cause a many-to-many row explosion for heavily duplicated IDs.
    """
    resent_df = batch_df.filter(col(KEY).isNotNull()).select(KEY, *VERSION_FIELDS)
    resent_ids_df = materialize(resent_df.select(KEY).distinct(), "resent-ids")
    matched_df = join_lookup(
        existing_df.select(KEY, *VERSION_FIELDS), resent_ids_df, KEY, "left_semi"
    )
    combined_df = resent_df.withColumn("is_resent", lit(True)).union(
        matched_df.withColumn("is_resent", lit(False))
    )

    count_aggs = [F.sum(name).alias(name) for name in ("n_resent", "n_held")]
    is_batch_only = col("n_held") == 0
    by_version_df = combined_df.groupBy(KEY, *VERSION_FIELDS).agg(
        count_if("is_resent").alias("n_resent"),
        count_if(~col("is_resent")).alias("n_held"),
    )
    by_date_df = by_version_df.groupBy(KEY, start_day(col("startTime"))).agg(
        *count_aggs, bool_or(is_batch_only).alias("differs")
    )
    by_id_df = by_date_df.groupBy(KEY).agg(
        *count_aggs,
        bool_or("differs").alias("differs"),
        bool_or(is_batch_only).alias("new_day"),
    )
    status = (
        when(is_batch_only, "new")
        .when(col("differs"), "changed")
        .otherwise("unchanged")
    )
    date_changed = col("new_day") & ~is_batch_only
    return by_id_df.select(
        KEY,
        status.alias("status"),
        date_changed.alias("moves_day"),
        "n_resent",
        "n_held",
    )
