"""Restore the ``measurement_id`` dropped by the main job by matching dataset rows to the available raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from forcelake.functions.digests import row_digest
from forcelake.operators.columns import has_column, require_columns
from forcelake.operators.joins import can_broadcast, join_lookup
from forcelake.plans.transform import ADDED_COLUMNS, KEY, clean_measurements
from forcelake.schemas import (
    merge_schemas,
    conform_to_schema,
    quoted,
    make_unique_column_name,
)
from forcelake.sinks.table import PartitionedTable
from forcelake.storage import materialize

N_CANDIDATES = "n_candidates"


def restore_ids(dataset: PartitionedTable, records: DataFrame) -> None:
    """Add ``measurement_id`` and ``n_candidates`` to every row of the dataset, leaving other columns unchanged.

    A row matches any of the raw ``records`` that passes the transform's filters and equals it (null-safe) in all source
    fields, including nested ones, except the id and year. ``n_candidates`` is the number of distinct matching ids.
    The id is set if there is exactly one candidate and is null otherwise. Existing ids are preserved.

    The join key is a SHA-256 digest of those fields, so only the records' digests and ids are shuffled. The dataset is
    not shuffled as long as these can be broadcast. Safe to rerun after an interrupted or completed run.
    """
    require_columns(records, [KEY])
    dataset.recover()
    existing = dataset.read()
    raw = clean_measurements(records)
    merged_schema = merge_schemas(existing.schema, lambda: existing, raw)
    ignored = {KEY, N_CANDIDATES, "year", *ADDED_COLUMNS}
    match_schema = StructType(
        [
            field
            for field in merged_schema
            if has_column(raw, field.name) and field.name.lower() not in ignored
        ]
    )

    digest_col = make_unique_column_name(existing, "digest")
    match_col = make_unique_column_name(existing, "match")
    raw_with_ids = conform_to_schema(raw, merged_schema).filter(col(KEY).isNotNull())
    candidates = raw_with_ids.groupBy(
        row_digest(raw_with_ids, match_schema).alias(digest_col)
    ).agg(
        struct(count_distinct(KEY).alias("count"), F.min(KEY).alias("id")).alias(
            match_col
        )
    )
    candidates = materialize(candidates, "candidates")
    n_digests = candidates.count()

    matched = join_lookup(
        existing.withColumn(digest_col, row_digest(existing, match_schema)),
        candidates,
        digest_col,
        "left",
        n_digests,
    )
    restored_id = when(col(match_col)["count"] == 1, col(match_col)["id"])
    if has_column(existing, KEY):
        restored_id = coalesce(
            col(KEY).cast(raw_with_ids.select(KEY).schema[0].dataType), restored_id
        )
    restored = matched.select(*map(quoted, existing.columns), match_col).withColumns(
        {KEY: restored_id, N_CANDIDATES: zeroifnull(col(match_col)["count"])}
    )
    dataset.rewrite(
        restored.drop(match_col),
        dataset.folders(),
        gather=not can_broadcast(dataset.spark, n_digests),
    )
    dataset.adopt(restored.drop(match_col).schema)
