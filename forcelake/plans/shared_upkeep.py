"""Maintenance jobs for a shared dataset that are safe to run alongside concurrent writers and readers.

Each job stages its replacement parts once and swaps them in with one atomic commit. Concurrent loads keep their
rows and only force the job to retry its commit. If a concurrent job has replaced any of the same parts, the job
restarts from the live version. An interrupted job leaves the live version unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from forcelake.functions.dates import parse_date_lenient
from forcelake.operators.joins import can_broadcast, join_lookup
from forcelake.plans.shared_dataset import (
    MAX_ATTEMPTS,
    StagedWrite,
    SharedDataset,
    StaleWriteError,
    Version,
    get_part_day,
)
from forcelake.storage import materialize

SMALL_PART_BYTES = 64 << 20


def _plan_and_commit(
    dataset: SharedDataset, stage_fn: Callable[[Version], StagedWrite | None]
) -> Version:
    """Run ``stage_fn`` against the live version and commit the staged write, if any."""
    for attempt in count(1):
        base = dataset.live_version()
        staged = stage_fn(base) if base.paths else None
        if staged is None:
            return base
        try:
            return dataset.commit_on_live(staged)
        except StaleWriteError:
            if attempt >= MAX_ATTEMPTS:
                raise


def stage_compaction(
    dataset: SharedDataset, base: Version, small_bytes: int = SMALL_PART_BYTES
) -> StagedWrite | None:
    """Stage a merge of the parts under ``small_bytes`` for each date with several. Larger parts are not rewritten."""
    small_by_day = defaultdict(list)
    for part, n_bytes in dataset.part_sizes(base).items():
        if n_bytes < small_bytes:
            small_by_day[get_part_day(part)].append(part)
    parts = [
        part
        for day_parts in small_by_day.values()
        if len(day_parts) > 1
        for part in day_parts
    ]
    return (
        dataset.rewrite(base, parts, dataset.read(base.only(parts))) if parts else None
    )


def compact(dataset: SharedDataset, small_bytes: int = SMALL_PART_BYTES) -> Version:
    """Compact the small files in each date partition without changing any rows."""
    return _plan_and_commit(
        dataset, lambda base: stage_compaction(dataset, base, small_bytes)
    )


def repair_undated(dataset: SharedDataset) -> Version:
    """Move undated rows to the date leniently parsed from their start time. Already dated rows are not rewritten."""
    parsed_date = parse_date_lenient(col("start_time"))

    def stage_repair(base: Version) -> StagedWrite | None:
        parts = dataset.parts_holding(
            base, lambda df: df.filter(col("date").isNull() & parsed_date.isNotNull())
        )
        repaired = (
            dataset.read(base.only(parts))
            .withColumn("date", parsed_date)
            .withColumn("year", year("date"))
        )
        return dataset.rewrite(base, parts, repaired) if parts else None

    return _plan_and_commit(dataset, stage_repair)


def remove_users(dataset: SharedDataset, requests: DataFrame) -> Version:
    """Delete all rows whose ``user_id`` is in ``requests``, even concurrently loaded ones, and return the live version.

    Only the affected parts are rewritten, with no shuffle as long as the user ids can be broadcast. Earlier versions
    still contain the rows, which are physically erased only once the dataset's ``unused_folders`` are deleted.
    """
    requested_users = materialize(
        requests.select("user_id").dropna().distinct(), "users"
    )
    n_users, all_removed = requested_users.count(), False

    def stage_removal(base: Version) -> StagedWrite | None:
        nonlocal all_removed
        users = requested_users.select(
            col("user_id").try_cast(base.columns["user_id"].dataType).alias("user_id")
        )
        parts = dataset.parts_holding(
            base, lambda df: join_lookup(df, users, "user_id", "left_semi", n_users)
        )
        if all_removed := not parts:
            return None
        remaining = join_lookup(
            dataset.read(base.only(parts)), users, "user_id", "left_anti", n_users
        )
        return dataset.rewrite(
            base, parts, remaining, gather=not can_broadcast(dataset.spark, n_users)
        )

    for _ in range(MAX_ATTEMPTS):
        version = _plan_and_commit(dataset, stage_removal)
        if all_removed or not version.paths:
            return version
    raise RuntimeError(
        "Other writers keep loading rows of these users. Take them out of the deliveries first."
    )
