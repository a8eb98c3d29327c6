"""Atomic dataset publishing, so readers always see one complete, validated version.

Each load writes to its own directory under ``versions``. The live version is determined by a commit log of immutable
files, ``actions/<number>.json``, each written after the data. An interrupted or rejected load is therefore invisible to
readers, and a rollback moves no data. Old versions are never deleted. If two writers start from the same log entry,
the second to commit raises ``CommitConflictError`` and leaves the live version unchanged.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forcelake import storage
from forcelake.plans.transform import transform_measurements
from forcelake.sinks.journal import CommitLog
from forcelake.sinks.layout import ONE_FILE
from forcelake.sinks.table import PartitionedTable


@dataclass(frozen=True)
class ReleaseResult:
    """The outcome of a load or rollback. ``history`` lists the rollback targets, followed by the live version."""

    number: int
    outcome: str
    n_loaded: int | None
    history: list[int]
    # Maps version number to directory name. Versions without an entry use their number as the name.
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def live_version(self) -> int | None:
        return self.history[-1] if self.history else None


class VersionedDataset:
    """A versioned dataset that stores all its state in ``folder``, so any session can read, load or roll back."""

    def __init__(
        self, spark: SparkSession, folder: str, row_limit: int | None = ONE_FILE
    ):
        self.spark = spark
        self.folder = folder
        self.row_limit = row_limit
        self._actions = CommitLog(spark, storage.join_path(folder, "actions"))

    def last_action(self) -> ReleaseResult:
        """Return the latest commit log entry, ignoring partially written entries."""
        _, entry = self._actions.latest()
        return ReleaseResult(**entry) if entry else ReleaseResult(0, "empty", None, [])

    def read(self) -> DataFrame:
        """Read a snapshot of the live version. Versions published later don't affect the result."""
        last = self.last_action()
        if not last.history:
            raise FileNotFoundError(f"No version has been published in {self.folder}.")
        return self._live_table(last).read()

    def load(self, records: DataFrame, min_row_ratio: float = 0.5) -> ReleaseResult:
        """Write the transformed records as a new version, and publish it if it passes a row count check.

        The version is read back and rejected if it is empty or has less than ``min_row_ratio`` of the live row count.
        """
        last = self.last_action()
        number = last.number + 1
        version_dir = f"{number}-{uuid.uuid4().hex}"
        self._table(version_dir).overwrite(transform_measurements(records))
        n_loaded = self._table(version_dir).read().count()
        n_live = self._live_table(last).read().count() if last.history else 0
        if n_loaded == 0 or n_loaded < min_row_ratio * n_live:
            return self._record(
                ReleaseResult(number, "rejected", n_loaded, last.history, last.folders)
            )
        version_dirs = {**last.folders, str(number): version_dir}
        return self._record(
            ReleaseResult(
                number, "published", n_loaded, [*last.history, number], version_dirs
            )
        )

    def roll_back(self) -> ReleaseResult:
        """Roll back to the previous live version, or record a ``refused`` outcome if there is none."""
        last = self.last_action()
        if len(last.history) < 2:
            return self._record(
                ReleaseResult(
                    last.number + 1, "refused", None, last.history, last.folders
                )
            )
        return self._record(
            ReleaseResult(
                last.number + 1, "rolled_back", None, last.history[:-1], last.folders
            )
        )

    def _table(self, version_dir: str) -> PartitionedTable:
        path = storage.join_path(self.folder, "versions", version_dir)
        return PartitionedTable(self.spark, path, row_limit=self.row_limit)

    def _live_table(self, action: ReleaseResult) -> PartitionedTable:
        number = str(action.live_version)
        return self._table(action.folders.get(number, number))

    def _record(self, action: ReleaseResult) -> ReleaseResult:
        self._actions.commit(action.number, asdict(action))
        return action
