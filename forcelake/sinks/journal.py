"""A commit log stored as a directory of versioned, write-once JSON entries."""

from __future__ import annotations

import json
from itertools import count

from pyspark.sql import SparkSession

from forcelake import storage


class CommitConflictError(RuntimeError):
    """Raised when a concurrent writer has committed since this writer read its base state. Nothing was changed."""


class CommitLog:
    """A commit log stored in ``folder``. Each entry is a full snapshot, so readers only need the latest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its entry, or ``(0, None)`` if the log is empty."""
        return self._newest("[0-9]*.json")

    def entry(self, version: int) -> dict | None:
        return self._newest(f"{version:09d}*.json")[1]

    def _newest(self, filename_glob: str) -> tuple[int, dict | None]:
        pattern = storage.join_path(storage.escape_glob(self.folder), filename_glob)
        for path in sorted(storage.glob_paths(self.spark, pattern), reverse=True):
            if (entry := storage.read_json(self.spark, path)) is not None:
                return int(path.rpartition("/")[2].partition(".")[0]), entry
        return 0, None

    def append(self, entry: dict) -> None:
        """Commit ``entry`` as the next version. Assumes a single writer."""
        self.commit(self.latest()[0] + 1, entry)

    def commit(self, version: int, entry: dict) -> None:
        """Commit ``entry`` as ``version``. Only one writer succeeds; the others get a `CommitConflictError`."""
        for attempt in count():
            # A truncated file is not a valid entry. It is left in place, and all writers retry with the same next name.
            path = storage.join_path(
                self.folder, f"{version:09d}{f'.{attempt}' if attempt else ''}.json"
            )
            if storage.create_once(self.spark, path, json.dumps(entry)):
                return
            if storage.read_json(self.spark, path) is not None:
                raise CommitConflictError(
                    f"Another writer has committed number {version} in {self.folder}."
                )
