"""A multi-writer dataset with optimistic concurrency control, coordinated only through its directory.

Each load stages its rows in its own directory, ``loads/load_token=T/year=Y/date=D``, invisible to readers. It then
commits by creating the next entry in ``versions``, which lists the loads in that version. An entry can be created only
once, so exactly one of two commits from the same base version succeeds. No locks are used, and an interrupted writer
leaves only an unreferenced directory.

Files are immutable. A *part* is one date partition of one load. A commit can replace old parts with new ones, which is
how date overwrites and ``plans.shared_upkeep`` work. Earlier versions stay readable while their directories exist.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, substring_index
from pyspark.sql.types import StructType

from forcelake import storage
from forcelake.plans.dataset import transform_with_ids
from forcelake.schemas import (
    merge_schemas,
    conform_to_schema,
    get_conformed_columns,
    make_unique_column_name,
)
from forcelake.session import batched_listing
from forcelake.sinks.journal import CommitConflictError, CommitLog
from forcelake.sinks.layout import DAY_KEYS, ROW_LIMIT
from forcelake.sinks.table import PartitionedTable

MAX_ATTEMPTS = 20


class StaleWriteError(CommitConflictError):
    """Another writer has replaced rows that a staged write was computed from, so the write must be recomputed."""


def load_of(path: str) -> str:
    return path.partition("/")[0]


def get_part_day(part: str) -> str:
    return part.partition("/")[2]


@dataclass(frozen=True)
class Version:
    """A dataset snapshot. ``loads`` lists its directories, grouped by the schema they were written with.

    A load is listed by its root directory until some of its parts are replaced, and then by its remaining parts.
    """

    number: int
    schema: dict | None
    loads: dict[str, list[str]]
    names: list[str]

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def paths(self) -> set[str]:
        return {path for paths in self.loads.values() for path in paths}

    def only(self, parts: Iterable[str]) -> Version:
        """Return this version pruned to ``parts``, so that reading it skips file listing for all other parts."""
        schema_by_load = {
            load_of(path): schema_ddl
            for schema_ddl, paths in self.loads.items()
            for path in paths
        }
        loads: dict[str, list[str]] = {}
        for part in parts:
            loads.setdefault(schema_by_load[load_of(part)], []).append(part)
        return replace(self, loads=loads)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write and the base version it started from.

    On commit, it replaces the parts in ``computed_from`` or, with ``replaces_days``, all parts for the dates it covers.
    """

    base: Version
    folder: str
    name: str | None = None
    computed_from: frozenset[str] = frozenset()
    replaces_days: bool = False


_EMPTY_VERSION = Version(0, None, {}, [])


class SharedDataset:
    """A dataset that stores all its state in ``folder``, so each writer and reader can use its own session."""

    def __init__(
        self, spark: SparkSession, folder: str, row_limit: int | None = ROW_LIMIT
    ):
        self.spark, self.row_limit = spark, row_limit
        self._loads = storage.qualify_path(spark, storage.join_path(folder, "loads"))
        self._versions = CommitLog(spark, storage.join_path(folder, "versions"))
        self._id_claims = CommitLog(spark, storage.join_path(folder, "id_claims"))

    def live_version(self) -> Version:
        _, entry = self._versions.latest()
        return Version(**entry) if entry else _EMPTY_VERSION

    def version(self, number: int) -> Version:
        """Look up a version by number, for time travel reads."""
        entry = self._versions.entry(number)
        if number and not entry:
            raise FileNotFoundError(f"There is no version {number} of {self._loads}.")
        return Version(**entry) if entry else _EMPTY_VERSION

    def read(
        self, version: Version | None = None, part_column: str | None = None
    ) -> DataFrame:
        """Read a snapshot of ``version`` (the live version by default). Later commits don't affect the result."""
        version = version or self.live_version()
        if version.schema is None:
            raise FileNotFoundError(f"No load in {self._loads} has been committed.")
        schema = version.columns
        if not version.loads:
            return storage.create_local_df(
                self.spark,
                [],
                schema.add(part_column, "string") if part_column else schema,
            )
        return reduce(
            DataFrame.union,
            [
                self._scan(paths, schema, part_column)
                for paths in version.loads.values()
            ],
        )

    def parts_holding(
        self, version: Version, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the parts containing rows that pass ``filter_fn``, reading only the columns and dates it needs."""
        part_column = make_unique_column_name(self.read(version.only([])), "part")
        return sorted(
            row[0]
            for row in filter_fn(self.read(version, part_column))
            .select(part_column)
            .distinct()
            .collect()
        )

    def part_sizes(self, version: Version) -> dict[str, int]:
        """Return the size of each part in bytes, using only the file listing."""
        if not version.loads:
            return {}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        with batched_listing(self.spark):
            files = reader.load(self._located(sorted(version.paths)))
        part = substring_index(
            storage.relative_file_path(self.spark, self._loads), "/", 1 + len(DAY_KEYS)
        )
        return dict(sorted(files.groupBy(part).sum("length").collect()))

    def unused_folders(self) -> list[str]:
        """Return the directories not referenced by the live version: replaced parts and uncommitted loads.

        Delete them only when no writer is running and earlier versions are no longer needed.
        """
        paths = self.live_version().paths
        live_loads, unused = set(map(load_of, paths)), []
        for load_path in storage.glob_paths(
            self.spark, storage.join_path(storage.escape_glob(self._loads), "*=*")
        ):
            if (load := load_path.rpartition("/")[2]) not in paths:
                unused += (
                    [part for part in self._parts(load) if part not in paths]
                    if load in live_loads
                    else [load]
                )
        return [storage.join_path(self._loads, path) for path in sorted(unused)]

    def write(
        self, records: DataFrame, name: str | None = None, *, replace_days: bool = False
    ) -> StagedWrite:
        """Transform and stage ``records`` without exposing them to readers. Each ``name`` is committed at most once.

        With ``replace_days``, the write overwrites everything in the date partitions it covers, as of commit time.
        """
        base = self.live_version()
        df = transform_with_ids(records, self._claim_ids)
        return StagedWrite(base, self._new_load(df), name, replaces_days=replace_days)

    def rewrite(
        self, base: Version, parts: Iterable[str], df: DataFrame, *, gather: bool = True
    ) -> StagedWrite:
        """Stage ``df``, which may cover any dates, to replace ``parts``. ``gather=False`` skips repartitioning."""
        return StagedWrite(
            base,
            self._new_load(conform_to_schema(df, base.columns), gather),
            computed_from=frozenset(parts),
        )

    def commit(self, staged: StagedWrite) -> Version:
        """Commit a staged write as the next version, or raise `CommitConflictError` if its base is no longer live."""
        base = staged.base
        df = self._table(staged.folder).read()
        if staged.name in base.names or staged.folder in base.paths:
            return base
        schema = df.schema.toNullable()
        schema_ddl = df.schema.toNullable().toDDL()
        if base.schema is not None:
            schema = merge_schemas(base.columns, lambda: self.read(base), df)
        loads = self._remaining(staged)
        loads[schema_ddl] = [*loads.get(schema_ddl, []), staged.folder]
        names = base.names if staged.name is None else [*base.names, staged.name]
        version = Version(base.number + 1, schema.jsonValue(), loads, names)
        self._versions.commit(version.number, asdict(version))
        return version

    def rebase(self, staged: StagedWrite) -> StagedWrite:
        """Rebase a staged write onto the live version for a retry. Its ids are reserved, so no data is rewritten.

        A committed write is rebased onto its own version, so a retry is a no-op even if its rows were later rewritten.
        """
        live = self.live_version()
        prior_versions = map(self.version, range(staged.base.number, live.number))
        return replace(
            staged,
            base=next(
                (
                    version
                    for version in prior_versions
                    if staged.folder in version.paths
                ),
                live,
            ),
        )

    def commit_on_live(
        self, staged: StagedWrite, max_attempts: int = MAX_ATTEMPTS
    ) -> Version:
        """Commit a staged write, rebasing and retrying on conflict. A `StaleWriteError` is not retried."""
        for attempt in count(1):
            try:
                return self.commit(staged)
            except CommitConflictError as conflict:
                if attempt >= max_attempts or isinstance(conflict, StaleWriteError):
                    raise
                staged = self.rebase(staged)

    def append(
        self,
        records: DataFrame,
        name: str | None = None,
        max_attempts: int = MAX_ATTEMPTS,
        *,
        replace_days: bool = False,
    ) -> Version:
        """Stage and commit ``records``, retrying on conflict. Passing a ``name`` makes the load idempotent."""
        if name in (live := self.live_version()).names:
            return live
        return self.commit_on_live(
            self.write(records, name, replace_days=replace_days), max_attempts
        )

    def _new_load(self, df: DataFrame, gather: bool = True) -> str:
        # Spark can scan several partitioned directories together only if they use key=value partition naming too.
        load_dir = f"{make_unique_column_name(df, 'load_token')}={uuid.uuid4().hex}"
        self._table(load_dir).overwrite(df, gather=gather)
        return load_dir

    def _remaining(self, staged: StagedWrite) -> dict[str, list[str]]:
        """Return the base version's ``loads``, excluding the parts that the staged write replaces."""
        replaced_days = (
            set(self._table(staged.folder).folders()) if staged.replaces_days else set()
        )
        affected_loads = set(map(load_of, staged.computed_from))
        missing_parts = set(staged.computed_from)
        loads = {}
        for schema_ddl, paths in staged.base.loads.items():
            for path in paths:
                parts = (
                    self._parts(path)
                    if replaced_days or load_of(path) in affected_loads
                    else []
                )
                missing_parts.difference_update(parts)
                retained = [
                    part
                    for part in parts
                    if part not in staged.computed_from
                    and get_part_day(part) not in replaced_days
                ]
                loads.setdefault(schema_ddl, []).extend(
                    [path] if retained == parts else retained
                )
        if missing_parts:
            raise StaleWriteError(
                f"Another writer has replaced {min(missing_parts)} in {self._loads}."
            )
        return {schema_ddl: paths for schema_ddl, paths in loads.items() if paths}

    def _parts(self, path: str) -> list[str]:
        return (
            [path]
            if get_part_day(path)
            else [f"{path}/{day}" for day in self._table(path).folders()]
        )

    def _claim_ids(self, n_ids: int) -> int:
        while True:
            number, last_claim = self._id_claims.latest()
            first_id = last_claim["below"] if last_claim else 0
            try:
                self._id_claims.commit(number + 1, {"below": first_id + n_ids})
            except CommitConflictError:
                continue
            return first_id

    def _table(self, load_dir: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            storage.join_path(self._loads, load_dir),
            row_limit=self.row_limit,
        )

    def _located(self, paths: list[str]) -> list[str]:
        return [
            storage.escape_glob(storage.join_path(self._loads, path)) for path in paths
        ]

    def _scan(
        self, paths: list[str], schema: StructType, part_column: str | None
    ) -> DataFrame:
        """Read paths that share a schema in a single scan, so the query plan doesn't grow with the number of paths."""
        token_column = paths[0].partition("=")[0]
        table = self._table(load_of(paths[0]))
        reader = self.spark.read.schema(
            table.schema().add(token_column, "string")
        ).option("basePath", self._loads)
        with batched_listing(self.spark):
            df = reader.parquet(*self._located(paths))
        part = format_string(f"{token_column}=%s/%s", token_column, table.folder())
        columns = get_conformed_columns(df.drop(token_column), schema)
        return df.select(
            [*columns, part.alias(part_column)] if part_column else columns
        )
