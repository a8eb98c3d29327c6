"""A partitioned Parquet table that supports overwrites, appends and partition rewrites.

Any Parquet reader can read it, except between a type change and :meth:`PartitionedTable.unify_types`.
Hidden metadata and staging paths are stored alongside the data:

``_schemas/<number>.json``
    The merged schema of all loads, and which loads used other types; see ``sinks.schema_log``.
``_pending.json``
    The operation in progress. The next writer rolls back a pending append or completes a pending commit.
``_rewrite/rows``, ``_rewrite/added``
    Staged data for that commit: replacement rows for partitions, and files to add. Both are otherwise empty.
``_next_id.json``
    The first unreserved row id, so that a new load can find it without a table scan.
``_loads/<id>``
    One marker per completed load, which makes loads idempotent.

Files are only replaced through Spark's own overwrite modes. Only one writer may run at a
time, and concurrent readers can see a partial write.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, substring_index
from pyspark.sql.types import DateType, IntegralType, StructType

from forcelake import storage
from forcelake.schemas import merge_schemas, conform_to_schema
from forcelake.session import batched_listing, sql_settings
from forcelake.sinks.journal import CommitLog
from forcelake.sinks.layout import (
    DAY_KEYS,
    ROW_LIMIT,
    WRITE_SETTINGS,
    gather_by_keys,
    get_rewrite_settings,
)
from forcelake.sinks.schema_log import SchemaHistory

LOAD_COLUMN = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_JOBS = 16


class PartitionedTable:
    """The partitioned Parquet table at ``path``. ``row_limit`` controls the file layout; see ``sinks.layout``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = DAY_KEYS,
        row_limit: int | None = ROW_LIMIT,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.partition_by = tuple(partition_by)
        self.row_limit = row_limit
        self._entry = partial(storage.join_path, self.path)
        self._schema_log = CommitLog(spark, self._entry("_schemas"))

    def schema(self) -> StructType | None:
        """Return the current schema, or ``None`` if the table has never been written."""
        history = self._schemas()
        return None if history is None else history.current

    def folders(self) -> list[str]:
        """List the partition folders relative to the table path, such as ``year=2019/date=2019-03-04``."""
        return self._paths_below(self.path)

    def folder(self) -> Column:
        """Return each row's partition folder. Partition keys must be integers or dates, which need no escaping."""
        values = [
            coalesce(col(key).cast("string"), lit(NULL_PARTITION))
            for key in self.partition_by
        ]
        return format_string(
            "/".join(f"{key}=%s" for key in self.partition_by), *values
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition folders for the rows in ``df``."""
        keys_df = df.select(*self.partition_by)
        if not all(
            isinstance(field.dataType, (IntegralType, DateType))
            for field in keys_df.schema
        ):
            raise TypeError(
                f"Only tables partitioned by integers and dates can be rewritten, not {keys_df.dtypes}."
            )
        return sorted(
            row[0] for row in keys_df.distinct().select(self.folder()).collect()
        )

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partition folders without listing files in the others."""
        history = self._schemas()
        if history is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if folders is None:
            paths = [self.path]
        else:
            requested = set(folders)
            paths = [
                self._entry(name)
                for name in sorted(requested and requested.intersection(self.folders()))
            ]
        if not paths:
            return storage.create_local_df(self.spark, [], history.current)

        def scan(schema: StructType) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            return reader.parquet(*map(storage.escape_glob, paths))

        with batched_listing(self.spark):
            return history.read(scan)

    def files(self) -> DataFrame:
        """List the ``folder``, ``file`` and ``n_bytes`` of each data file without opening it."""
        with batched_listing(self.spark):
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files_df = reader.load(storage.escape_glob(self.path))
        file = storage.relative_file_path(self.spark, self.path)
        folder = substring_index(file, "/", len(self.partition_by))
        return files_df.select(
            folder.alias("folder"), file.alias("file"), col("length").alias("n_bytes")
        )

    def next_id(self, column: str) -> int:
        """Return an id above all used or reserved ids in ``column``. Scans the table only if none are reserved."""
        self.recover()
        reserved = self._read_json("_next_id.json")
        if reserved is not None:
            return reserved[column]
        schema = self.schema()
        max_id = (
            self.read().agg(F.max(column)).first()[0]
            if schema and column in schema.names
            else None
        )
        return 0 if max_id is None else max_id + 1

    def reserve_ids(self, column: str, below: int) -> None:
        """Reserve all ids less than ``below``. Call this before writing rows that use them."""
        storage.write_text(
            self.spark, self._entry("_next_id.json"), json.dumps({column: below})
        )

    def has_load(self, load_id: str) -> bool:
        return storage.exists(self.spark, self._load_marker(load_id))

    def loads(self, prefix: str = "") -> list[str]:
        """List the completed load ids that start with ``prefix``."""
        pattern = storage.join_path(
            storage.escape_glob(self.path), "_loads", quote(prefix, safe="") + "*.done"
        )
        markers = storage.glob_paths(self.spark, pattern)
        return [
            unquote(marker.rpartition("/")[2].removesuffix(".done"))
            for marker in markers
        ]

    def n_loads(self) -> int:
        return len(self.loads())

    def abandoned_folders(self) -> list[str]:
        """List staging folders orphaned by killed writers. Readers ignore them, but they still contain full rows."""
        pattern = storage.join_path(
            storage.escape_glob(self.path), "{.spark-staging-*,_temporary}"
        )
        return storage.glob_paths(self.spark, pattern)

    def gathered(self, df: DataFrame, expands_to: Column | None = None) -> DataFrame:
        """Repartition ``df`` for writing to this table, counting each row as ``expands_to`` rows if given."""
        return gather_by_keys(df, self.partition_by, self.row_limit, expands_to)

    def mark_loaded(self, load_id: str) -> None:
        storage.write_text(self.spark, self._load_marker(load_id), "")

    def overwrite(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the whole table, regardless of the session's overwrite mode or any interrupted run.

        Pass ``gather=False`` if the rows are already clustered by partition.
        """
        self._write(df, "overwrite", gather, partitionOverwriteMode="static")
        self._log(SchemaHistory(df.schema))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Rerun it if interrupted."""
        self._write(self.fit(df), "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` exactly once, even if the load is interrupted or retried.

        Rows are tagged with a ``load_id`` column so that those from an interrupted attempt can be identified.
        """
        self.recover()
        if self.has_load(load_id):
            return
        conformed_df = self.fit(df.withColumn(LOAD_COLUMN, lit(load_id)))
        self._set_pending({"append": load_id})
        self._write(conformed_df, "append")
        self._finish(load_id)

    def add(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Adds all rows, or none if interrupted before they are staged."""
        df = self.fit(df)
        self.commit(df.schema, added=df)

    def rewrite(
        self,
        df: DataFrame,
        folders: Sequence[str],
        load_id: str | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Replace the contents of ``folders`` with ``df``, using :meth:`save_aside` and :meth:`commit`."""
        if folders:
            self.save_aside(df)
        self.commit(df.schema, folders, load_id=load_id, gather=gather)

    def save_aside(self, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Stage the replacement rows for the next :meth:`commit` and return a DataFrame over the staged copy.

        Spark deletes a folder before overwriting it, so staging lets the rows be derived from the table itself.
        In that case, call :meth:`recover` before reading the table. Each DataFrame is computed in a separate job.
        """
        with sql_settings(df.sparkSession, get_rewrite_settings(df.sparkSession)):
            df.write.mode("overwrite").parquet(self._entry("_rewrite", "rows"))
            for extra_df in extra_dfs:
                extra_df.write.mode("append").parquet(self._entry("_rewrite", "rows"))
        return self._saved_rows(df.schema)

    def commit(
        self,
        schema: StructType,
        replaced_folders: Sequence[str] = (),
        *,
        added: DataFrame | None = None,
        load_id: str | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite ``replaced_folders`` with the staged rows and append ``added``, in one recoverable step.

        Added rows are written once, without a shuffle, and their files are then moved into their partition folders.
        An interruption during staging changes nothing; after that, :meth:`recover` completes the commit. Staged and
        added rows must both match ``schema``, which becomes the table schema. If the staged rows were read from the
        table's files without a shuffle, ``gather=False`` preserves their layout and avoids a shuffle here too.
        """
        n_added = 0
        if added is not None:
            staging = PartitionedTable(
                self.spark,
                self._entry("_rewrite", "added"),
                self.partition_by,
                self.row_limit,
            )
            staging._write(
                added, "overwrite", gather=False, partitionOverwriteMode="static"
            )
            n_added = len(self._staged_files())
        if not replaced_folders and not n_added:
            self._finish(load_id)
            return
        plan = {
            "rewrite": list(replaced_folders),
            "n_added": n_added,
            "schema": schema.jsonValue(),
            "load_id": load_id,
            "gather": gather,
            "row_limit": self.row_limit,
        }
        self._set_pending(plan)
        self._complete_rewrite(plan)

    def fit(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema to accept ``df`` and return ``df`` conformed to it. No data files are rewritten."""
        self.recover()
        current_schema = self.schema()
        schema = (
            df.schema
            if current_schema is None
            else merge_schemas(current_schema, self.read, df)
        )
        self.adopt(schema)
        return conform_to_schema(df, schema)

    def adopt(self, schema: StructType) -> None:
        """Set the table schema. Existing files with other types are left unchanged and cast on read."""
        schema = schema.toNullable()
        history = self._schemas()
        if history is None:
            self._log(SchemaHistory(schema))
        elif history.current != schema:
            self._log(history.changed_to(schema, self.files))

    def unify_types(self) -> list[str]:
        """Rewrite and return the partition folders whose files have outdated types, for readers that can't cast."""
        self.recover()
        history = self._schemas()
        if history is None or not history.earlier:
            return []
        outdated_df = self.files().filter(history.is_outdated(col("file")))
        folders = sorted(
            row.folder for row in outdated_df.select("folder").distinct().collect()
        )
        self.rewrite(self.read(folders), folders, gather=False)
        self._log(SchemaHistory(history.current))
        return folders

    def recover(self) -> None:
        """Complete an interrupted rewrite or roll back an interrupted append."""
        pending = self._read_json("_pending.json")
        if pending is None:
            return
        if "rewrite" in pending:
            self._complete_rewrite(pending)
        elif "append" in pending:
            self._roll_back(pending["append"])

    def clear_saved_rows(self) -> None:
        """Clear the staging folders, including data left by a run that was interrupted before its commit began."""
        has_leftovers = self._staged_files() or storage.exists(
            self.spark, self._entry("_rewrite/added/_temporary")
        )
        for name in ("rows", "added") if has_leftovers else ("rows",):
            if storage.exists(self.spark, self._entry("_rewrite", name)):
                self.spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(
                    self._entry("_rewrite", name)
                )

    def _roll_back(self, load_id: str) -> None:
        if self.has_load(load_id):
            self._finish(None)
            return
        # A killed job leaves committed task output that the next append would publish. Publish it now to roll it back.
        self._save(self.read([]), "append")
        is_failed_load = col(LOAD_COLUMN).eqNullSafe(load_id)
        folders = self.folders_of(self.read().filter(is_failed_load))
        self.rewrite(self.read(folders).filter(~is_failed_load), folders, gather=False)

    def _complete_rewrite(self, plan: dict) -> None:
        schema = StructType.fromJson(plan["schema"])
        self.adopt(schema)
        n_added = plan.get("n_added", 0)
        staged_files = self._staged_files() if n_added else []
        # Staged files are moved last, so if any is missing, the overwrite has finished and must not be repeated.
        if plan["rewrite"] and len(staged_files) == n_added:
            self._replace_folders(plan, schema)
        if staged_files:
            storage.move_files(
                self.spark, self._entry("_rewrite", "added"), self.path, staged_files
            )
        self._finish(plan["load_id"])
        self.clear_saved_rows()

    def _replace_folders(self, plan: dict, schema: StructType) -> None:
        staged_df = self._saved_rows(schema)
        target = PartitionedTable(
            self.spark,
            self.path,
            self.partition_by,
            plan.get("row_limit", self.row_limit),
        )
        target._write(
            staged_df, "overwrite", plan["gather"], partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions that receive no rows, so overwrite those with an empty Parquet file.
        empty_df = storage.create_local_df(self.spark, [], schema).drop(
            *self.partition_by
        )
        to_truncate = sorted(
            set(plan["rewrite"]).difference(self.folders_of(staged_df))
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            list(
                pool.map(
                    lambda folder: empty_df.write.mode("overwrite").parquet(
                        self._entry(folder)
                    ),
                    to_truncate,
                )
            )

    def _saved_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            storage.escape_glob(self._entry("_rewrite", "rows"))
        )

    def _staged_files(self) -> list[str]:
        return self._paths_below(self._entry("_rewrite", "added"), "part-*")

    def _paths_below(self, root: str, *patterns: str) -> list[str]:
        segments = [*[f"{key}=*" for key in self.partition_by], *patterns]
        paths = storage.glob_paths(
            self.spark, storage.join_path(storage.escape_glob(root), *segments)
        )
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def _write(
        self, df: DataFrame, mode: str, gather: bool = True, **options: str
    ) -> None:
        options["maxRecordsPerFile"] = str(self.row_limit or 0)
        with sql_settings(
            df.sparkSession,
            WRITE_SETTINGS if gather else get_rewrite_settings(df.sparkSession),
        ):
            self._save(self.gathered(df) if gather else df, mode, **options)

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.mode(mode).options(**options).partitionBy(*self.partition_by).parquet(
            self.path
        )

    def _finish(self, load_id: str | None) -> None:
        if load_id is not None:
            self.mark_loaded(load_id)
        self._set_pending({})

    def _load_marker(self, load_id: str) -> str:
        return self._entry("_loads", quote(load_id, safe="") + ".done")

    def _set_pending(self, plan: dict) -> None:
        storage.write_text(self.spark, self._entry("_pending.json"), json.dumps(plan))

    def _schemas(self) -> SchemaHistory | None:
        """Load the schema history from the log, falling back to the legacy schema file and then the data files."""
        _, entry = self._schema_log.latest()
        if entry:
            return SchemaHistory.from_json(entry)
        if legacy_schema := self._read_json("_schema.json"):
            return SchemaHistory(StructType.fromJson(legacy_schema))
        if not self.folders():
            return None
        with batched_listing(self.spark):
            return SchemaHistory(
                self.spark.read.option("mergeSchema", True)
                .parquet(storage.escape_glob(self.path))
                .schema
            )

    def _log(self, history: SchemaHistory) -> None:
        self._schema_log.append(history.to_json())

    def _read_json(self, name: str) -> dict | None:
        return storage.read_json(self.spark, self._entry(name))
