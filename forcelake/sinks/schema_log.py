"""Track a table's schema history so that type changes don't require rewriting files.

The Parquet reader can't read an integer as a float or a string. When a load changes a type, the existing files are
assigned to a schema version: they are read with their original schema and then cast. Spark includes the write ID
in every output file name, so a version stores one ID per earlier load, regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from forcelake.schemas import has_type_changes, conform_to_schema
from forcelake.storage import decoded


def _extract_write_id(file: Column) -> Column:
    """Extract the UUID from ``part-00003-<uuid>.c000.snappy.parquet``, or the same name segment for non-Spark files."""
    return substring_index(
        substring_index(substring_index(file, "/", -1), ".", 1), "-", -5
    )


@dataclass(frozen=True)
class SchemaVersion:
    schema: StructType
    writes: list[str]


@dataclass(frozen=True)
class SchemaHistory:
    """The ``current`` schema and its ``earlier`` versions. Files not in an earlier version have the current types."""

    current: StructType
    earlier: tuple[SchemaVersion, ...] = ()

    @classmethod
    def from_json(cls, entry: dict) -> SchemaHistory:
        versions = (
            SchemaVersion(StructType.fromJson(version["schema"]), version["writes"])
            for version in entry["earlier"]
        )
        return cls(StructType.fromJson(entry["schema"]), tuple(versions))

    def to_json(self) -> dict:
        versions = [
            {"schema": version.schema.jsonValue(), "writes": version.writes}
            for version in self.earlier
        ]
        return {"schema": self.current.toNullable().jsonValue(), "earlier": versions}

    def changed_to(
        self, schema: StructType, list_files: Callable[[], DataFrame]
    ) -> SchemaHistory:
        """Return a history with ``schema`` as current. Each ``file`` in the table is listed only on a type change."""
        if not has_type_changes(self.current, schema):
            return SchemaHistory(schema, self.earlier)
        write_ids = {
            row[0]
            for row in list_files()
            .select(_extract_write_id(col("file")))
            .distinct()
            .collect()
        }
        versions = [
            SchemaVersion(
                version.schema, sorted(write_ids.intersection(version.writes))
            )
            for version in self.earlier
        ]
        versions.append(
            SchemaVersion(
                self.current,
                sorted(write_ids.difference(*[version.writes for version in versions])),
            )
        )
        return SchemaHistory(
            schema, tuple(version for version in versions if version.writes)
        )

    def is_outdated(self, file: Column) -> Column:
        return _extract_write_id(file).isin(
            [write_id for version in self.earlier for write_id in version.writes]
        )

    def read(self, scan: Callable[[StructType], DataFrame]) -> DataFrame:
        """Read all rows, conformed to the current schema. ``scan`` reads all files with a given schema.

        Spark pushes file name filters down to the file listing, so each file is opened by only one scan.
        """

        def read_matching_files(
            schema: StructType, file_filter: Callable[[Column], Column]
        ) -> DataFrame:
            df = scan(schema)
            file_name = decoded(df.metadataColumn("_metadata")["file_name"])
            return conform_to_schema(df.filter(file_filter(file_name)), self.current)

        if not self.earlier:
            return conform_to_schema(scan(self.current), self.current)
        version_dfs = [
            read_matching_files(
                version.schema, SchemaHistory(self.current, (version,)).is_outdated
            )
            for version in self.earlier
        ]
        return reduce(
            DataFrame.union,
            version_dfs,
            read_matching_files(self.current, lambda file: ~self.is_outdated(file)),
        )
