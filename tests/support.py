"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forcelake.storage import create_local_df

MEASUREMENT_COLUMNS = (
    "measurement_id long, startTime string, exercise_type string, year long, user_id long, muscle string, "
    "side string, weight_kg double, device struct<serial: string, model: string, firmware: string>, "
    "sample_rate_hz long, samples array<long>, retest_of long, note string, received_at timestamp"
)


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_measurement(
    measurement_id: int | None = 1,
    start: str | None = "2019-03-04T10:00:00+01:00",
    **fields,
) -> dict:
    """Build a measurement record from default values and optional field overrides."""
    return {
        "measurement_id": measurement_id,
        "startTime": start,
        "exercise_type": "METER",
        "year": 2019,
        **fields,
    }


def make_measurements_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    schema = StructType.fromDDL(MEASUREMENT_COLUMNS)
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def write_lines(path: Path, lines: Iterable[str | Mapping | list]) -> None:
    """Write one item per line: strings verbatim, everything else serialized as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        ),
        "utf-8",
    )


def write_log(
    store: Path, run_id: str, log_type: str, content: bytes, application: str = "app"
) -> None:
    path = (
        store
        / f"logs/applications/{application}/jobs/{run_id}/SPARK_DRIVER/{log_type}.gz"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each non-hidden Parquet file under ``directory`` to its modification time in nanoseconds."""
    root = Path(str(directory).removeprefix("file:"))
    mtimes = {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }
    return {
        name: mtime
        for name, mtime in mtimes.items()
        if not any(part[0] in "_." for part in name.split("/"))
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in collect_sorted_rows(df, column)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    """Build a nulls-first sort key. Floats are rounded and compared last so rounding errors don't reorder rows."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, _to_sortable(value))
        for value in row
    ]
    return exact_keys + [
        (
            (1, float(f"{value:.7g}") if abs(value) > 1e-9 else 0)
            if isinstance(value, float)
            else (0,)
        )
        for value in row
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
