"""Individual steps of the main transform. None of them requires a shuffle or a Python worker."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import IntegralType

from forcelake.functions.dates import start_day, start_year, whole_number
from forcelake.schemas import field_type, quoted

# ``monotonically_increasing_id`` stores the row counter in this many low bits, with the partition ID above them.
ROW_ID_BITS = 33


def has_column(df: DataFrame, name: str) -> bool:
    return field_type(df.schema, name) is not None


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if not has_column(df, name)]
    if missing:
        raise ValueError(
            f"The input lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}."
        )


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column if it exists. Raise on a name collision, where Spark would silently create a duplicate."""
    if (
        old_name.lower() != new_name.lower()
        and has_column(df, old_name)
        and has_column(df, new_name)
    ):
        raise ValueError(
            f"The input has both {old_name} and {new_name}; drop one of them."
        )
    return df.withColumnRenamed(old_name, new_name)


def with_day_columns(df: DataFrame, start_time_column: str) -> DataFrame:
    """Add or replace ``date`` and ``year``, the dataset's partition keys, from a start time."""
    start_time = col(quoted(start_time_column)).cast("string")
    return df.withColumns(
        {"date": start_day(start_time), "year": start_year(start_time)}
    )


def assign_row_ids(df: DataFrame, id_column: str, first_id: int = 0) -> DataFrame:
    """Add unique, increasing 64-bit IDs of at least ``first_id``, with gaps.

    IDs depend on the input partitioning, so they vary between runs. Filter first: Spark can't push a
    filter past this step. For consecutive, deterministic numbers see ``numbering.add_row_numbers``.
    """
    return df.withColumn(
        id_column, monotonically_increasing_id() + lit(first_id).cast("long")
    )


def year_at_least(year: Column, min_year: int) -> Column:
    """Return whether a year string is at least ``min_year``. Compares as a double, since it may overflow a long."""
    return whole_number(year, "double") >= min_year


def filter_min_year(df: DataFrame, year_column: str, min_year: int) -> DataFrame:
    """Keep the rows whose year, an integer or integer string, is at least ``min_year``."""
    year = col(quoted(year_column))
    if isinstance(field_type(df.schema, year_column), IntegralType):
        return df.filter(year >= min_year)
    return df.filter(year_at_least(year.cast("string"), min_year))


def append_attributes(df: DataFrame) -> DataFrame:
    """Add the two constant attribute columns that downstream consumers expect."""
    return df.withColumns({"attr0": lit(0).cast("long"), "attr1": lit(True)})
