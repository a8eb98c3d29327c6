"""Compute exact statistics for multiple columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampType,
)

from forcelake.storage import create_local_df


def get_scalar_columns(df: DataFrame) -> list[str]:
    """The columns that hold one value, and the fields of structs as ``device.serial``. Lists are left out."""
    column_names = []
    for name, dtype in df.dtypes:
        if dtype.startswith("struct"):
            column_names += [
                f"{name}.{field}"
                for field in get_scalar_columns(df.select(f"{name}.*"))
            ]
        elif not dtype.startswith(("array", "map")):
            column_names.append(name)
    return column_names


def profile_columns(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's null, blank and distinct counts, and the frequency of its most common value.

    Partial aggregation limits skew: each task shuffles one row per value, even if that value dominates a column.
    """
    column_names = list(column_names or get_scalar_columns(df))
    dtypes = [field.dataType for field in df.select(*column_names).schema]
    cells = [
        _to_typed_cell(position, col(name), dtype)
        for position, (name, dtype) in enumerate(zip(column_names, dtypes, strict=True))
    ]
    value_counts_df = (
        df.select(inline(array(*cells)))
        .groupBy("position", "whole", "fraction", "text")
        .count()
    )

    is_null = col("whole").isNull() & col("fraction").isNull() & col("text").isNull()
    metrics = {
        "n_rows": F.sum("count"),
        "n_null": F.sum(when(is_null, col("count"))),
        "n_blank": F.sum(when(trim("text") == "", col("count"))),
        "n_distinct": count_if(~is_null),
        "top_count": F.max(when(~is_null, col("count"))),
    }
    profile_df = value_counts_df.groupBy("position").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    columns_df = create_local_df(
        df.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return columns_df.join(profile_df, "position", "left").select(
        "column_name", *[coalesce(name, lit(0)).alias(name) for name in metrics]
    )


def _to_typed_cell(position: int, value: Column, dtype: DataType) -> Column:
    """Wrap a value in a struct with one field per type, so numbers can be unpivoted without casting to string."""
    field_types = {"whole": "long", "fraction": "double", "text": "string"}
    if isinstance(dtype, TimestampType):
        target_field, value = "whole", unix_micros(value)
    elif isinstance(dtype, IntegralType):
        target_field = "whole"
    elif isinstance(dtype, (FloatType, DoubleType)):
        target_field = "fraction"
    else:
        target_field, value = "text", (
            value if isinstance(dtype, StringType) else value.cast("string")
        )
    fields = [
        (value if name == target_field else lit(None))
        .cast(field_types[name])
        .alias(name)
        for name in field_types
    ]
    return struct(lit(position).alias("position"), *fields)
