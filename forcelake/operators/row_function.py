"""Apply a user-defined Python function to every row."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from forcelake.operators.columns import has_column, require_columns
from forcelake.operators.spread import spread
from forcelake.schemas import field_type, quoted

# Pickle this module's helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RowFunction = Callable[[pd.Series], pd.Series | Mapping[str, Any]]

_CONVERSION_ERRORS = (pa.ArrowException, OverflowError, TypeError, ValueError)


def apply_to_rows(
    df: DataFrame,
    function: RowFunction,
    return_schema: StructType | str,
    key: str | None = "measurement_id",
    *,
    error_column: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Call ``function`` on each row and add or replace the columns declared in ``return_schema``.

    The function receives a Series of native Python values, named after the row's ``key`` as if it were
    the index: nulls are ``None``, structs are dicts and integers keep full precision. It must return a
    Series or a mapping. Only the declared columns are read from the result; all other input columns
    pass through unchanged. The explicit schema avoids sampling rows for type inference and gives empty
    input the same output schema.

    An exception in the function, or a result that can't be converted to its declared type, fails the job.
    If ``error_column`` is set, the row gets nulls instead and that column holds the error message.
    Input with fewer partitions than cores is repartitioned unless ``in_place`` is true.

    This is slow, at one Python call per row; prefer column expressions where possible.
    """
    require_columns(df, [key] if key else [])
    declared_schema = (
        StructType.fromDDL(return_schema)
        if isinstance(return_schema, str)
        else return_schema
    )
    arrow_schema = to_arrow_schema(declared_schema)
    if error_column:
        declared_schema = StructType(
            [*declared_schema, StructField(error_column, StringType())]
        ).toNullable()
    passthrough_schema = StructType(
        [
            field
            for field in df.schema
            if field_type(declared_schema, field.name) is None
        ]
    )
    index_column = next(
        (name for name in df.columns if key and name.lower() == key.lower()), None
    )
    apply_fn = _try_per_row if error_column else _call_per_row
    passthrough_names = passthrough_schema.names
    declared_names = declared_schema.names

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_arrays = apply_fn(
                function, _as_object_frame(batch, index_column), arrow_schema
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_names).columns, *result_arrays],
                [*passthrough_names, *declared_names],
            )

    result_df = (df if in_place else spread(df)).mapInArrow(
        apply_to_batches, StructType([*passthrough_schema, *declared_schema])
    )
    new_columns = [name for name in declared_schema.names if not has_column(df, name)]
    return result_df.select(*map(quoted, [*df.columns, *new_columns]))


def _call_per_row(
    function: RowFunction, rows: pd.DataFrame, schema: pa.Schema
) -> list[pa.Array]:
    values_by_column = {name: [] for name in schema.names}

    # pandas reuses one Series for all rows, so extract the values immediately.
    def process_row(row: pd.Series) -> None:
        result = function(row)
        for name, values in values_by_column.items():
            values.append(result[name])

    rows.apply(process_row, axis=1)
    return [pa.array(values_by_column[field.name], field.type) for field in schema]


def _try_per_row(
    function: RowFunction, rows: pd.DataFrame, schema: pa.Schema
) -> list[pa.Array]:
    """Return the declared columns plus an error column. Failed rows get nulls and an error message."""
    row_results = []
    errors = []
    column_names = schema.names
    null_row = [None] * len(schema)

    def format_error(exc: Exception) -> bytes:
        return f"{type(exc).__name__}: {exc}".encode(errors="replace")

    def to_arrow_arrays(results: list[list]) -> list[pa.Array]:
        return [
            pa.array([values[position] for values in results], field.type)
            for position, field in enumerate(schema)
        ]

    def process_row(row: pd.Series) -> None:
        try:
            result = function(row)
            values, error = [result[name] for name in column_names], None
        except Exception as exc:
            values, error = null_row, format_error(exc)
        row_results.append(values)
        errors.append(error)

    if len(rows):
        rows.apply(process_row, axis=1)
    try:
        columns = to_arrow_arrays(row_results)
    except _CONVERSION_ERRORS:
        for row_index, values in enumerate(row_results):
            try:
                to_arrow_arrays([values])
            except _CONVERSION_ERRORS as exc:
                row_results[row_index], errors[row_index] = null_row, format_error(exc)
        columns = to_arrow_arrays(row_results)
    return [*columns, pa.array(errors, pa.string())]


def _as_object_frame(batch: pa.RecordBatch, index_column: str | None) -> pd.DataFrame:
    """Convert a batch to pandas with object dtype, since Arrow would cast integer columns with nulls to float."""

    def to_object_array(name: str) -> np.ndarray:
        return np.fromiter(
            _to_python_values(batch[name]), dtype=object, count=batch.num_rows
        )

    column_names = [name for name in batch.schema.names if name != index_column]
    data = np.empty((batch.num_rows, len(column_names)), dtype=object)
    for position, name in enumerate(column_names):
        data[:, position] = to_object_array(name)
    index_values = (
        [None] * batch.num_rows
        if index_column is None
        else to_object_array(index_column)
    )
    return pd.DataFrame(
        data, pd.Index(index_values, dtype=object), column_names, dtype=object
    )


def _to_python_values(column: pa.Array) -> list:
    """Return the same values as ``to_pylist``, several times faster for string, numeric and list columns."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    elif pa.types.is_list(column.type):
        elements = _to_python_values(column.values)
        values = [
            elements[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    else:
        return column.to_pylist()
    for position in np.flatnonzero(column.is_null()):
        values[position] = None
    return values
