"""Row content hashes, used as compact join keys when matching on all columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from forcelake.schemas import get_conformed_columns

# By default, to_json writes timestamps with millisecond precision in the session time zone.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Recursively normalize -0.0 to 0.0 and sort map entries."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(value == 0, 0.0).otherwise(value)
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, v: _canonicalize(v, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if not any(
        type_name in data_type.simpleString()
        for type_name in ("float", "double", "map<")
    ):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _canonicalize(element, data_type.elementType)
        )
    fields = [
        _canonicalize(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def row_digest(df: DataFrame, schema: StructType) -> Column:
    """Return the SHA-256 hash of each row conformed to ``schema``, treating columns missing from ``df`` as null.

    Rows have the same digest if all those values are equal, using null-safe equality at every nesting level.
    """
    column_fields = zip(get_conformed_columns(df, schema), schema)
    row = struct(
        *[
            _canonicalize(column, field.dataType).alias(field.name)
            for column, field in column_fields
        ]
    )
    return sha2(to_json(row, _TIMESTAMP_FORMAT_OPTIONS), 256)
