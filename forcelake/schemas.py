"""The declared upload schema, and utilities for schema enforcement and handling schema drift."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    get_json_object,
    is_variant_null,
    lit,
    nullif,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

RESCUED_DATA_COLUMN = "_misfits"

_NESTED_TYPES = (StructType, ArrayType)
_JSON_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

_CALIBRATION = StructType().add("zero", LongType()).add("gain", DoubleType())
_DEVICE = (
    StructType()
    .add("serial", StringType())
    .add("model", StringType())
    .add("firmware", StringType())
    .add("calibration", _CALIBRATION)
)
_MARKER = (
    StructType()
    .add("at", LongType())
    .add("kind", StringType())
    .add("by_user", BooleanType())
)

# Every field that the apps are known to send. ``year`` is a string because uploaders write both 2019 and "2019".
UPLOAD_SCHEMA = (
    StructType()
    .add("measurement_id", LongType())
    .add("startTime", StringType())
    .add("exercise_type", StringType())
    .add("year", StringType())
    .add("user_id", LongType())
    .add("muscle", StringType())
    .add("side", StringType())
    .add("weight_kg", DoubleType())
    .add("device", _DEVICE)
    .add("sample_rate_hz", LongType())
    .add("samples", ArrayType(LongType()))
    .add("retest_of", LongType())
    .add("note", StringType())
    .add("battery_pct", DoubleType())
    .add("tags", ArrayType(StringType()))
    .add("supervised", BooleanType())
    .add("markers", ArrayType(_MARKER))
    .add("upload_ref", StringType())
    .add("coach", StringType())
)


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier; field names come from uploads and can contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_quoted_columns(df: DataFrame) -> list[Column]:
    return [col(quoted(name)) for name in df.columns]


def make_unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column of the given DataFrames."""
    existing_names = {
        column.lower() for input_df in (df, *other_dfs) for column in input_df.columns
    }
    while name.lower() in existing_names:
        name += "_"
    return name


def field_type(struct: StructType, name: str) -> DataType | None:
    """Return a field's type, or ``None`` if it is missing. Matching is case-insensitive, as in Spark."""
    return next(
        (field.dataType for field in struct if field.name.lower() == name.lower()), None
    )


def iter_field_paths(
    data_type: DataType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield each field's path and type, using dots for nesting and ``[]`` for array elements."""
    if isinstance(data_type, StructType):
        children = [
            (f"{prefix}.{field.name}" if prefix else field.name, field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        children = [(f"{prefix}[]", data_type.elementType)]
    else:
        children = []
    for path, child in children:
        yield path, child
        yield from iter_field_paths(child, path)


def merge_schemas(
    existing_schema: StructType,
    read_existing: Callable[[], DataFrame],
    incoming_df: DataFrame,
) -> StructType:
    """Merge ``existing_schema`` with the schema of ``incoming_df``, widening types to fit the values of both.

    Incompatible types fall back to string. JSON schema inference also yields string for all-null fields,
    so the data is checked for a non-null value before a field is permanently widened to string.
    """

    def merge_types(old_type: DataType, new_type: DataType, path: tuple) -> DataType:
        if isinstance(old_type, StructType) and isinstance(new_type, StructType):
            merged = StructType()
            for field in old_type:
                incoming_type = field_type(new_type, field.name)
                widened = (
                    field.dataType
                    if incoming_type is None
                    else merge_types(field.dataType, incoming_type, (*path, field.name))
                )
                merged.add(field.name, widened)
            return StructType(
                [
                    *merged,
                    *[
                        field
                        for field in new_type
                        if field_type(old_type, field.name) is None
                    ],
                ]
            )
        if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
            return ArrayType(
                merge_types(old_type.elementType, new_type.elementType, (*path, None))
            )
        if old_type == new_type or (
            isinstance(new_type, StringType)
            and not _has_value_at_path(incoming_df, path)
        ):
            return old_type
        if (
            isinstance(old_type, StringType)
            and isinstance(new_type, _NESTED_TYPES)
            and not _has_value_at_path(read_existing(), path)
        ):
            return new_type
        return _widen_type(old_type, new_type)

    return merge_types(existing_schema, incoming_df.schema, ())


def _has_value_at_path(df: DataFrame, path: tuple) -> bool:
    """Check whether any row is non-null at ``path``, a tuple of field names with ``None`` for array elements."""

    def has_value(value: Column, segments: tuple) -> Column:
        if not segments:
            return value.isNotNull()
        if segments[0] is None:
            return exists(value, lambda element: has_value(element, segments[1:]))
        return has_value(value.getField(segments[0]), segments[1:])

    return not df.filter(has_value(col(quoted(path[0])), path[1:])).isEmpty()


def _widen_type(left: DataType, right: DataType) -> DataType:
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if _is_integral_type(left) and _is_integral_type(right):
        return DecimalType(38, 0)
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def _is_integral_type(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


def has_type_changes(old_type: DataType, new_type: DataType) -> bool:
    """Check whether any field of ``old_type`` changed type or was dropped in ``new_type``. Added fields are ignored."""
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        return any(
            has_type_changes(field.dataType, field_type(new_type, field.name))
            for field in old_type
        )
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return has_type_changes(old_type.elementType, new_type.elementType)
    return new_type is None or old_type.simpleString() != new_type.simpleString()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, resolving nested fields by name.

    Missing fields and values that can't be cast become null. Structs and arrays are serialized
    to JSON when the target type is string.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*get_conformed_columns(df, schema))


def get_conformed_columns(df: DataFrame, schema: StructType) -> list[Column]:
    return _conform_fields(lambda name: col(quoted(name)), df.schema, schema)


def _conform_fields(get_field, source: StructType, target: StructType) -> list[Column]:
    return [
        _conform_value(
            get_field(field.name), field_type(source, field.name), field.dataType
        ).alias(field.name)
        for field in target
    ]


def _conform_value(value: Column, source: DataType | None, target: DataType) -> Column:
    if source is not None and source.simpleString() == target.simpleString():
        return value
    if isinstance(source, VariantType):
        return _conform_value(_variant_to_json(value), StringType(), target)
    if isinstance(source, StructType) and isinstance(target, StructType):
        return when(
            value.isNotNull(),
            F.struct(*_conform_fields(value.getField, source, target)),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda element: _conform_value(
                element, source.elementType, target.elementType
            ),
        )
    if isinstance(source, _NESTED_TYPES) and isinstance(target, StringType):
        return to_json(value)
    if isinstance(source, StringType) and isinstance(target, _NESTED_TYPES):
        return when(
            value.startswith("{" if isinstance(target, StructType) else "["),
            from_json(value, target),
        )
    if (
        source is None
        or isinstance(source, _NESTED_TYPES)
        or isinstance(target, _NESTED_TYPES)
    ):
        return lit(None).cast(target)
    if isinstance(source, StringType) and isinstance(target, NumericType):
        # A plain cast would also accept "NaN" and surrounding whitespace.
        return when(value.rlike(_JSON_NUMBER), value.try_cast(target))
    if isinstance(source, StringType) and isinstance(target, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(source, NumericType) and isinstance(target, IntegralType):
        return when(value.try_cast(target) == value, value.try_cast(target))
    if StringType() not in (source, target) and BooleanType() in (source, target):
        return lit(None).cast(target)
    return value.try_cast(target)


def _variant_to_json(variant: Column) -> Column:
    return when(~is_variant_null(variant), to_json(variant))


def with_mixed_types_as_variant(
    inferred: DataType, declared: DataType | None
) -> DataType:
    """Replace inferred string types with variant where another type is declared, so 80 and "80" remain distinct."""
    if isinstance(inferred, StructType) and isinstance(declared, StructType):
        declared_types = {field.name: field.dataType for field in declared}
        return StructType(
            [
                StructField(
                    f.name,
                    with_mixed_types_as_variant(f.dataType, declared_types.get(f.name)),
                )
                for f in inferred
            ]
        )
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(
            with_mixed_types_as_variant(inferred.elementType, declared.elementType)
        )
    return (
        VariantType()
        if inferred == StringType() and declared not in (None, inferred)
        else inferred
    )


def cast_to_declared_types(df: DataFrame, declared: StructType) -> DataFrame:
    """Cast the fields in ``declared`` to their declared types and pass other fields through unchanged.

    Values that can't be cast become null. To avoid data loss, the entire original field is preserved
    in the rescued data column ``_misfits``, a JSON object that is null for valid rows.
    """
    df = df.drop(RESCUED_DATA_COLUMN)
    target = _extend_declared_type(declared, df.schema)
    loss_flags = {
        field.name: _may_lose_data(
            col(quoted(field.name)), field.dataType, field_type(target, field.name)
        )
        for field in df.schema
    }
    rescued_cols = [
        when(flag, col(quoted(name))).alias(name)
        for name, flag in loss_flags.items()
        if flag is not None
    ]
    rescued_data = (
        nullif(to_json(F.struct(*rescued_cols)), lit("{}"))
        if rescued_cols
        else lit(None).cast("string")
    )
    return df.select(
        *get_conformed_columns(df, target), rescued_data.alias(RESCUED_DATA_COLUMN)
    )


def has_source_value(path: str) -> Column:
    """Whether the record had a value at a declared ``path``, such as ``device.serial``, be it a misfit."""
    return (
        col(path).isNotNull()
        | get_json_object(RESCUED_DATA_COLUMN, f"$.{path}").isNotNull()
    )


def _extend_declared_type(declared: DataType, inferred: DataType | None) -> DataType:
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        declared_fields = [
            StructField(
                f.name, _extend_declared_type(f.dataType, field_type(inferred, f.name))
            )
            for f in declared
        ]
        return StructType(
            [
                *declared_fields,
                *[
                    field
                    for field in inferred
                    if field_type(declared, field.name) is None
                ],
            ]
        )
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _extend_declared_type(declared.elementType, inferred.elementType)
        )
    return declared


def _may_lose_data(value: Column, source: DataType, target: DataType) -> Column | None:
    """Flag values whose conversion may be lossy, or return ``None`` if it is always lossless for these types."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        flags = [
            _may_lose_data(value[f.name], f.dataType, field_type(target, f.name))
            for f in source
        ]
        flags = [flag for flag in flags if flag is not None]
        return reduce(or_, flags) if flags else None
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        if _may_lose_data(value[0], source.elementType, target.elementType) is None:
            return None
        return exists(
            value,
            lambda element: _may_lose_data(
                element, source.elementType, target.elementType
            ),
        )
    if source == target or isinstance(target, StringType):
        return None
    if isinstance(source, VariantType):
        value, source = _variant_to_json(value), StringType()
        if isinstance(target, _NESTED_TYPES):
            round_tripped = to_json(
                try_parse_json(to_json(_conform_value(value, source, target)))
            )
            return ~value.eqNullSafe(round_tripped)
    if isinstance(target, _NESTED_TYPES):
        return value.isNotNull()
    return value.isNotNull() & _conform_value(value, source, target).isNull()
