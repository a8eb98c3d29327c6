"""Schema inference for JSON Lines records, using a single aggregation that parses each line once."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant_agg,
    sort_array,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from forcelake.functions.json_lines import (
    END_SENTINEL,
    to_json_array,
    is_array,
    is_blank,
    is_malformed,
)
from forcelake.schemas import field_type
from forcelake.session import sql_settings
from forcelake.sources.long_lines import shortened
from forcelake.storage import create_local_df

# A variant is limited to 128 MiB and can be up to four times the size of its JSON.
MAX_VARIANT_LINE_LENGTH = 16 << 20
# Keep the last value for duplicate keys, as Spark's other JSON readers do.
DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_MAX_DECIMAL_PRECISION = 38
_CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true", **DUPLICATE_KEY_SETTINGS}

_EXPONENT = r"[eE][+-]?[0-9]++"
_FRACTION = (
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT})?+|{_EXPONENT})(?![.eE+-])"
)
_HUGE_INTEGER = rf"-?[1-9][0-9]{{{_MAX_DECIMAL_PRECISION - 1},}}+(?![.eE+-])"
_ZERO_FRACTION = r"\.0++[\s,\]}]"
_MANY_DIGITS = rf"[0-9]{{{_MAX_DECIMAL_PRECISION}}}"


def _replace_numbers(text: Column, kind: str, replacement: str) -> Column:
    """Replace numeric literals that match the regex ``kind``, skipping strings and other numbers."""
    skip_pattern = (
        rf'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{kind})[0-9-][0-9.eE+-]*+)*+'
    )
    return regexp_replace(text, rf"(?s)\G({skip_pattern}){kind}", f"$1 {replacement}")


def _normalize_numbers(text: Column) -> Column:
    """Substitute placeholders so that variants don't infer ``2.0`` as an integer or a very large integer as a double.

    The regex replacement costs more than parsing, so it only runs on the few lines that may contain such a number.
    """
    normalized = _replace_numbers(
        _replace_numbers(text, _FRACTION, "1e0"),
        _HUGE_INTEGER,
        "9" * _MAX_DECIMAL_PRECISION,
    )
    is_candidate = (text.contains(".0") & text.rlike(_ZERO_FRACTION)) | text.rlike(
        _MANY_DIGITS
    )
    return when(is_candidate, normalized).otherwise(text)


def _to_storable_leaf_type(leaf: DataType) -> DataType:
    if isinstance(leaf, DecimalType) and leaf.scale > 0:
        return DoubleType()
    return StringType() if leaf in (VariantType(), NullType()) else leaf


def _transform_type(
    data_type: DataType, leaf, get_names=lambda struct: struct.names
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_transform_type(data_type.elementType, leaf, get_names))
    if isinstance(data_type, StructType) and data_type.fields:
        transformed = StructType()
        for name, field in zip(get_names(data_type), data_type):
            transformed.add(name, _transform_type(field.dataType, leaf, get_names))
        return transformed
    return leaf(data_type)


def _example_json(data_type: DataType) -> str:
    """Build a sample JSON value whose inferred type is ``data_type``."""
    if isinstance(data_type, ArrayType):
        return f"[{_example_json(data_type.elementType)}]"
    if isinstance(data_type, StructType):
        return (
            "{"
            + ",".join(
                f"{json.dumps(field.name)}:{_example_json(field.dataType)}"
                for field in data_type
            )
            + "}"
        )
    if isinstance(data_type, DecimalType):
        return "1e0" if data_type.scale else "9" * data_type.precision
    return {
        NullType(): "null",
        BooleanType(): "true",
        LongType(): "0",
        DoubleType(): "1e0",
    }.get(data_type, '""')


class _InferenceResult(NamedTuple):
    arrays_type: DataType
    any_malformed: bool
    any_long: bool


def _inspect_lines(lines_df: DataFrame, max_bytes: int | None) -> _InferenceResult:
    """Infer the type of lines up to ``max_bytes`` long, using the same parsed variant to validate each line."""
    line = col("line")
    parsed = col("parsed")
    n_objects = array_size("objects")
    is_long = lit(False) if max_bytes is None else octet_length(line) > max_bytes
    envelope = concat(
        lit("["), _normalize_numbers(to_json_array(line)), lit(f',"{END_SENTINEL}"]')
    )
    columns = {
        "is_long": is_long,
        "is_array": is_array(line),
        "parsed": when(~is_long, try_parse_json(envelope)),
    }
    # Non-object elements become null, and nulls sort first.
    objects = sort_array(
        try_variant_get(parsed, "$[0]", f"array<struct<`{END_SENTINEL}`: boolean>>")
    )
    is_valid = (
        (try_variant_get(parsed, "$[1]", "string") == END_SENTINEL)
        & (col("is_array") | (n_objects <= 1))
        & ((n_objects == 0) | get("objects", 0).isNotNull())
    )
    records = when(col("is_sound"), variant_get(parsed, "$[0]", "variant"))
    is_invalid = ~col("is_sound").eqNullSafe(True) & ~col("is_long")
    with sql_settings(lines_df.sparkSession, _CASE_SENSITIVE_SETTINGS):
        validated_df = (
            lines_df.withColumns(columns)
            .withColumn("objects", objects)
            .withColumn("is_sound", is_valid)
        )
        summary_df = validated_df.agg(
            schema_of_variant_agg(records), bool_or(is_invalid), bool_or("is_long")
        )
        variant_schema, any_malformed, any_long = summary_df.first()
    ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _InferenceResult(DataType.fromDDL(ddl), bool(any_malformed), bool(any_long))


def infer_record_type(
    lines_df: DataFrame, max_bytes: int = MAX_VARIANT_LINE_LENGTH
) -> tuple[StructType, bool]:
    """Return the merged schema of all records in the ``line`` column, and whether any line is malformed.

    Integers beyond 64 bits become decimals, and any fractional value makes a field a double. Other mixed types
    and all-null fields become strings. Field names are case-sensitive.
    Lines longer than ``max_bytes`` are included through a second pass that parses only those lines.
    """
    inferred, any_malformed, any_long = _inspect_lines(lines_df, max_bytes)
    if any_long:
        line = col("line")
        long_df = lines_df.filter((octet_length(line) > max_bytes) & ~is_blank(line))
        shortened_df = shortened(
            long_df.select(
                when(is_malformed(line), "null").otherwise(line).alias("line")
            )
        )
        example_df = create_local_df(
            lines_df.sparkSession,
            [(_example_json(inferred) if inferred != NullType() else "",)],
            "line string",
        )
        inferred, any_long_malformed, _ = _inspect_lines(
            shortened_df.union(example_df), None
        )
        any_malformed |= any_long_malformed
    inferred = _transform_type(inferred, _to_storable_leaf_type)
    record_type = inferred.elementType if isinstance(inferred, ArrayType) else inferred
    return (
        record_type if isinstance(record_type, StructType) else StructType()
    ), any_malformed


def to_parquet_compatible(record_type: StructType) -> StructType:
    """Use strings for the types that Parquet can't store: empty structs and arbitrary-precision integers."""

    def convert_leaf(data_type: DataType) -> DataType:
        return (
            StringType()
            if data_type in (StructType(), DecimalType(_MAX_DECIMAL_PRECISION, 0))
            else data_type
        )

    return (
        _transform_type(record_type, convert_leaf)
        if record_type.fields
        else record_type
    )


def disambiguate_field_names(
    record_type: StructType, known_schema: StructType, reserved: Collection[str] = ()
) -> StructType:
    """Rename fields at every nesting level to resolve case-insensitive name collisions.

    Among names that differ only in case, one is preserved: the spelling in ``known_schema``, otherwise the one
    closest to lowercase. The rest are suffixed ``_2``, ``_3`` and so on, as are top-level ``reserved`` names.
    """

    def make_unique_names(struct: StructType) -> list[str]:
        renamed: dict[str, str] = {}
        disallowed = ["", *reserved] if struct is record_type else [""]
        for name in sorted(
            struct.names,
            key=lambda name: (name in known_schema.names, name),
            reverse=True,
        ):
            candidates = (
                f"{name}_{suffix}"
                for suffix in count(2)
                if field_type(struct, f"{name}_{suffix}") is None
            )
            used = {other.lower() for other in (*renamed.values(), *disallowed)}
            renamed[name] = (
                name
                if name.lower() not in used
                else next(n for n in candidates if n.lower() not in used)
            )
        return [renamed[name] for name in struct.names]

    return _transform_type(record_type, lambda leaf: leaf, make_unique_names)
