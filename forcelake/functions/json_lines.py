"""Raw JSON Lines helpers: input file filtering, record parsing and field casting.

All readers and audits use :func:`parse_records`, so they share one definition of a record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_extract_all,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from forcelake.functions.binding import bind_once

# By default, Spark's parser accepts non-standard JSON and rejects strings longer than 20 million characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The parser ignores anything after a line's first value. To detect trailing content, each line is wrapped in an
# envelope ending with this random sentinel, which is in its expected position only if the line has a single value.
END_SENTINEL = uuid.uuid4().hex

_WHITESPACE_CHARS = " \t"
_ANY_OBJECT_SCHEMA = StructType().add("_", StringType())


def is_input_file(file_path: Column) -> Column:
    """Return whether the main job reads this path: its first segment matches ``*.json`` and no segment is hidden."""
    return substring_index(file_path, "/", 1).endswith(".json") & ~file_path.rlike(
        r"(?:\A|/)[_.]"
    )


def is_blank(line: Column) -> Column:
    return (
        ~line.startswith("{")
        & ~line.startswith("[")
        & (ltrim(line, lit(_WHITESPACE_CHARS)) == "")
    )


def is_array(line: Column) -> Column:
    # Trimming is linear in the line length, so short-circuit on the first character in the common case.
    return ~line.startswith("{") & (
        line.startswith("[") | ltrim(line, lit(_WHITESPACE_CHARS)).startswith("[")
    )


def to_json_array(line: Column) -> Column:
    """Return the line as a JSON array string, wrapping a single record or blank line in brackets."""
    return when(is_array(line), line).otherwise(concat(lit("["), line, lit("]")))


def _try_parse_line(
    line: Column, record_type: DataType, allow_partial: Column
) -> Column:
    """Parse a line's records, returning null on a parse error unless ``allow_partial`` (evaluated only on error)."""
    envelope = concat(
        lit(f'{{"{END_SENTINEL}":{{"line":'),
        to_json_array(line),
        lit(f',"{END_SENTINEL}":[]}}}}'),
    )
    # Parse as a map to detect lines that inject extra keys into the envelope.
    content_type = MapType(StringType(), ArrayType(record_type))
    envelope_type = (
        StructType().add(END_SENTINEL, content_type).add("unreadable", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        records = get(map_values(parsed[END_SENTINEL]), 0)
        has_end_sentinel = get(map_keys(parsed[END_SENTINEL]), 1) == END_SENTINEL
        is_single_value = has_end_sentinel & (
            is_array(line) | (array_size(records) <= 1)
        )
        is_valid = is_single_value & forall(records, lambda record: record.isNotNull())
        return when(parsed["unreadable"].isNull(), when(is_valid, records)).when(
            allow_partial, records
        )

    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    return bind_once(from_json(envelope, envelope_type, options), unwrap)


def is_malformed(line: Column) -> Column:
    """Return whether the line is anything other than blank, a single object or a single array of objects."""
    return _try_parse_line(line, _ANY_OBJECT_SCHEMA, lit(False)).isNull()


def parse_records(line: Column, record_type: DataType) -> Column:
    """Parse a line into records: one for an object, or one per element for an array of objects.

    Returns an empty array for a blank line and null for a malformed one. A scalar that doesn't match its
    field's type becomes null. If arrays may have type mismatches, read them with :func:`to_permissive_schema`.
    """
    return _try_parse_line(line, record_type, ~is_malformed(line))


def may_contain_at_least(line: Column, field: str, min_value: int) -> Column:
    """Return false only if no record in the line has a number, quoted or not, of at least ``min_value`` in ``field``.

    This prefilter checks the raw text so that lines can be skipped without parsing. ``field`` must be a plain word.
    """
    numbers = regexp_extract_all(
        line, lit(rf'"{field}"\s*:\s*"?([+-]?[0-9][0-9.eE+-]*)')
    )
    has_ascii_escape = line.contains("\\u00") & line.rlike(r"\\u00[2-7]")
    return (
        coalesce(array_max(numbers.try_cast("array<double>")) >= min_value, lit(False))
        | has_ascii_escape
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType))


def to_permissive_schema(schema: StructType) -> StructType:
    """Return ``schema`` with struct and array fields as strings, for :func:`try_cast_field` to convert individually.

    A type mismatch inside an array makes the parser lose its position and drop the record's remaining fields.
    """
    return StructType(
        [
            StructField(f.name, StringType() if _is_nested(f.dataType) else f.dataType)
            for f in schema
        ]
    )


def try_cast_field(value: Column, data_type: DataType) -> Column:
    """Cast a field read with :func:`to_permissive_schema` to its declared type, returning null on a mismatch."""
    if not _is_nested(data_type):
        return value
    opening_bracket = "{" if isinstance(data_type, StructType) else "["
    return when(
        value.startswith(opening_bracket),
        from_json(value, data_type, STRICT_JSON_OPTIONS),
    )
