"""Reduce arbitrarily long JSON lines to a few short examples with the same field paths and value types."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One minimal JSON document for each combination of field path and type in a value.
Examples = frozenset[str]


def _to_examples(value: Examples | list | str | bool | None) -> Examples:
    if isinstance(value, list):
        return frozenset(
            f"[{example}]"
            for examples in set(map(_to_examples, value))
            for example in examples
        ) or frozenset(["[]"])
    return (
        value
        if isinstance(value, frozenset)
        else frozenset(['""' if isinstance(value, str) else json.dumps(value)])
    )


def extract_type_examples(line: str) -> Examples:
    """Extract type examples from a line. Objects and numbers are replaced and interned during parsing, so no tree is built."""
    cache: dict[Examples, Examples] = {}

    def intern_examples(*examples: str) -> Examples:
        return cache.setdefault(frozenset(examples), frozenset(examples))

    def parse_object(fields: dict) -> Examples:
        field_examples = (
            f"{{{json.dumps(name)}:{example}}}"
            for name, value in fields.items()
            for example in _to_examples(value)
        )
        return intern_examples("{}", *field_examples)

    def parse_integer(digits: str) -> Examples:
        return intern_examples(
            "0" if -(2**63) <= int(digits) < 2**63 else "9" * len(digits.lstrip("-"))
        )

    return _to_examples(
        json.loads(
            line,
            object_hook=parse_object,
            parse_int=parse_integer,
            parse_float=lambda _: intern_examples("1e0"),
        )
    )


def _extract_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for line in batch["line"]:
            yield pa.record_batch({"line": list(extract_type_examples(line.as_py()))})


def shortened(lines: DataFrame) -> DataFrame:
    """Replace each line with short examples that yield the same inferred schema. Every line must be valid JSON."""
    return lines.select("line").mapInArrow(_extract_example_batches, "line string")
