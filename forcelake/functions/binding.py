"""Let binding to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression at every reference. Inside a higher-order array function it is then
    evaluated once per element, which makes the cost quadratic in the curve length.
    """
    return transform(array(value), body)[0]
