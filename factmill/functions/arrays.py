"""Helpers for nested array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    from_json,
    lit,
    size,
    transform,
)
from pyspark.sql.types import ArrayType, StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark eliminates common subexpressions in a projection, but not inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def count_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return size(F.filter(items, predicate))


def sum_by(items: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and sum the integer results."""
    return aggregate(items, lit(0).cast("long"), lambda acc, x: acc + func(x))


def join_with_commas(items: Column | str) -> Column:
    """Join array elements with commas, returning '' for a null or empty array."""
    items = col(items) if isinstance(items, str) else items
    return concat_ws(",", items.cast("array<string>"))


def literal_struct_array(rows: Sequence[Row], schema: StructType) -> Column:
    """Build a literal array of structs from ``rows``."""
    rows_json = json.dumps([row.asDict(recursive=True) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema))


def literal_array(values: Sequence[int | float | str], element_type: str) -> Column:
    """Build a literal array, sending all values in one JVM call (``lit`` makes one per value)."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
