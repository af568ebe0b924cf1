"""Strict JSON, and the typed values found in model replies and truth files.

A value is carried as three columns: ``value_type`` ('none', 'number', 'labels' or 'other'),
``value_num`` and ``value_labels``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    create_map,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split_part,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from factmill.functions.text import strip

VALUE_COLUMNS = ["value_type", "value_num", "value_labels"]

# The value type that each kind of variable needs.
VALUE_TYPE_BY_KIND = {"numeric": "number", "categorical": "labels"}

CODE_FENCE = "```"
_NUMERAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def strip_code_fence(reply: Column) -> Column:
    """The stripped content of a reply's first code fence, or of the reply if it has none."""
    fenced = regexp_replace(split_part(reply, lit(CODE_FENCE), lit(2)), r"\Ajson", "")
    return strip(when(reply.contains(CODE_FENCE), fenced).otherwise(reply))


def json_field(value: Column | str, name: str, as_type: str = "variant") -> Column:
    """A member of a JSON object; null if there is none or it has not the shape of ``as_type``."""
    return try_variant_get(value, f"$.{name}", as_type)


def json_integer(value: Column) -> Column:
    """A JSON integer as a long. Other values, quoted digits included, give null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_string(value: Column) -> Column:
    """A JSON string as text. Other values give null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, shape: Column) -> Column:
    """A JSON number or a quoted plain numeral as a double. ``shape`` is the variant's schema."""
    text = value.try_cast("string")
    is_number = shape.isin("BIGINT", "DOUBLE") | shape.startswith("DECIMAL")
    is_numeral = (shape == "STRING") & text.rlike(_NUMERAL)
    return when(is_number | is_numeral, text.try_cast("double"))


def json_labels(value: Column, shape: Column) -> Column:
    """A JSON list of nothing but strings as an array. ``shape`` is the variant's schema."""
    labels = value.try_cast("array<string>")
    # array_contains() of a value that was removed is null exactly if the array holds a null.
    has_no_null = array_contains(array_remove(labels, ""), "").isNotNull()
    return when(shape.isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_null, labels)


def value_type(shape: Column, number: Column, labels: Column) -> Column:
    """Name the type of a value, given what ``json_number`` and ``json_labels`` made of it."""
    return (
        when(shape.isNull() | (shape == "VOID"), "none")
        .when(number.isNotNull(), "number")
        .when(labels.isNotNull(), "labels")
        .otherwise("other")
    )


def expected_value_type(kind: Column) -> Column:
    """The value type that a kind of variable needs; null for an unknown kind."""
    types = create_map(
        *(lit(name) for pair in VALUE_TYPE_BY_KIND.items() for name in pair)
    )
    return try_element_at(types, kind)


def normalize_labels(labels: Column | str) -> Column:
    """Labels as they are compared: lower-cased, stripped, without repeats, sorted."""
    return sort_array(
        array_distinct(transform(labels, lambda label: strip(lower(label))))
    )


def format_labels(labels: Column | str) -> Column:
    """Labels joined by '|' for a flat result; null stays null."""
    return array_join(labels, "|")
