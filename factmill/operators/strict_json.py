"""Strict JSON parsing: the input must be exactly one valid JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``json`` variant column, null unless it is exactly one valid value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash as a sentinel, which the text cannot contain.
    The sentinel is parsed as the second element only if the text was a single value.

    Objects with duplicate keys are valid only in a session set up by ``session.configure_session``.
    """
    sentinel = xxhash64("json_text")
    wrapped_json = concat(
        lit("["), "json_text", lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("json", "$[1]", "long") == sentinel
    return (
        df.withColumn("json_text", text)
        .withColumn("json", try_parse_json(wrapped_json))
        .withColumn(
            "json", when(is_single_value, try_variant_get("json", "$[0]", "variant"))
        )
        .drop("json_text")
    )
