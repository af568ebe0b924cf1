"""Term weights, ratios and metrics for evaluating predictions against ground truth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    floor,
    lit,
    log,
    size,
    try_divide,
    when,
)

# Compare scores at this many decimal places so floating-point summation order never breaks a tie.
SCORE_DECIMALS = 6


def to_fixed_point(value: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    """Scale a value by ``10**decimals`` and round it to an integer for sorting and comparison."""
    value = col(value) if isinstance(value, str) else value
    return floor(value * 10.0**decimals + 0.5)


def idf(doc_freq: Column, n_passages: Column | int) -> Column:
    """Compute smoothed inverse document frequency, which is 0 for a term in every passage."""
    return log((lit(n_passages) + 1) / (doc_freq + 1))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def relative_error(value: Column, expected: Column) -> Column:
    """Return the absolute error relative to ``expected``, or null if ``expected`` is 0."""
    return try_divide(F.abs(value - expected), F.abs(expected))


def fits(value: Column, expected: Column, tolerance: Column | float) -> Column:
    """Check that the relative error is within ``tolerance``. An expected 0 must match exactly."""
    return when(expected == 0, value == 0).otherwise(
        relative_error(value, expected) <= tolerance
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays treated as sets, or 0 if both are empty."""
    return safe_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
