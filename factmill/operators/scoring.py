"""Evaluate answers against the ground truth and aggregate accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from factmill.functions.measures import fits, jaccard, relative_error, safe_divide
from factmill.functions.values import normalize_labels, expected_value_type
from factmill.operators.sizing import broadcast_if_small
from factmill.settings import MatchThresholds
from factmill.sources.schemas import TASK_KEY

VERDICT_COLUMNS = ["is_match", "relative_error", "jaccard", "error"]

# Default tolerances and thresholds for ``sweep_match_bounds``, in basis points.
TOLERANCES_BP = (0, 10, 50, 100, 500, 1000)
THRESHOLDS_BP = (2500, 5000, 7500, 10000)

# Grouping column for each level of ``accuracy_by_level`` other than 'all'.
_LEVEL_COLUMNS = {
    "run": "run_id",
    "model": "model",
    "variable": "variable",
    "obs_year": "obs_year",
}


def judge(
    answers: DataFrame,
    ground_truth: DataFrame,
    variables: DataFrame,
    bounds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Compare each answer for the given ``variables`` with its task's ground truth.

    Adds ``kind``, the expected value (``expected_type``, ``expected_num``, ``expected_labels``),
    the normalized labels of both sides (``value_set``, ``expected_set``), ``relative_error``
    or ``jaccard``, and ``is_match``. Rows that cannot be compared get an ``error`` and count as
    mismatches. The answer's original ``error`` column is renamed to ``extraction_error``.
    """
    expected = ground_truth.select(
        *TASK_KEY,
        col("value_type").alias("expected_type"),
        col("value_num").alias("expected_num"),
        col("value_labels").alias("expected_labels"),
        normalize_labels("value_labels").alias("expected_set"),
    )
    required_type = expected_value_type(col("kind"))
    error = (
        when(col("value_type") == "none", "extraction_failed")
        .when(required_type.isNull(), "unknown_kind")
        .when(col("value_type") != required_type, "invalid_value")
        .when(~col("expected_type").eqNullSafe(required_type), "missing_truth")
    )
    metrics = {
        "relative_error": when(
            is_compared("numeric"),
            relative_error(col("value_num"), col("expected_num")),
        ),
        "jaccard": when(
            is_compared("categorical"), jaccard("value_set", "expected_set")
        ),
    }
    return (
        answers.withColumnRenamed("error", "extraction_error")
        .join(broadcast_if_small(variables.select("variable", "kind")), "variable")
        .join(expected, TASK_KEY, "left")
        .withColumn("value_set", normalize_labels("value_labels"))
        .withColumn("error", error)
        .withColumns(metrics)
        .withColumn("is_match", _matches(bounds.tolerance, bounds.threshold))
    )


def is_compared(kind: str) -> Column:
    """Return whether an evaluated row is of ``kind`` and has an answer and ground truth of that kind."""
    return (col("kind") == kind) & col("error").isNull()


def _matches(tolerance: Column | float, threshold: Column | float) -> Column:
    return (
        when(
            is_compared("numeric"),
            fits(col("value_num"), col("expected_num"), tolerance),
        )
        .when(is_compared("categorical"), col("jaccard") >= threshold)
        .otherwise(False)
    )


def accuracy_columns(is_match: Column | str = "is_match") -> list[Column]:
    """Build the ``total``, ``matches`` and ``accuracy`` aggregates. Errors count toward the total."""
    total = count("*")
    matches = count_if(is_match)
    return [
        total.alias("total"),
        matches.alias("matches"),
        safe_divide(matches, total).alias("accuracy"),
    ]


def accuracy_by_level(verdicts: DataFrame) -> DataFrame:
    """Compute accuracy overall and by run, model, variable and observation year in one pass."""

    def build_group_key(level: str, value: Column) -> Column:
        return struct(
            lit(level).alias("level"), value.cast("string").alias("group_value")
        )

    overall_key = build_group_key("all", lit(""))
    group_keys = array(
        overall_key,
        *(build_group_key(level, col(name)) for level, name in _LEVEL_COLUMNS.items()),
    )
    # A placeholder with a null verdict adds to no count, but guarantees an overall row for empty input.
    placeholder = verdicts.sparkSession.range(1).select(inline(array(overall_key)))
    return (
        verdicts.select(inline(group_keys), "is_match", "error")
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("level", "group_value")
        .agg(
            count("is_match").alias("total"),
            count_if("is_match").alias("matches"),
            count("error").alias("errors"),
        )
        .withColumn("accuracy", safe_divide("matches", "total"))
    )


def sweep_match_bounds(
    verdicts: DataFrame,
    tolerances_bp: Sequence[int] = TOLERANCES_BP,
    thresholds_bp: Sequence[int] = THRESHOLDS_BP,
) -> DataFrame:
    """Compute each variable's accuracy at each tolerance or threshold, given in basis points."""
    kind = col("kind")
    bounds_bp = when(kind == "numeric", lit(list(tolerances_bp))).when(
        kind == "categorical", lit(list(thresholds_bp))
    )
    bound = col("setting_bp") / 10000.0
    return (
        verdicts.withColumn("setting_bp", explode(bounds_bp))
        .groupBy("variable", "setting_bp")
        .agg(*accuracy_columns(_matches(bound, bound)))
    )
