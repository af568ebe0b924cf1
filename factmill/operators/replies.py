"""Parse logged model replies and resolve each task's attempts to a single answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from factmill.functions import values
from factmill.operators.sizing import with_pushdown_barrier
from factmill.operators.strict_json import with_json
from factmill.settings import CallPolicy
from factmill.sources.schemas import RUN_TASK_KEY, TASK_KEY

ANSWER_COLUMNS = [*values.VALUE_COLUMNS, "source_text"]
# Error recorded when all of a task's attempts fail.
RETRIES_EXHAUSTED = "all retries failed"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply's ``content`` into a ``status``, a typed value and ``source_text``.

    The status is 'failed' for invalid JSON, 'invalid_reply' for a top-level scalar, else 'ok'.
    A top-level array is treated as the value. Values of unsupported types go in ``raw_value``.
    """
    text, json, value, value_schema = (
        col(name) for name in ("unfenced", "json", "value", "shape")
    )
    is_array = text.startswith("[")
    status = (
        when(json.isNull(), "failed")
        .when(is_array | text.startswith("{"), "ok")
        .otherwise("invalid_reply")
    )
    return (
        with_json(
            replies.withColumn("unfenced", values.strip_code_fence(col("content"))),
            text,
        )
        .withColumn(
            "value", when(is_array, json).otherwise(values.json_field(json, "value"))
        )
        .withColumn("shape", schema_of_variant(value))
        .withColumn("value_num", values.json_number(value, value_schema))
        .withColumn("value_labels", values.json_labels(value, value_schema))
        .select(
            *replies.columns,
            status.alias("status"),
            values.value_type(
                value_schema, col("value_num"), col("value_labels")
            ).alias("value_type"),
            "value_num",
            "value_labels",
            values.json_string(values.json_field(json, "source_text")).alias(
                "source_text"
            ),
            value.alias("raw_value"),
        )
        .withColumn(
            "raw_value", when(col("value_type") == "other", to_json("raw_value"))
        )
    )


def resolve_replies(replies: DataFrame, policy: CallPolicy = CallPolicy()) -> DataFrame:
    """Return one row per run and task with its ``model``, ``outcome`` and answer.

    The answer comes from the earliest attempt that returned valid JSON. Duplicate rows affect none
    of the aggregates, so the log needs no deduplication. Streaming input is supported but omits
    ``n_calls``, the only column that requires all of a task's reply ids.
    """
    order_cols = ["attempt", "reply_id"]

    def select_reply(*columns: str) -> Column:
        """Select the earliest valid JSON reply as a struct, or a failed one if there is none."""
        return F.min(
            struct((col("status") == "failed").alias("failed"), *order_cols, *columns)
        )

    is_resolved = ~col("reply.failed")
    outcome = (
        when(is_resolved, col("reply.status"))
        .when(col("last_attempt") >= policy.max_attempts, RETRIES_EXHAUSTED)
        .otherwise("unfinished")
    )
    counts = {} if replies.isStreaming else {"n_calls": count_distinct("reply_id")}
    return (
        parse_replies(replies)
        .groupBy(*RUN_TASK_KEY)
        .agg(
            select_reply("status", *values.VALUE_COLUMNS).alias("reply"),
            # Aggregated separately so the many jobs that don't use it neither read nor shuffle it.
            select_reply("source_text").alias("quoted"),
            F.min(struct(*order_cols, "model")).alias("first"),
            F.max("attempt").alias("last_attempt"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select(
            *RUN_TASK_KEY,
            "first.model",
            outcome.alias("outcome"),
            *counts,
            when(is_resolved, col("reply.reply_id")).alias("reply_id"),
            *(f"reply.{name}" for name in values.VALUE_COLUMNS),
            "quoted.source_text",
        )
    )


def pending_tasks(planned: DataFrame, answers: DataFrame) -> DataFrame:
    """Return planned tasks that no run has answered, with run and call counts and a ``reason``."""
    task_stats = answers.groupBy(*TASK_KEY).agg(
        F.count("*").alias("n_runs"),
        F.sum("n_calls").alias("n_calls"),
        bool_or(col("outcome") == "ok").alias("is_done"),
        bool_or(col("outcome") == "unfinished").alias("was_interrupted"),
    )
    reason = (
        when(col("n_runs") == 0, "never_asked")
        .when(col("was_interrupted"), "interrupted")
        .otherwise("failed")
    )
    return (
        planned.join(task_stats, TASK_KEY, "left")
        .fillna({"n_runs": 0, "n_calls": 0, "is_done": False})
        .filter(~col("is_done"))
        .select(*TASK_KEY, "n_runs", "n_calls", reason.alias("reason"))
    )


def retry_statistics(
    replies: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Summarize calls, retries, failures, backoff time and latency per model and variable.

    Percentiles are exact. They are computed from a histogram with one row per millisecond value,
    which avoids sorting or collecting the individual calls of a high-volume model.
    """
    group_cols = ["model", "variable"]
    calls = with_pushdown_barrier(
        parse_replies(replies).select(
            "reply_id",
            *group_cols,
            "attempt",
            "latency_ms",
            (col("status") == "failed").alias("failed"),
            col("content").isNull().alias("is_empty"),
        )
    ).distinct()
    attempt = col("attempt")
    failed = col("failed")
    is_empty = col("is_empty")
    has_backoff = failed & attempt.between(1, policy.max_attempts - 1)
    counters = {
        "n_calls": F.count("*"),
        "n_retries": count_if(attempt > 1),
        "n_no_content": count_if(is_empty),
        "n_bad_json": count_if(failed & ~is_empty),
        "wait_seconds": F.sum(
            when(has_backoff, attempt * policy.wait_seconds).otherwise(0)
        ),
    }
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        calls.groupBy(*group_cols, "latency_ms")
        .agg(*(value.alias(name) for name, value in counters.items()))
        .withColumn("n", when(col("latency_ms").isNotNull(), col("n_calls")))
        .withColumn("n_so_far", F.sum("n").over(group_window.orderBy("latency_ms")))
        .withColumn("n_timed", F.sum("n").over(group_window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("n_so_far") * 100 >= col("n_timed") * percent
        return F.min(when(reaches_percentile, col("latency_ms"))).alias(
            f"p{percent}_ms"
        )

    totals = (F.sum(name).cast("long").alias(name) for name in counters)
    return histogram.groupBy(*group_cols).agg(*totals, percentile(50), percentile(95))
