"""Default SparkSession setup. Every job also accepts a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# JSON allows duplicate keys (the last value is used), but Spark rejects them by default.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_DEFAULT_CONF = {
    **_REQUIRED_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Many plans share the same stages. Reuse cached generated code so each compiles only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("factmill").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the library's required config to an existing session before running any job.

    The setting is never reverted, so jobs that share the session see a consistent value.
    """
    for name, value in _REQUIRED_CONF.items():
        if spark.conf.get(name) != value:
            spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already set.

    Python workers need several times the batch size in memory, and long texts fill Spark's
    default 64 MB batches.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, _ARROW_BATCH_BYTES)
