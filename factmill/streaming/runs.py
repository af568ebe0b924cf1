"""Entry points that run each streaming job until all available input is processed.

When rerun with the same ``output_dir``, e.g. by a scheduler, a job resumes from its checkpoint and
ingests only new files. To run a job continuously, instantiate it and call ``start`` with a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factmill.functions.values import format_labels
from factmill.plans.inputs import JobInputs
from factmill.settings import RunSettings
from factmill.sources.schemas import SECTIONS
from factmill.sources.storage import resolve_output_root
from factmill.streaming.evaluation import CallMetricsJob, RunAccuracyJob, GroundTruthJob
from factmill.streaming.feeding import run_incremental
from factmill.streaming.filings import (
    FilingChunksJob,
    FilingRegistryJob,
    LatestFactsJob,
    RequestMatchingJob,
)
from factmill.streaming.search import (
    QuestionAnsweringJob,
    SearchAlertsJob,
    TermStatisticsJob,
)


def stream_chunk_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Assemble and chunk incoming filings, appending each chunk exactly once."""
    job = FilingChunksJob(
        spark,
        f"{resolve_output_root(spark, output_dir)}/filing_chunks",
        settings.chunking,
    )
    return run_incremental(job, data_dir, "filings")


def stream_first_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the registry of first filings as duplicates and amendments arrive."""
    job = FilingRegistryJob(
        spark, f"{resolve_output_root(spark, output_dir)}/filing_register"
    )
    return run_incremental(job, data_dir, "filings", unused=SECTIONS)


def stream_extract_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract yearly series from incoming filings and upsert each company's latest figures."""
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/latest_figures"
    job = LatestFactsJob(spark, path, inputs.table("variable_specs"))
    return run_incremental(job, data_dir, "filings")


def stream_fulfil_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match run requests to filings as both arrive; a request expires after seven days."""
    job = RequestMatchingJob(
        spark, f"{resolve_output_root(spark, output_dir)}/request_fulfilment"
    )
    return run_incremental(job, data_dir, "run_requests", "filings", unused=SECTIONS)


def stream_term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the index's term statistics as passages arrive."""
    job = TermStatisticsJob(
        spark, f"{resolve_output_root(spark, output_dir)}/term_statistics"
    )
    return run_incremental(job, data_dir, "passages")


def stream_answer_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer incoming questions about documents using an index that is built once."""
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/question_answers"
    return run_incremental(
        QuestionAnsweringJob(spark, path, inputs.passages()), data_dir, "doc_questions"
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_baseline_year: int = 2006,
) -> DataFrame:
    """Emit an alert for each incoming passage that meets the score threshold for a saved search."""
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/search_alerts"
    baseline = inputs.passages().filter(col("year") <= last_baseline_year)
    job = SearchAlertsJob(spark, path, baseline, inputs.table("saved_searches"))
    return run_incremental(job, data_dir, "passages")


def stream_run_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Update each run's accuracy as replies arrive, including retries and duplicates."""
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_root(spark, output_dir)}/run_accuracy"
    job = RunAccuracyJob(
        spark, path, inputs.truth(), inputs.variables(), settings.bounds
    )
    return run_incremental(job, data_dir, "model_replies")


def stream_call_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly rate-limit, error and latency metrics for model calls."""
    job = CallMetricsJob(spark, f"{resolve_output_root(spark, output_dir)}/call_health")
    return run_incremental(job, data_dir, "model_replies", unused=["content"])


def stream_truth_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the flattened ground truth table from new and corrected annotation files."""
    job = GroundTruthJob(spark, f"{resolve_output_root(spark, output_dir)}/truth_table")
    ground_truth = run_incremental(job, data_dir, "doc_annotations")
    return ground_truth.withColumn("value_labels", format_labels("value_labels")).drop(
        "source_chunk_ids"
    )
