"""Jobs that track companies across annual reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factmill.operators import history
from factmill.operators.linking import link_companies
from factmill.operators.similarity import align_with_prior_year
from factmill.plans.inputs import JobInputs
from factmill.settings import RunSettings
from factmill.sources.storage import materialize, resolve_output_root


def upsert_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    deliveries: Sequence[str] = ("true",),
) -> DataFrame:
    """Upsert rule-extracted figures into the ``facts`` table; newer reports take precedence.

    Each SQL predicate in ``deliveries`` selects one batch to merge. The default is a single batch.
    """
    table = history.FactTable(spark, f"{resolve_output_root(spark, output_dir)}/facts")
    extractions = JobInputs(spark, data_dir, settings).rule_extractions()
    figures = materialize(extractions.select(*table.columns), "figures")
    for condition in deliveries:
        table.merge(figures.filter(condition))
    return table.figures()


def detect_restatements(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Find figures that differ between a company's earlier and later reports."""
    inputs = JobInputs(spark, data_dir, settings)
    passages = inputs.table("passages")
    return history.restatements(inputs.rule_extractions(), passages, settings.bounds)


def label_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which divisions and regions are added to or removed from a company's reports."""
    inputs = JobInputs(spark, data_dir)
    return history.label_changes(inputs.passages(), inputs.table("label_vocab"))


def align_prior_year_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each passage to the most similar one in the company's prior report to find new text."""
    return align_with_prior_year(JobInputs(spark, data_dir).passages())


def section_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year change in each section of a company's filing."""
    return history.section_drift(JobInputs(spark, data_dir).table("filings"))


def link_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link company IDs by shared names so that time series continue across re-registrations."""
    return link_companies(JobInputs(spark, data_dir).table("filings"))
