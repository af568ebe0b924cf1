"""Jobs that load ground truth and logged model replies, score the replies and build reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, nullif, size

from factmill.concurrency import run_concurrently
from factmill.functions.arrays import join_with_commas
from factmill.functions.values import format_labels
from factmill.operators import agreement, diagnosis, replies, scoring, truth
from factmill.operators.chunking import chunk
from factmill.operators.documents import first_documents
from factmill.operators.grounding import ground_quotes
from factmill.operators.series import locate_evidence
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.tasks import leaked_answers
from factmill.plans.inputs import JobInputs
from factmill.settings import RunSettings
from factmill.sources import reports
from factmill.sources.schemas import PASSAGE_KEY, RUN_TASK_KEY, TASK_KEY
from factmill.sources.storage import materialize, resolve_output_root, write_table

_REPORT_KEY = ["run_id", "doc_id"]


def _format_label_columns(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumns(
        {name: format_labels(name) for name in names or ["value_labels"]}
    )


def store_ground_truth(annotations: DataFrame, root: str) -> DataFrame:
    """Write ``ground_truth`` and ``rejected_truth_files`` under ``root`` and return the former."""
    parsed_files = materialize(truth.parse_files(annotations), "truth-files")
    truth_df, _ = run_concurrently(
        annotations.sparkSession,
        lambda: write_table(truth.current_truth(parsed_files), f"{root}/ground_truth"),
        lambda: write_table(
            truth.unusable_files(parsed_files), f"{root}/rejected_truth_files"
        ),
    )
    return truth_df


def load_ground_truth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON annotation files into one expected value per document, year and variable."""
    annotations = JobInputs(spark, data_dir).annotations()
    truth_df = store_ground_truth(annotations, resolve_output_root(spark, output_dir))
    return _format_label_columns(truth_df).withColumn(
        "source_chunk_ids", join_with_commas("source_chunk_ids")
    )


def audit_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ground-truth file and count its errors before it is used for scoring."""
    inputs = JobInputs(spark, data_dir)
    filing_doc_ids, passage_doc_ids = (
        inputs.table(name).select("doc_id") for name in ("filings", "passages")
    )
    parsed_files = truth.parse_files(inputs.annotations())
    return truth.audit_files(
        parsed_files,
        inputs.table("variable_specs"),
        filing_doc_ids.union(passage_doc_ids),
    )


def locate_truth_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Find the chunks that contain each labelled value, to backfill and validate citations.

    Writes the ground truth to ``cited_truth`` with both the detected and the annotated citations.
    """
    inputs = JobInputs(spark, data_dir)
    columns = [*PASSAGE_KEY, "text"]
    truth_df = materialize(inputs.truth(), "truth")
    passages = inputs.passages().select(columns)
    labelled_doc_ids = broadcast_if_small(truth_df.select("doc_id").distinct())
    unchunked_doc_ids = labelled_doc_ids.join(
        passages.select("doc_id").distinct(), "doc_id", "left_anti"
    )
    filings = first_documents(inputs.filings()).join(
        broadcast_if_small(unchunked_doc_ids), "doc_id", "left_semi"
    )
    filing_chunks = chunk(filings.select("doc_id", "text"), settings.chunking).select(
        columns
    )
    chunks = materialize(
        passages.join(labelled_doc_ids, "doc_id", "left_semi").union(filing_chunks),
        "chunks",
    )
    evidence = locate_evidence(truth_df, chunks, settings.bounds)
    cited_truth = write_table(
        evidence, f"{resolve_output_root(spark, output_dir)}/cited_truth"
    )
    return cited_truth.select(
        *TASK_KEY, join_with_commas("found_ids").alias("found_ids"), "verdict"
    )


def detect_answer_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected values that appear in a variable's own prompt text or queries."""
    inputs = JobInputs(spark, data_dir)
    return leaked_answers(inputs.truth(), inputs.variables(), inputs.queries())


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into a typed value and flag replies that are not valid JSON."""
    raw_replies = JobInputs(spark, data_dir).table("model_replies", ["reply_id"])
    parsed = replies.parse_replies(raw_replies.select("reply_id", "content").distinct())
    return _format_label_columns(parsed.drop("content", "raw_value"))


def resolve_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the logged attempts for each run and task to a single answer or failure."""
    return _format_label_columns(JobInputs(spark, data_dir).answers())


def retry_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure and retry overhead (calls, wait time, latency) per model and variable."""
    return replies.retry_statistics(
        JobInputs(spark, data_dir).table("model_replies", ["reply_id"])
    )


def score_model_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Score each run's answers as a match, miss or error and write the ``comparisons`` table."""
    scored_runs = JobInputs(spark, data_dir, settings).judged_runs()
    comparisons = scored_runs.select(*RUN_TASK_KEY, "model", *scoring.VERDICT_COLUMNS)
    return write_table(
        comparisons, f"{resolve_output_root(spark, output_dir)}/comparisons"
    )


def accuracy_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Report accuracy overall and by run, model, variable and observation year."""
    return scoring.accuracy_by_level(JobInputs(spark, data_dir, settings).judged_runs())


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's accuracy across a range of tolerances or Jaccard thresholds."""
    return scoring.sweep_match_bounds(JobInputs(spark, data_dir).judged_runs())


def write_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
    run_time: datetime | None = None,
) -> DataFrame:
    """Write one nested report per run and document to ``report_json``; return the year entries."""
    path = f"{resolve_output_root(spark, output_dir)}/report_json"
    extraction_error = nullif("outcome", lit("ok"))
    scored_runs = (
        JobInputs(spark, data_dir, settings)
        .judged_runs()
        .withColumn("extraction_error", extraction_error)
    )
    entries = reports.year_entries(scored_runs, _REPORT_KEY)
    reports.write_json(reports.nest(entries, _REPORT_KEY, run_time), path)
    return reports.outline(reports.read_json(spark, path, _REPORT_KEY), _REPORT_KEY)


def export_results_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write extracted and expected values to ``results_csv`` and return the records read back."""
    path = f"{resolve_output_root(spark, output_dir)}/results_csv"
    reports.write_csv(
        JobInputs(spark, data_dir, settings).judged_runs(), path, _REPORT_KEY
    )
    return _format_label_columns(
        reports.read_csv(spark, path, _REPORT_KEY),
        "extracted_labels",
        "expected_labels",
    )


def label_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical answer's common, missing and extra labels against the ground truth."""
    overlap_columns = ["common", "missing", "extra"]
    return diagnosis.label_overlap(JobInputs(spark, data_dir).judged_runs()).select(
        *RUN_TASK_KEY,
        *(format_labels(name).alias(f"{name}_labels") for name in overlap_columns),
        size("common").alias("n_common"),
        size(concat(*overlap_columns)).alias("n_union"),
    )


def label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of model answers for each label."""
    return diagnosis.label_precision_recall(JobInputs(spark, data_dir).judged_runs())


def numeric_miss_causes(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Classify numeric misses by cause, such as a wrong sign, unit or year, or a near miss."""
    inputs = JobInputs(spark, data_dir, settings)
    return diagnosis.classify_numeric_misses(
        inputs.judged_runs(), inputs.truth(), settings.bounds
    )


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's regressions and fixes relative to the previous run of the same tasks."""
    inputs = JobInputs(spark, data_dir)
    return diagnosis.count_regressions(
        inputs.judged_runs(), inputs.table("model_replies")
    )


def compare_rules_with_models(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compare each model with the rule baseline on labelled tasks, to show where it adds value."""
    inputs = JobInputs(spark, data_dir, settings)
    return diagnosis.compare_rules_to_models(
        inputs.judged_runs(), inputs.judged_rules()
    )


def explain_rule_misses(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Attribute each numeric miss in rule-based extraction to the queries, anchors or label."""
    inputs = JobInputs(spark, data_dir, settings)
    return diagnosis.classify_rule_misses(
        inputs.judged_rules(), inputs.passages(), inputs.variables(), settings.bounds
    )


def bootstrap_accuracy(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Bootstrap a 95% CI for each model's accuracy, resampling documents rather than answers."""
    return diagnosis.bootstrap_accuracy(
        JobInputs(spark, data_dir).judged_runs(), seed=seed
    )


def sample_review_queue(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 20 scored answers per variable and outcome for manual review or labelling."""
    return diagnosis.stratified_sample(
        JobInputs(spark, data_dir).judged_runs(), seed=seed
    )


def consensus_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate answers across runs into one consensus value per document, year and variable."""
    inputs = JobInputs(spark, data_dir)
    return _format_label_columns(
        agreement.consensus(inputs.answers(), inputs.table("variable_specs"))
    )


def estimate_model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's reliability per variable from agreement alone, without ground truth."""
    return agreement.model_reliability(JobInputs(spark, data_dir).answers())


def check_quote_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the evidence quoted by a model appears in the source document."""
    inputs = JobInputs(spark, data_dir)
    return ground_quotes(inputs.answers(), inputs.passages(), inputs.filings())
