"""Jobs that transform raw filings into documents and chunks, and validate run requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, length, size

from factmill.concurrency import run_concurrently
from factmill.functions.arrays import sum_by
from factmill.functions.filings import non_empty_sections
from factmill.operators import chunking, documents, requests
from factmill.operators.passage_buckets import write_bucketed_passages
from factmill.plans.inputs import JobInputs
from factmill.settings import ChunkingSettings, RunSettings
from factmill.sources.bucketed import compute_bucket_count
from factmill.sources.json_files import (
    read_filing_lines,
    read_truth_files,
    unmatched_files,
)
from factmill.sources.schemas import COMPANY_YEAR_KEY, PASSAGE_KEY
from factmill.sources.storage import Folder, resolve_output_root, write_table
from factmill.sources.tables import table_path

SWEPT_CHUNKINGS = (
    ChunkingSettings(500, 50),
    ChunkingSettings(1000, 100),
    ChunkingSettings(2000, 0),
    ChunkingSettings(2000, 200),
    ChunkingSettings(4000, 400),
)


def ingest_filings(
    spark: SparkSession,
    splits: Mapping[str, str],
    output_dir: str | None = None,
    first_id: int = 0,
) -> DataFrame:
    """Unite JSON Lines splits into the table ``filings.parquet``, which the other jobs read.

    Lines without an id are numbered in reading order, from ``first_id`` at the least. Lines that
    cannot be read go to ``broken_lines``. Returns each stored filing's identity, with the number
    and the total length of its sections.
    """
    root = resolve_output_root(spark, output_dir)
    lines = read_filing_lines(spark, splits, first_id)
    is_malformed = col("broken_line").isNotNull()
    filings, _ = run_concurrently(
        spark,
        lambda: write_table(
            lines.filter(~is_malformed).drop("broken_line"), f"{root}/filings.parquet"
        ),
        lambda: write_table(lines.filter(is_malformed), f"{root}/broken_lines"),
    )
    return filings.select(
        *["doc_id", "split", "split_ord", "cik", "year", "company", "file_name"],
        size(non_empty_sections()).alias("n_sections"),
        sum_by(non_empty_sections(), length).alias("n_chars"),
    )


def ingest_truth_files(
    spark: SparkSession,
    truth_dir: str,
    output_dir: str | None = None,
    doc_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load ground-truth JSON files, named by document ID, into ``doc_annotations.parquet``.

    ``doc_ids`` maps files with other names to their document IDs. Unmatched files are listed in
    ``unmatched_truth_files``.
    """
    root = resolve_output_root(spark, output_dir)
    files = read_truth_files(spark, truth_dir, doc_ids)
    write_table(unmatched_files(files), f"{root}/unmatched_truth_files")
    matched_files = files.dropna(subset="doc_id").drop("path")
    return write_table(matched_files, f"{root}/doc_annotations.parquet")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each filing's company ID and year, and concatenate its sections."""
    docs = documents.assemble_filings(JobInputs(spark, data_dir).filings())
    return docs.select(
        "doc_id", *COMPANY_YEAR_KEY, "company", "file_name", "text", "problem"
    )


def first_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first filing and the number of candidate filings for each company and year."""
    return documents.build_filing_registry(JobInputs(spark, data_dir).table("filings"))


def split_on_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each filing's text on item headings, keeping the headings as separate segments."""
    return documents.split_on_headings(assemble_documents(spark, data_dir))


def section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile section coverage and length by filing year."""
    return documents.section_coverage(JobInputs(spark, data_dir).table("filings"))


def materialize_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] | None = None,
) -> DataFrame:
    """Insert missing documents into the ``documents`` store and return its contents.

    With ``cutoffs``, load n reads the filings that landed before the nth cutoff (all if None).
    """
    store = documents.DocumentStore(
        spark, f"{resolve_output_root(spark, output_dir)}/documents"
    )
    filings = JobInputs(spark, data_dir).filings()
    if cutoffs is None:
        store.load(filings)
    for load_no, cutoff in enumerate(cutoffs or (), 1):
        batch = filings if cutoff is None else filings.filter(col("landed_at") < cutoff)
        store.load(batch, load_no)
    return store.documents()


def build_chunk_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Chunk the first filing per company and year, and write ``chunks`` partitioned by year.

    Filings with an unparseable year or no text are written to ``rejected_filings``.
    """
    root = resolve_output_root(spark, output_dir)
    filings = JobInputs(spark, data_dir).filings()
    docs = documents.first_documents(filings).select(
        "doc_id", *COMPANY_YEAR_KEY, "text"
    )
    chunks = chunking.chunk(docs, settings.chunking)
    chunks = chunks.select(*PASSAGE_KEY, *COMPANY_YEAR_KEY, "text", "char_start")
    chunk_table, _ = run_concurrently(
        spark,
        lambda: write_table(chunks, f"{root}/chunks", partition_by=["doc_year"]),
        lambda: write_table(
            documents.unusable_filings(filings), f"{root}/rejected_filings"
        ),
    )
    return chunk_table


def bucket_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store ``passages.parquet`` anew in buckets. Jobs that read this table shuffle none of it."""
    n_buckets = compute_bucket_count(
        spark, Folder(spark, table_path(data_dir, "passages")).size()
    )
    path = table_path(resolve_output_root(spark, output_dir), "passages")
    return write_bucketed_passages(
        JobInputs(spark, data_dir).table("passages"), path, n_buckets
    )


def chunk_documents(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Split plain-text documents into overlapping chunks."""
    docs = JobInputs(spark, data_dir).table("documents", ["doc_id"])
    return chunking.chunk(docs, settings.chunking)


def chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative character offsets for pre-chunked passages."""
    return chunking.offsets(JobInputs(spark, data_dir).table("passages"))


def chunk_size_sweep(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ChunkingSettings] = SWEPT_CHUNKINGS,
) -> DataFrame:
    """Compare chunking settings by output volume and by how many year series stay in one chunk."""
    return chunking.sweep(assemble_documents(spark, data_dir), candidates)


def validate_target_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's target years, rejecting the request if any entry is invalid."""
    run_requests = requests.distinct_requests(
        JobInputs(spark, data_dir).table("run_requests")
    )
    return requests.check_years(run_requests).select(
        "request_id", inline_outer("entries"), "accepted"
    )


def load_requested_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the filing for each request and flag missing or empty filings.

    Documents are deduplicated across requests and written to ``requested_documents``. Requests
    without a usable filing are written to ``unserved_requests``.
    """
    root = resolve_output_root(spark, output_dir)
    inputs = JobInputs(spark, data_dir)
    run_requests = requests.distinct_requests(inputs.table("run_requests"))
    metadata_columns = ["doc_id", "company", "file_name", "n_chars"]
    docs = requests.requested_documents(run_requests, inputs.filings())
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs = docs.select(
        *COMPANY_YEAR_KEY, "n_candidates", *metadata_columns, "problem", "text"
    )
    request_statuses = (
        requests.locate(run_requests, write_table(docs, f"{root}/requested_documents"))
        .fillna({"n_candidates": 0})
        .select(
            "request_id", *COMPANY_YEAR_KEY, "n_candidates", "status", *metadata_columns
        )
    )
    write_table(
        request_statuses.filter(col("status") != "ok"), f"{root}/unserved_requests"
    )
    return request_statuses
