"""Test recovery by failing each streaming job after it writes a batch, then restarting it."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factmill.functions.values import format_labels
from factmill.plans.inputs import JobInputs
from factmill.sources.schemas import TABLE_SCHEMAS
from factmill.streaming import evaluation, filings, runs, search
from factmill.streaming.feeding import read_stream
from factmill.streaming.job import DEFAULT_SHARDS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_named_query,
    collect_sorted_tuples,
)

SHARD_ROWS = 8

# Job name -> (job class, source tables, factory for extra constructor arguments).
STREAMS = {
    "stream_chunk_filings": (filings.FilingChunksJob, ["filings"], lambda inputs: []),
    "stream_first_filings": (filings.FilingRegistryJob, ["filings"], lambda inputs: []),
    "stream_extract_facts": (
        filings.LatestFactsJob,
        ["filings"],
        lambda inputs: [inputs.table("variable_specs")],
    ),
    "stream_fulfil_requests": (
        filings.RequestMatchingJob,
        ["run_requests", "filings"],
        lambda inputs: [],
    ),
    "stream_term_statistics": (
        search.TermStatisticsJob,
        ["passages"],
        lambda inputs: [],
    ),
    "stream_answer_questions": (
        search.QuestionAnsweringJob,
        ["doc_questions"],
        lambda inputs: [inputs.passages(), SHARD_ROWS],
    ),
    "stream_search_alerts": (
        search.SearchAlertsJob,
        ["passages"],
        lambda inputs: [
            inputs.passages().filter("year <= 2006"),
            inputs.table("saved_searches"),
        ],
    ),
    "stream_run_accuracy": (
        evaluation.RunAccuracyJob,
        ["model_replies"],
        lambda inputs: [inputs.truth(), inputs.variables()],
    ),
    "stream_call_health": (
        evaluation.CallMetricsJob,
        ["model_replies"],
        lambda inputs: [],
    ),
    "stream_truth_updates": (
        evaluation.GroundTruthJob,
        ["doc_annotations"],
        lambda inputs: [],
    ),
}


def run_with_a_crash(inputs: JobInputs, name: str, folder):
    job_class, tables, make_args = STREAMS[name]

    class CrashingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    def write_batch(file_index: int, row_slice: slice) -> None:
        for table in tables:
            (folder / table).mkdir(exist_ok=True)
            arrow_table = make_arrow_table(
                TABLE_SCHEMAS[table], EDGE_CASE_TABLES[table][row_slice]
            )
            pq.write_table(arrow_table, folder / table / f"{file_index}.parquet")

    def run_job(job_type):
        job = job_type(inputs.spark, f"{folder}/job", *make_args(inputs))
        streams = (
            read_stream(inputs.spark, table, f"{folder}/{table}") for table in tables
        )
        job.start(*streams).awaitTermination()
        return job

    write_batch(0, slice(2, None, 3))
    run_job(CrashingJob)
    write_batch(1, slice(1, None, 3))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(CrashingJob)
    write_batch(2, slice(0, None, 3))
    return run_job(job_class)


@pytest.fixture(scope="module")
def recovered(spark, odd_dir, tmp_path_factory):
    inputs = JobInputs(spark, odd_dir)
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_with_a_crash, inputs, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(recovered, odd_dir, name):
    result = recovered[name].result().result()
    if "value_labels" in result.columns:
        result = result.withColumn("value_labels", format_labels("value_labels"))
    expected = run_named_query(odd_dir, name)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("name", "key", "expected"),
    [
        ("stream_chunk_filings", "doc_id", [5, 9, 10, 13]),
        ("stream_truth_updates", "file_id", [4, 5, 8, 9, 10]),
    ],
)
def test_invalid_rows_are_quarantined_once(recovered, name, key, expected):
    assert collect_sorted_tuples(recovered[name].result().rejected.rows(), key) == [
        (n,) for n in expected
    ]


@pytest.mark.parametrize(
    ("name", "table", "late", "key"),
    [
        ("stream_run_accuracy", "verdicts", 327, "49L, 2L"),
        ("stream_fulfil_requests", "requests", 0, "'7', 2006"),
    ],
)
def test_late_row_lookup_reads_only_matching_shard(
    spark, odd_dir, tmp_path, name, table, late, key
):
    job_class, sources, make_args = STREAMS[name]
    job = job_class(spark, f"{tmp_path}/job", *make_args(JobInputs(spark, odd_dir)))

    def run_batch(file_index: int, rows_by_source: dict) -> None:
        for source, rows in rows_by_source.items():
            (tmp_path / source).mkdir(exist_ok=True)
            file_path = tmp_path / source / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(TABLE_SCHEMAS[source], rows), file_path)
        streams = (
            read_stream(spark, source, f"{tmp_path}/{source}") for source in sources
        )
        job.start(*streams).awaitTermination()

    rows_by_source = {source: list(EDGE_CASE_TABLES[source]) for source in sources}
    late_row = rows_by_source[sources[-1]].pop(late)
    run_batch(0, rows_by_source)
    target_shard = (
        f"shard={spark.sql(f'SELECT pmod(hash({key}), {DEFAULT_SHARDS})').first()[0]}"
    )
    stored_files = tmp_path.glob(f"job/{table}/**/*.parquet")
    other_shard_files = [
        file for file in stored_files if target_shard not in file.parts
    ]
    for file in other_shard_files:
        file.write_text("corrupted for the test, so that reading it fails")
    run_batch(1, {sources[-1]: [late_row]})
    assert other_shard_files
    assert_same_rows(job.result(), run_named_query(odd_dir, name))


def test_rerun_does_not_reprocess_input_file(spark, odd_dir, tmp_path):
    first_result = runs.stream_first_filings(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        runs.stream_first_filings(spark, odd_dir, str(tmp_path)), first_result
    )
    assert len(list(tmp_path.glob("filing_register/register/version=*"))) == 3


def test_directory_source_is_streamed_incrementally_without_staging(
    spark, odd_dir, tmp_path
):
    folder = tmp_path / "filings.parquet"
    folder.mkdir()
    for file_indices in ([0, 1, 2], [3]):
        for file_index in file_indices:
            arrow_table = make_arrow_table(
                TABLE_SCHEMAS["filings"], EDGE_CASE_TABLES["filings"][file_index::4]
            )
            pq.write_table(arrow_table, folder / f"{file_index}.parquet")
        registry = runs.stream_first_filings(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(registry, run_named_query(odd_dir, "stream_first_filings"))
    assert len(list(tmp_path.glob("out/filing_register/register/version=*"))) == 4
    assert not list(tmp_path.rglob("landing"))
