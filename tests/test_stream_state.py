"""Streaming jobs skip table lookups for data already held in state. All rows are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from factmill.sources.schemas import TABLE_SCHEMAS
from factmill.streaming.evaluation import RunAccuracyJob
from factmill.streaming.feeding import read_stream
from factmill.streaming.filings import RequestMatchingJob
from tests.support import make_arrow_table, frame, collect_sorted_tuples

GROUND_TRUTH_SCHEMA = (
    "doc_id long, obs_year int, variable string, value_type string, value_num double, "
    "value_labels array<string>"
)
RIGHT = '{"value": 5}'
WRONG = '{"value": 9}'
CUT_OFF = '{"val'
SECONDS_PER_DAY = 86_400


def timestamp_for_day(day_offset: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def deliver(job, folder, **records_by_table: list[dict]) -> list[tuple]:
    """Write each table's records, process them as one batch, and return the job's result."""
    for table, records in records_by_table.items():
        (folder / table).mkdir(exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            records, make_arrow_table(TABLE_SCHEMAS[table], []).schema
        )
        pq.write_table(
            arrow_table,
            folder / table / f"{len(list((folder / table).iterdir()))}.parquet",
        )
    streams = (
        read_stream(job.spark, table, f"{folder}/{table}") for table in records_by_table
    )
    job.start(*streams).awaitTermination()
    return collect_sorted_tuples(job.result())


def corrupt_files(folder) -> None:
    files = list(folder.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("corrupted for the test, so that reading it fails")


def test_stored_verdict_is_read_only_when_answer_is_superseded(spark, tmp_path):
    truth = frame(
        spark,
        GROUND_TRUTH_SCHEMA,
        [(n, 2005, "debt", "number", 5.0, None) for n in range(5)],
    )
    variables = frame(spark, "variable string, kind string", [("debt", "numeric")])
    job = RunAccuracyJob(spark, f"{tmp_path}/job", truth, variables)

    def run_batch(*replies: tuple) -> tuple:
        defaults = {
            "run_id": 1,
            "obs_year": 2005,
            "variable": "debt",
            "model": "m",
            "sent_at": timestamp_for_day(0),
        }
        columns = "reply_id", "doc_id", "attempt", "content"
        records = [defaults | dict(zip(columns, reply)) for reply in replies]
        ((_, total, matches, n_failed, _),) = deliver(
            job, tmp_path, model_replies=records
        )
        return total, matches, n_failed

    assert run_batch((10, 1, 1, RIGHT), (20, 2, 1, CUT_OFF), (30, 3, 2, None)) == (
        3,
        1,
        2,
    )
    corrupt_files(tmp_path / "job/verdicts")
    duplicate = (10, 1, 1, RIGHT)
    redundant_attempt = (11, 1, 2, WRONG)
    retry = (21, 2, 2, RIGHT)
    assert run_batch(
        duplicate, redundant_attempt, retry, (29, 3, 1, None), (42, 4, 3, WRONG)
    ) == (4, 2, 1)
    assert run_batch((41, 4, 2, RIGHT)) == (4, 3, 1)
    assert run_batch((40, 4, 1, '{"value": null}')) == (4, 2, 2)


def test_stored_requests_are_read_only_when_new_filing_can_match(spark, tmp_path):
    job = RequestMatchingJob(spark, f"{tmp_path}/job", n_shards=1)

    def run_batch(requests: list[tuple], filings: list[tuple]) -> list[tuple]:
        request_records = [
            {"request_id": n, "cik": cik, "requested_at": timestamp_for_day(day)}
            for n, cik, day in requests
        ]
        filing_records = [
            {
                "doc_id": n,
                "split": "train",
                "cik": cik,
                "landed_at": timestamp_for_day(day),
            }
            for n, cik, day in filings
        ]
        return deliver(
            job, tmp_path, run_requests=request_records, filings=filing_records
        )

    resolved = [(1, "ready", 70, 0), (2, "expired", None, None)]
    assert run_batch([(1, "7", 2), (2, "8", 2)], [(70, "7", 1)]) == resolved
    corrupt_files(tmp_path / "job/requests")
    amendment = (71, "7", 3)
    late_filing = (80, "8", 10)
    resolved.append((3, "ready", 70, 0))
    pending = (4, "expired", None, None)
    assert run_batch([(3, "7", 4), (4, "9", 4)], [amendment, late_filing]) == [
        *resolved,
        pending,
    ]
    fulfilled = [
        (4, "waited", 90, 7 * SECONDS_PER_DAY),
        (5, "waited", 90, 5 * SECONDS_PER_DAY),
    ]
    assert run_batch([(5, "9", 6)], [(90, "9", 11)]) == resolved + fulfilled
    assert run_batch([], [(91, "9", 5)]) == [
        *resolved,
        (4, "waited", 91, SECONDS_PER_DAY),
        (5, "ready", 91, 0),
    ]
