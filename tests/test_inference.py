"""All models, replies, addresses and keys in this file are made up for the tests."""

import io
import json
import time
import urllib.error
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from factmill.operators import replies
from factmill.operators.inference import (
    Model,
    FatalModelError,
    call_model,
    extract_by_model,
    refresh_by_model,
)
from factmill.operators.tasks import explode_obs_years
from factmill.settings import CallPolicy
from factmill.sources.schemas import TASK_KEY
from factmill.sources.storage import COMPLETE_MARKER, Folder
from tests.odd_tables import REPLY_TEXTS, VARIABLE_SPECS
from tests.support import frame, collect_sorted_tuples

URL = "https://models.invalid/chat"
REQUEST = {"system_msg": "Be brief.", "prompt": "How much?"}


def extract(spark, model, path, n_documents=2, **policy_kwargs):
    schema = "doc_id long, variable string, cik string, doc_year int, ids string, context string"
    rows = [
        (doc_id, "reserve", "7", 2006, "4", "text") for doc_id in range(n_documents)
    ]
    contexts = frame(spark, schema, rows)
    specs = frame(spark, "variable_specs", VARIABLE_SPECS)
    policy = CallPolicy(wait_seconds=0, **policy_kwargs)
    tasks = explode_obs_years(contexts).select(*TASK_KEY)
    return extract_by_model(tasks, contexts, specs, model, str(path), policy)


def make_recording_model(log_dir: Path, client) -> Model:
    """Return a model that writes a file to ``log_dir`` for each call that does not raise."""
    log_dir.mkdir()

    def record_call(request):
        started = time.time()
        reply = client(request)
        call = {**request, "started": started, "ended": time.time()}
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(call))
        return reply

    return Model("made-up", lambda: record_call)


def read_recorded_calls(log_dir: Path) -> list[dict]:
    calls = (json.loads(file.read_text()) for file in log_dir.iterdir())
    return sorted(calls, key=lambda call: call["started"])


def test_failed_calls_are_retried_without_aborting_job(spark, tmp_path):
    def client(request):
        replies_by_year = {
            2002: ['{"value": 1}'],
            2003: ["{", None, '```json\n{"value": 3}\n```'],
            2004: ["no", "no", "no"],
            2005: ["355"],
        }
        return replies_by_year[request["obs_year"]][request["attempt"] - 1]

    extracted = extract(
        spark, Model("made-up", lambda: client), tmp_path, n_documents=1
    )
    assert collect_sorted_tuples(
        extracted, "obs_year", "attempts", "tag", "ids", "error", "value_num"
    ) == [
        (2002, 1, "warranty", "4", None, 1.0),
        (2003, 3, "warranty", "4", None, 3.0),
        (2004, 3, "warranty", "4", "all retries failed", None),
        (2005, 1, "warranty", "4", "invalid_reply", None),
        (2006, 3, "warranty", "4", "all retries failed", None),
    ]


def test_restart_skips_committed_tasks(spark, tmp_path):
    store_dir = tmp_path / "calls"

    def fail_after_first_commit(request):
        if any(store_dir.glob(f"*/*/{COMPLETE_MARKER}")):
            raise FatalModelError("the key was revoked")
        return '{"value": 1}'

    with pytest.raises(PythonException, match="revoked"):
        failing_model = make_recording_model(
            tmp_path / "first", fail_after_first_commit
        )
        extract(spark, failing_model, store_dir, n_documents=12, tasks_per_commit=20)
    for run_name in ("second", "third"):
        model = make_recording_model(
            tmp_path / run_name, lambda request: '{"value": 2}'
        )
        assert extract(spark, model, store_dir, n_documents=12).count() == 60

    n_first, n_second, n_third = (
        len(read_recorded_calls(tmp_path / run_name))
        for run_name in ("first", "second", "third")
    )
    assert 0 < n_first < 60 and n_first + n_second == 60 and n_third == 0


def test_refresh_sends_only_new_or_changed_requests(spark, tmp_path):
    def refresh(
        run_name: str, rows: list[tuple], model_name: str = "first"
    ) -> list[tuple]:
        schema = (
            "doc_id long, variable string, ids string, context string, doc_year int"
        )
        contexts = frame(spark, schema, [(*row, 2006) for row in rows])
        model = replace(
            make_recording_model(
                tmp_path / run_name, lambda request: f'["{run_name}"]'
            ),
            name=model_name,
        )
        specs = frame(spark, "variable_specs", VARIABLE_SPECS)
        answers = refresh_by_model(
            contexts, specs, model, f"{tmp_path}/store", years=[2006]
        )
        results = collect_sorted_tuples(
            answers, "doc_id", "action", "calls", "old_ids", "ids", "value_labels"
        )
        assert len(read_recorded_calls(tmp_path / run_name)) == sum(
            row[2] for row in results
        )
        return results

    refresh(
        "a",
        [(1, "reserve", "0", "x"), (2, "reserve", "0", "x"), (3, "closing", "0", "x")],
    )
    updated_rows = [
        (1, "reserve", "0", "x"),
        (2, "reserve", "1", "y"),
        (3, "closing", "1", "y"),
    ]
    updated_rows.append((4, "reserve", "", ""))
    assert refresh("b", updated_rows) == [
        (1, "reused", 0, "0", "0", ["a"]),
        (2, "changed", 1, "0", "1", ["b"]),
        (3, "reused", 0, "0", "1", ["a"]),
        (4, "new", 1, None, "", ["b"]),
    ]
    assert {row[1] for row in refresh("c", updated_rows)} == {"reused"}
    assert {row[1] for row in refresh("d", updated_rows, "second")} == {"changed"}


def test_commit_does_not_list_previous_commits(spark, tmp_path, monkeypatch):
    listed_paths, original_glob = [], Folder.glob

    def glob_spy(folder, pattern):
        listed_paths.extend(matches := original_glob(folder, pattern))
        return matches

    monkeypatch.setattr(Folder, "glob", glob_spy)
    model = Model("made-up", lambda: lambda request: "{}")
    assert (
        extract(spark, model, tmp_path, n_documents=6, tasks_per_commit=5).count() == 30
    )
    assert (
        sum(str(tmp_path) in path for path in listed_paths)
        == len(list(tmp_path.iterdir()))
        == 6
    )


@pytest.mark.parametrize(
    ("policy", "least_gaps"),
    [
        (CallPolicy(wait_seconds=0.2), [0.2, 0.4]),
        (CallPolicy(wait_seconds=0, max_in_flight=2, calls_per_minute=300), [0.3, 0.3]),
    ],
)
def test_retry_backoff_and_rate_limiting(spark, tmp_path, policy, least_gaps):
    model = make_recording_model(tmp_path / "log", lambda request: "not JSON")
    call_model(frame(spark, "doc_id long", [(1,)]), model.connect, policy).collect()
    start_times = [call["started"] for call in read_recorded_calls(tmp_path / "log")]
    assert len(start_times) == 3
    assert all(
        b - a >= min_gap
        for a, b, min_gap in zip(start_times, start_times[1:], least_gaps)
    )


def test_call_is_retried_iff_reply_fails_parsing(spark):
    texts = [*REPLY_TEXTS, '{"value": 1, "value": 2}', "-Infinity", '["\t"]', "[1e999]"]
    prompts = frame(spark, "doc_id long, prompt string", enumerate(texts))
    echoed = call_model(
        prompts, lambda: lambda r: r["prompt"], CallPolicy(wait_seconds=0)
    )
    parsed = replies.parse_replies(echoed).collect()
    assert [row.attempts == 3 for row in parsed] == [
        row.status == "failed" for row in parsed
    ]
