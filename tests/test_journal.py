"""All models and replies in this file are made up for the tests."""

import json
import math
import os
from collections import Counter

import pytest

from factmill.operators.inference import extract_by_model
from factmill.operators.tasks import explode_obs_years
from factmill.sources.schemas import TASK_KEY
from factmill.sources.task_files import TaskFolder
from tests.odd_tables import VARIABLE_SPECS
from tests.support import frame, collect_sorted_tuples
from tests.test_inference import read_recorded_calls, extract, make_recording_model


def make_crashing_model(n_calls: int, log_dir):
    """Return a model that kills its worker after ``n_calls`` replies to simulate executor loss."""

    def client(request):
        if len(os.listdir(log_dir)) == n_calls:
            os._exit(1)
        return '{"value": 1}'

    return make_recording_model(log_dir, client)


@pytest.mark.parametrize(("journal_seconds", "n_kept"), [(0, 7), (math.inf, 0)])
def test_recovers_journaled_replies_after_crash_before_first_commit(
    spark, tmp_path, journal_seconds, n_kept
):
    store_dir = tmp_path / "calls"
    journal_dir = tmp_path / "calls_journal" / "version-0"
    with pytest.raises(Exception, match="exited unexpectedly"):
        model = make_crashing_model(7, tmp_path / "first")
        extract(
            spark, model, store_dir, 4, max_in_flight=1, journal_seconds=journal_seconds
        )
    if n_kept:
        journal_text = next(journal_dir.rglob("*.json")).read_text()
        (journal_dir / "twice-and-torn.json").write_text(
            f'{journal_text}\n{{"doc_id": 3, "obs_year": 2006, "v'
        )

    second_model = make_recording_model(
        tmp_path / "second", lambda request: '{"value": 2}'
    )
    values = collect_sorted_tuples(
        extract(spark, second_model, store_dir, 4, max_in_flight=3), "value_num"
    )
    assert Counter(values) == Counter({(1,): n_kept, (2,): 20 - n_kept})
    assert len(read_recorded_calls(tmp_path / "second")) == 20 - n_kept
    assert list(journal_dir.parent.iterdir()) == [journal_dir] * (n_kept > 0)


def test_reply_is_reused_only_for_same_context_and_document(spark, tmp_path):
    def run_extraction(run_name: str, texts: list[str]) -> list[tuple]:
        schema = (
            "doc_id long, context string, variable string, ids string, doc_year int"
        )
        contexts = frame(
            spark, schema, [(*row, "reserve", "0", 2006) for row in enumerate(texts)]
        )
        tasks = explode_obs_years(contexts, [2006]).select(*TASK_KEY)
        specs = frame(spark, "variable_specs", VARIABLE_SPECS)
        model = make_recording_model(
            tmp_path / run_name, lambda request: f'["{run_name}"]'
        )
        path = f"{tmp_path}/calls"
        answers = extract_by_model(
            tasks, contexts, specs, model, path, context_recipe={}
        )
        return collect_sorted_tuples(answers, "doc_id", "action", "value_labels")

    run_extraction("a", ["x", "y"])
    expected = [(0, "reused", ["a"]), (1, "changed", ["b"]), (2, "new", ["b"])]
    assert run_extraction("b", ["x", "z", "x"]) == expected
