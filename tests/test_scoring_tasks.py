"""Each task scores a bounded number of passages, regardless of corpus size."""

import re
from dataclasses import replace

import pytest

from factmill.operators import index
from factmill.operators.sizing import get_hash_partitioning
from factmill.plans.inputs import JobInputs
from factmill.plans.retrieval import top_k_per_query
from factmill.sources import tables
from factmill.sources.schemas import PASSAGE_KEY, VARIABLE_QUERY_KEY
from factmill.sources.storage import Folder
from tests.support import assert_same_rows, frame, physical_plan, run_named_query


def test_passage_partition_count_scales_with_input_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(Folder, "size", lambda _: 800 << 20)
    assert get_hash_partitioning(JobInputs(spark, odd_dir).passages()) == (
        PASSAGE_KEY,
        200,
    )


def test_unpartitioned_passages_are_repartitioned_for_scoring(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(index, "_TASK_PASSAGES", 2)
    hits = top_k_per_query(spark, odd_dir)
    n_tasks = JobInputs(spark, odd_dir).passages().count() // 2
    assert f", {n_tasks}), REPARTITION_BY_NUM" in physical_plan(hits)
    assert_same_rows(hits, run_named_query(odd_dir, "top_k_per_query"))


def test_scores_are_aggregated_by_passage_key_without_sort(spark, odd_dir):
    inputs = JobInputs(spark, odd_dir)
    scores = index.PassageIndex.fit(inputs.passages()).scores(
        inputs.queries(), VARIABLE_QUERY_KEY
    )
    plan = re.sub(r"#\d+L?", "", physical_plan(scores))
    keys = re.findall(r"Aggregate\(keys?=\[(.*?)\], functions", plan)
    assert {key for key in keys if "doc_id" in key} == {"doc_id, chunk_id"}
    assert "Sort [doc_id" not in plan


def test_small_query_set_path_matches_general_scoring_path(spark, monkeypatch):
    texts = ["all a a b", "all b c", "all", "all " + "a c d " * 1000]
    rows = [(1, n, 2006, text) for n, text in enumerate(texts)] + [
        (None, None, None, "all a")
    ]
    passages = frame(
        spark, "doc_id long, chunk_id long, year int, text string", rows + rows[:1]
    )
    query_rows = [
        ("x", "a all new"),
        ("y", "b"),
        ("y", "b c"),
        (None, "c"),
        ("z", "all"),
        ("e", None),
    ]
    queries = frame(spark, "name string, query_text string", query_rows)
    passage_index = index.PassageIndex.fit(passages)
    small_set_scores = passage_index.scores(queries, ["name"]).toArrow()
    monkeypatch.setattr(index, "_FEW_QUERIES", 0)
    assert len(small_set_scores) == 8
    assert_same_rows(small_set_scores, passage_index.scores(queries, ["name"]))
