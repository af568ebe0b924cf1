"""Tests that BlockIndex produces the same model and scores as PassageIndex."""

import pytest
from factmill.operators.block_index import BlockIndex
from factmill.operators.index import PassageIndex
from factmill.plans.inputs import JobInputs
from tests.support import assert_same_rows, frame


@pytest.mark.parametrize("buckets", [None, 8])
def test_model_matches_passage_index(cramped_spark, odd_dir, buckets):
    passages_df = JobInputs(cramped_spark, odd_dir).passages()
    actual, expected = (
        index_cls.fit(passages_df, buckets).model
        for index_cls in (BlockIndex, PassageIndex)
    )
    assert actual.n_passages == expected.n_passages
    assert_same_rows(actual.vocabulary, expected.vocabulary.select("term", "df"))


@pytest.mark.parametrize(("text", "query"), [("a b", "c"), ("a b", "?"), ("?", "a")])
def test_returns_no_scores_without_shared_terms(spark, text, query):
    rows = [(1, 0, 2006, text), (1, 1, 2006, None)]
    passages_df = frame(
        spark, "doc_id long, chunk_id long, year int, text string", rows
    )
    queries_df = frame(spark, "name string, query_text string", [("q", query)])
    assert BlockIndex.fit(passages_df).scores(queries_df, ["name"]).count() == 0
