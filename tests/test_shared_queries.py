"""Tests for queries that run against every document."""

import pytest

from factmill.operators.retrieval import query_hits_per_document
from factmill.plans.ingest import bucket_passages
from factmill.plans.inputs import JobInputs
from tests.support import shuffled_columns


def test_bucketed_search_does_not_shuffle_terms_or_text(spark, odd_dir):
    passages = bucket_passages(spark, odd_dir)
    queries = JobInputs(spark, odd_dir).queries()
    shuffles = shuffled_columns(query_hits_per_document(passages, queries))
    assert not any(columns & {"terms", "text", "buf"} for columns in shuffles)
