"""Batched word counts match Spark's per-row word counts."""

import re

import pyarrow as pa
import pytest
from hypothesis import settings
from factmill.operators.retrieval import query_hits_per_document
from factmill.plans.inputs import JobInputs
from tests.support import frame, physical_plan

TEXTS = [
    None,
    "",
    "?! 年",
    "ab",
    "cd AB ab_1 ab",
    "İstanbul 5\N{KELVIN SIGN} Straße x\x00y \N{GRINNING FACE}z",
    " ".join("abcdefghijklmnopqrstuvwxyz"[:n] for n in range(27)),
    "long" * 500 + " word" * 3000,
]


def test_short_documents_are_not_tokenized_before_search(spark, odd_dir):
    passages = frame(
        spark, "doc_id long, chunk_id long, text string", [(1, 0, "reserve")]
    )
    hits = query_hits_per_document(
        passages.repartition(2), JobInputs(spark, odd_dir).queries()
    )
    assert not re.search("UDF|regexp_extract_all", physical_plan(hits))
