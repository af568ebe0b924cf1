"""Hit ranking, merging and text lookup use more tasks on larger corpora, with the same results."""

import re

import pytest
from factmill.plans.retrieval import (
    assemble_bucketed_contexts,
    assemble_contexts,
    top_k_per_query,
)
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, run_named_query, write_tables

SESSION_PARTITIONS = 2


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SESSION_PARTITIONS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory) -> str:
    """Write the edge cases plus ten reports with enough empty passages to need over two tasks."""
    empty = {"year": 2006, "text": ""}
    padding = [
        empty | {"doc_id": 9000 + n % 10, "chunk_id": n // 10} for n in range(150_000)
    ]
    tables = EDGE_CASE_TABLES | {"passages": [*EDGE_CASE_TABLES["passages"], *padding]}
    return write_tables(tmp_path_factory.mktemp("long"), tables)


def get_shuffle_partitioning(df, *columns: str) -> list[tuple[str, int]]:
    """Return the keys and partition count of each shuffle whose input includes all `columns`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = re.sub(r"#\d+L?", "", explain(df._jdf.queryExecution(), "formatted"))
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: \w+\((.*), (\d+)\)", plan
    )
    return [
        (keys, int(n))
        for cols, keys, n in shuffles
        if set(columns) <= set(cols.split(", "))
    ]


def assert_partitions_increased(shuffles: list[tuple[str, int]]) -> None:
    assert shuffles and all(n > SESSION_PARTITIONS for _, n in shuffles), shuffles


def test_text_lookup_uses_more_partitions_for_large_corpus(session, long_dir):
    contexts = assemble_contexts(session, long_dir)
    assert_partitions_increased(get_shuffle_partitioning(contexts, "merged_rank"))
    assert_same_rows(contexts, run_named_query(long_dir, "assemble_contexts"))


def test_bucketed_hit_merge_uses_more_partitions_for_large_corpus(session, long_dir):
    contexts = assemble_bucketed_contexts(session, long_dir)
    assert_partitions_increased(get_shuffle_partitioning(contexts, "score"))
    assert get_shuffle_partitioning(contexts, "text") == []
    assert_same_rows(contexts, run_named_query(long_dir, "assemble_contexts"))


def test_large_document_uses_salted_two_stage_top_k(session, tmp_path):
    texts = (
        "" if n % 100 else "sales " * (n % 7) + "costs " * (n % 11)
        for n in range(150_000)
    )
    tables = {
        "passages": [(1, n, "7", 2006, text) for n, text in enumerate(texts)],
        "variable_queries": [("sales", 1, "sales"), ("sales", 2, "sales sales costs")],
    }
    data_dir = write_tables(tmp_path, tables)
    hits = top_k_per_query(session, data_dir)
    assert get_shuffle_partitioning(hits, "score") == [
        ("doc_id, variable, salt", 3),
        ("doc_id, variable", 3),
    ]
    assert_same_rows(hits, run_named_query(data_dir, "top_k_per_query"))
