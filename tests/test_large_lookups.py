"""Test lookup strategies for ID sets and vocabularies that are too large to broadcast."""

import re

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col, lit, nullif

from factmill.operators import fingerprints
from factmill.operators.documents import first_documents
from factmill.operators.fingerprints import MappedFrequencies
from factmill.operators.membership import BloomFilter, filter_by_ids
from factmill.operators.sizing import BROADCAST_LIMIT_SETTING, top_rows_predicate
from factmill.operators.terms import TermModel
from factmill.plans.inputs import JobInputs
from factmill.sources.mapped_table import MAPPED_LIMIT_CONF_KEY, MappedTable
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.task_files import TaskFolder
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    run_named_query,
    collect_sorted_tuples,
)


def is_shuffled(df) -> bool:
    return bool(re.search(r"(?<!Broadcast)Exchange", physical_plan(df)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(0, 60_000, 3), 20_000)
    probed, might_contain = bloom.probe(spark.range(60_000), col("id"))
    match_counts = dict(
        collect_sorted_tuples(
            probed.filter(might_contain).groupBy(col("id") % 3 == 0).count()
        )
    )
    assert match_counts[True] == 20_000 and 0 < match_counts[False] < 40_000 / 80


@pytest.mark.parametrize(
    ("broadcast_bytes", "mapped_bytes", "chosen", "way"),
    [
        (10_000, 0, "doc_id % 50 = 0", "_block_1"),
        (10_000, 0, "doc_id % 50 != 0", "_block_1"),
        (100, 10**6, "doc_id % 50 != 0", "ArrowEvalPython"),
        (100, 0, "doc_id % 50 = 0", "SortMergeJoin"),
    ],
)
def test_filter_by_ids_is_exact_for_every_strategy(
    cramped_spark, broadcast_bytes, mapped_bytes, chosen, way
):
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    cramped_spark.conf.set(MAPPED_LIMIT_CONF_KEY, mapped_bytes)
    cramped_spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    df = cramped_spark.range(-100_000, 100_000).select(
        nullif("id", lit(7)).alias("doc_id")
    )
    filtered = filter_by_ids(df, df.union(df).filter(chosen))
    assert way in physical_plan(filtered) and is_shuffled(filtered) == (
        way == "SortMergeJoin"
    )
    assert filtered.toArrow().sort_by("doc_id") == df.filter(chosen).toArrow().sort_by(
        "doc_id"
    )


def test_first_filings_avoid_shuffle_when_ids_exceed_broadcast_limit(
    cramped_spark, sample_dir
):
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, 250)
    first_filings = first_documents(
        JobInputs(cramped_spark, sample_dir).table("filings")
    )
    assert "_block_0" in physical_plan(first_filings) and not is_shuffled(first_filings)
    expected = collect_sorted_tuples(
        run_named_query(sample_dir, "first_documents"), "doc_id", "text", "problem"
    )
    assert collect_sorted_tuples(first_filings, "doc_id", "text") == [
        row[:2] for row in expected if row[2] is None
    ]


def test_mapped_table_reads_from_local_and_remote_storage(spark):
    entries = {-(2**63): 0, -5: 300, 0: 2**40, 2**33: 7, 2**63 - 1: 1}
    table = MappedTable.build(
        frame(spark, "key long, value long", entries.items()), 5, 1
    )
    remote_folder = TaskFolder(
        SubTreeFileSystem("/", LocalFileSystem()), table.folder.path[1:]
    )
    for stored_table in (
        table,
        MappedTable(remote_folder, table.n_shards, table.files),
    ):
        values = stored_table.open(default=9)(np.array([*entries, *range(1, 11), -5]))
        assert values.tolist() == [*entries.values(), *[9] * 10, 300]


@pytest.mark.parametrize(
    ("buckets", "mapped_bytes"), [(None, 10**6), (4096, 10**6), (None, 0)]
)
def test_large_vocabulary_produces_same_weights(
    cramped_spark, odd_dir, buckets, mapped_bytes
):
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, 10**6)
    passages = JobInputs(cramped_spark, odd_dir).table("passages")
    model = TermModel.fit(passages, buckets)
    expected = model.weigh_in_place(passages, PASSAGE_KEY, buckets)
    cramped_spark.conf.set(BROADCAST_LIMIT_SETTING, 500)
    cramped_spark.conf.set(MAPPED_LIMIT_CONF_KEY, mapped_bytes)
    actual = model.weigh_in_place(passages, PASSAGE_KEY, buckets, are_fitted=True)
    assert model.size > 500 and is_shuffled(actual) == (mapped_bytes == 0)
    assert_same_rows(actual, expected)


def test_mapped_frequencies_omit_singleton_terms_and_reseed_on_collision(
    spark, monkeypatch
):
    original_hash = fingerprints.fingerprints

    def collide_on_first_seed(terms, seed):
        return original_hash(terms, seed) if seed else original_hash(terms, seed) % 16

    monkeypatch.setattr(fingerprints, "fingerprints", collide_on_first_seed)
    doc_freqs = {f"term{n}": max(1, n - 89) for n in range(100)}
    vocabulary = frame(spark, "term string, df long", doc_freqs.items())
    mapped = MappedFrequencies.of(vocabulary, implied_df=1)
    terms = vocabulary.toArrow()["term"].combine_chunks()
    assert mapped.seed == 1 and mapped.open()(terms).tolist() == list(
        doc_freqs.values()
    )
    assert np.count_nonzero(mapped.table.open(default=0)(original_hash(terms, 1))) == 9


@pytest.mark.parametrize(("max_rows", "least"), [(0, 0), (300, 250), (1000, 1000)])
def test_top_rows_predicate_respects_row_limit(spark, max_rows, least):
    df = spark.range(1, 1001)
    top_ids = [
        n
        for (n,) in collect_sorted_tuples(
            df.filter(top_rows_predicate(df, "id", max_rows))
        )
    ]
    assert least <= len(top_ids) <= max_rows and top_ids == list(
        range(1001 - len(top_ids), 1001)
    )
