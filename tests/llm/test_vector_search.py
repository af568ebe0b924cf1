import math
import random

import numpy as np
import pytest

from factmill.llm import jobs
from factmill.llm.statements import NEAREST_EMBEDDINGS_SQL
from factmill.llm.vector_search import BlockSearch, nearest_by_inner_product, quantize
from tests.llm.corpora import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        other_candidates = list(candidates)
        other_candidates.remove((query_id, query))
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), i is None, i)
            for i, vector in other_candidates
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, i, -score) for rank, (score, _, i) in top_k]
    return sorted(results)


def test_matches_brute_force_with_many_blocks_ties_and_duplicate_vectors(cramped_spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choices([-2, -1, 0, 1, 200], k=rng.choice([35, 40])))
        for n in range(200)
    ]
    rows += [(n, rows[7][1]) for n in range(200, 300)]
    queries_df, candidates_df = (
        frame(cramped_spark, VECTORS_SCHEMA, records) for records in (rows[::7], rows)
    )
    neighbours_df = nearest_by_inner_product(
        queries_df, candidates_df, k=4, block_values=600
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_top_k(rows[::7], rows, 4)


def test_bound_pruning_skips_most_work_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(100, 128)) * 0.96 ** np.arange(128)
    ids = np.arange(3000)
    vectors = (100 * (centroids[ids % 100] + rng.normal(0, 0.02, (3000, 128)))).astype(
        int
    )
    search = BlockSearch(ids[:20], vectors[:20].T, ids[:20], k=3)
    for block in np.split(ids, 3):
        search.visit(block, vectors[block].T, block)

    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query, i, score)
        for query, _, i, score in brute_force_top_k(rows[:20], rows, 3)
    ]
    assert [
        (query, i, score) for query, _, i, _, score in zip(*search.results())
    ] == expected
    assert search.work < 0.25 * 20 * vectors.size


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30 - 1, -(2**30)]),
        (4, []),
        (5, [1, 1]),
    ]
    valid_rows += [
        (8, [2**32 + 1, 0]),
        (5, [1, 1]),
        (5, [0, 9]),
        (None, [1, 1]),
        (2**63 - 1, [1, 1]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*valid_rows, (6, None), (7, [1, None])])
    )
    queries_df = frame(spark, VECTORS_SCHEMA, [*valid_rows[:7], (6, None)])
    neighbours_df = nearest_by_inner_product(queries_df, vectors_df, 11)
    assert collect_sorted_tuples(neighbours_df) == brute_force_top_k(
        valid_rows[:6], valid_rows, 11
    )
    assert nearest_by_inner_product(vectors_df.limit(0), vectors_df, 2).count() == 0
    assert nearest_by_inner_product(vectors_df, vectors_df.limit(0), 2).count() == 0


def test_long_overflow_raises_only_for_returned_scores(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 1e40]), (2, [-1e40, 0.0])]
    vectors_df = frame(spark, "vec_id long, vector array<double>", rows)
    assert collect_sorted_tuples(
        nearest_by_inner_product(vectors_df.limit(1), vectors_df, 1)
    ) == [(0, 1, 1, 3)]
    with pytest.raises(Exception, match="does not fit a long"):
        nearest_by_inner_product(vectors_df.limit(1), vectors_df, 2)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, math.nan, -math.inf, None, 2.0**100]
    quantized_df = frame(spark, "x array<float>", [(values,)]).select(
        quantize("x", 256)
    )
    assert quantized_df.first()[0] == [128, -1, None, None, None, 2.0**108]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(jobs.search_embeddings(spark, sample_dir), expected)
