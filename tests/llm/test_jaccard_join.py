import random
from fractions import Fraction

import numpy as np
import pytest

from factmill.llm import jaccard_join, jobs
from factmill.llm.incidence import build_incidence_rows
from factmill.llm.jaccard_join import (
    drop_near_duplicates,
    count_overlaps,
    cluster_near_duplicates,
)
from factmill.llm.statements import SIMILARITY_CLASSES_SQL
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    WORDS,
    run_duckdb_query,
    documents,
    preserves_conflicting_columns,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + bool(words))
    }


def brute_force_jaccard_clusters(
    rows: list[tuple], n: int, threshold: Fraction
) -> list[tuple]:
    sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    neighbors = {
        node: [
            i
            for i, b in sets.items()
            if i != node and a and len(a & b) >= threshold * len(a | b)
        ]
        for node, a in sets.items()
    }
    roots = {}
    for start in sorted(sets):
        stack = [start]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = start
                stack += neighbors[doc_id]
    return sorted((i, len(sets[i]), roots[i], len(neighbors[i])) for i in sets)


def near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate a large cluster, a transitive chain, shared boilerplate and borderline pairs."""
    texts, base = [], prose(1, 90).split()
    for _ in range(80):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS[:3])
        texts.append(" ".join(words))
    texts += [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 120, 4)
    ]
    texts += [f"{prose(3, 60)} {prose(100 + n, n)}" for n in range(30)]
    texts += [" ".join(prose(4, 30).split()[:n]) for n in range(30)]
    return texts + [texts[-1].upper().replace(" ", "\x0b\n"), "one Two", "One two"]


@pytest.mark.parametrize("n, threshold", [(3, "9/10"), (5, "4/5"), (1, "1/2")])
def test_clusters_match_brute_force(cramped_spark, n, threshold):
    rng = random.Random(n)
    texts = near_duplicate_texts(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    threshold = Fraction(threshold)
    result = cluster_near_duplicates(
        documents(cramped_spark, rows), n, float(threshold), block_rows=12
    )
    assert collect_sorted_tuples(result) == brute_force_jaccard_clusters(
        rows, n, threshold
    )


def test_large_cluster_is_linked_without_comparing_all_block_pairs(spark, monkeypatch):
    def unit_pairs_spy(entries, bound):
        pair_counts.append((pairs := original_unit_pairs(entries, bound)).count())
        return pairs

    pair_counts = []
    original_unit_pairs = jaccard_join._unit_pairs
    monkeypatch.setattr(jaccard_join, "_unit_pairs", unit_pairs_spy)
    words = prose(1, 120).split()
    rows = [
        (n, " ".join([*words[: n % 120], str(n), *words[n % 120 + 1 :]]))
        for n in range(6000)
    ]
    result = cluster_near_duplicates(documents(spark, rows), block_rows=64)
    assert collect_sorted_tuples(result) == [(n, 116, 0, 5999) for n in range(6000)]
    assert pair_counts[0] < 50


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(5)
    sets = [
        {*rng.sample(range(9000), 60), *rng.sample(range(9), 5)} for _ in range(170)
    ]
    rows = [np.array(list(elements), np.uint64) for elements in sets]
    expected = [[len(left & right) for right in sets[80:]] for left in sets[:80]]
    assert count_overlaps(rows[:80], rows[80:]).tolist() == expected


NEAR_DUPLICATES = [
    (20, f"{LONG_TEXT} more"),
    (21, prose(7, 40)),
    (22, prose(8, 40)),
    (0, prose(5, 40)),
]


def test_handles_edge_case_documents(spark):
    rows = EDGE_CASE_DOCS + NEAR_DUPLICATES
    roots = {LONG_TEXT: 4, NEAR_DUPLICATES[0][1]: 4, prose(5, 40): 0, prose(7, 40): 6}
    expected = [
        (i, len(shingles(t, 5)), roots.get(t, i), int(t in roots)) for i, t in rows
    ]
    actual = collect_sorted_tuples(cluster_near_duplicates(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_document_per_cluster(spark):
    result = drop_near_duplicates(
        documents(spark, EDGE_CASE_DOCS + NEAR_DUPLICATES[:3])
    )
    expected = {*EDGE_CASE_DOCS, NEAR_DUPLICATES[2]}
    assert sorted(collect_sorted_tuples(result, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
    assert preserves_conflicting_columns(result)


def test_no_documents(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "documents", SIMILARITY_CLASSES_SQL)
    assert_same_rows(jobs.cluster_similar_documents(spark, sample_dir), expected)


def test_prefix_filter_prunes_templated_pages_before_pair_generation(spark):
    template = prose(0, 186)
    rows = [(n, f"{template} {prose(n, 16)}") for n in range(1, 200)]
    incidence_df = build_incidence_rows(documents(spark, rows), 3, Fraction(9, 10))
    assert incidence_df.filter("leading IS NOT NULL").count() == len(rows)
    assert jaccard_join._prefix_filter_entries(
        incidence_df.withColumnRenamed("doc_id", "node")
    ).isEmpty()

    rows = rows[:30] + [(300 + n, f"{template} {prose(300 + n, n)}") for n in range(25)]
    expected = brute_force_jaccard_clusters(rows, 3, Fraction(9, 10))
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, rows), 3, 0.9, block_rows=8)
        )
        == expected
    )
