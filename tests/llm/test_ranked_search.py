import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from factmill.llm import jobs
from factmill.llm.ranked_search import ImpactLists, LexicalIndex
from factmill.llm.statements import BEST_MATCHES_SQL
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    WORDS,
    run_duckdb_query,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    hits = []
    for item_id, text in set(queries):
        idf = {
            t: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in terms(text)
        }
        scored = []
        for doc_id, tf in term_freqs:
            length_norm = 50 + 50 * tf.total() * n_docs // total_terms
            term_scores = (
                w * (10**9 * tf[t] // (1000 * tf[t] + 20 * length_norm))
                for t, w in idf.items()
            )
            scored.append((-sum(term_scores), doc_id is None, doc_id))
        top_k = [(doc_id, -score) for score, _, doc_id in sorted(scored)[:k] if score]
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return sorted(hits, key=str)


def search(spark, docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    queries_df = with_conflicting_columns(frame(spark, "benchmark", queries))
    return sorted(
        collect_sorted_tuples(
            LexicalIndex.build(documents(spark, docs)).search(queries_df, k)
        ),
        key=str,
    )


def build_impact_lists(impacts: np.ndarray) -> ImpactLists:
    term_ids, doc_ids = np.nonzero(impacts)
    offsets = np.searchsorted(term_ids, np.arange(len(impacts) + 1))
    return ImpactLists(offsets, doc_ids, impacts[term_ids, doc_ids], impacts.shape[1])


@pytest.mark.parametrize("seed", range(40))
def test_pruned_documents_score_below_top_k_threshold(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, rng.choice([3, 50]), (6, 300)) * (
        rng.random((6, 300)) < 0.4
    )
    weights = rng.integers(0, 4, 6)
    k = int(rng.choice([1, 7, 400]))
    doc_ids, scores, top_scores = build_impact_lists(impacts).contenders(
        np.arange(6), weights, np.zeros(k, int)
    )
    exact_scores = weights @ impacts
    assert (scores == exact_scores[doc_ids]).all()
    assert top_scores.tolist() == sorted([0] * k + exact_scores.tolist())[-k:]
    assert (np.delete(exact_scores, doc_ids) < max(top_scores[0], 1)).all()


def test_posting_list_scan_terminates_early():
    rng = np.random.default_rng(0)
    impacts = (
        1000 * rng.random(20_000) ** 4 * rng.uniform(0.7, 1, (5, 20_000))
    ).astype(int) + 1
    impact_lists = build_impact_lists(impacts)
    query = (np.arange(5), np.ones(5, int))
    candidates, _, top_scores = impact_lists.contenders(*query, np.zeros(10, int))
    assert len(candidates) < 1000
    assert len(impact_lists.contenders(*query, 2 * top_scores)[0]) == 0


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_ties_and_edge_cases_match_brute_force_regardless_of_batching(request, session):
    rng = random.Random(2)
    short_docs = [
        (rng.randrange(900), " ".join(rng.choices(WORDS[:6], k=3))) for _ in range(200)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *short_docs,
        (None, WORDS[0]),
        (2**63 - 1, WORDS[0]),
        (8, "ÜNÏ A_b a-B"),
    ]
    queries = [(i, " ".join(rng.choices(WORDS[:9], k=i % 5))) for i in range(12)]
    queries += [
        (20, prose(5, 40)),
        (20, prose(5, 40)),
        (20, prose(6, 60)),
        (None, WORDS[0]),
    ]
    queries += [
        (21, None),
        (22, "?!"),
        (23, "unheard of"),
        (24, "Ünï b 漢字かな"),
        (25, "x" * 5000),
    ]
    hits = search(request.getfixturevalue(session), docs, queries, 15)
    assert hits == brute_force_top_k(docs, queries, 15)


def test_term_in_nearly_all_documents_returns_no_hits(spark):
    docs = [(i, "common") for i in range(1000)] + [(1000, "common rare")]
    hits = search(spark, docs, [(1, "common"), (2, "common rare")], 5)
    assert [hit[:3] for hit in hits] == [(2, 1, 1000)]


@pytest.mark.parametrize("docs, n_items", [([], 1), ([(1, "")], 1), ([(1, "a")], 0)])
def test_empty_tables(spark, docs, n_items):
    assert search(spark, docs, [(1, "a")] * n_items, 3) == []


def test_saved_index_can_be_opened_but_not_overwritten(spark, tmp_path):
    docs = documents(spark, [(1, "a b"), (2, "b c")])
    path = str(tmp_path / "index")
    LexicalIndex.build(docs, path)
    hits = LexicalIndex.open(spark, path).search(
        frame(spark, "benchmark", [(7, "C")]), 2
    )
    assert collect_sorted_tuples(hits, "item_id", "doc_id") == [(7, 2)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        LexicalIndex.build(docs, path)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "documents benchmark", BEST_MATCHES_SQL)
    assert_same_rows(jobs.search_benchmark_items(spark, sample_dir), expected)
