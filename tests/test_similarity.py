from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from factmill.functions.vectors import cosine_similarities
from factmill.operators.centrality import passage_centrality
from factmill.operators.grounding import ground_quotes
from factmill.plans.inputs import JobInputs
from tests.brute_force import TfidfCorpus, dot
from tests.support import (
    assert_close,
    assert_same_rows,
    frame,
    read_records,
    run_named_query,
    collect_sorted_tuples,
)


def test_block_cosine_similarities_with_large_vocabulary():
    dense = np.random.default_rng(1).random((5, 9000)).round(1) * [
        [1],
        [1],
        [0],
        [1],
        [1],
    ]
    rows = [[{"term": n, "weight": w} for n, w in enumerate(row) if w] for row in dense]
    table = pa.table({"terms": rows})
    unit = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-30)
    np.testing.assert_allclose(
        cosine_similarities(table.slice(1, 3), table), unit[1:4] @ unit.T
    )


def test_quote_grounding_across_multiple_tiles(cramped_spark, odd_dir):
    inputs = JobInputs(cramped_spark, odd_dir)
    grounded_df = ground_quotes(
        inputs.answers(), inputs.passages(), inputs.filings(), 2, 2
    )
    assert_same_rows(grounded_df, run_named_query(odd_dir, "check_quote_grounding"))


def brute_force_centrality(data_dir: str) -> list[tuple]:
    documents = defaultdict(dict)
    for key, vector in TfidfCorpus.of_passages(
        read_records(data_dir, "passages")
    ).vectors.items():
        documents[key[0]][key] = vector
    rows = []
    for vectors in documents.values():
        n, edges = len(vectors), {}
        for key, vector in vectors.items():
            scores = {
                other: dot(vector, vectors[other]) for other in vectors if other != key
            }
            neighbors = {
                other: score
                for other, score in scores.items()
                if round(score, 6) >= 0.1
            }
            edges[key] = neighbors or dict.fromkeys(vectors, 1.0)
        ranks = dict.fromkeys(vectors, 1 / n)
        for _ in range(20):
            contributions = Counter()
            for key, targets in edges.items():
                scale = ranks[key] / sum(targets.values())
                contributions.update(
                    {other: scale * weight for other, weight in targets.items()}
                )
            ranks = {key: 0.15 / n + 0.85 * contributions[key] for key in vectors}
        rows += [(*key, rank) for key, rank in ranks.items()]
    return rows


def test_centrality_of_multi_block_documents_matches_brute_force(spark, odd_dir):
    centrality_df = passage_centrality(
        JobInputs(spark, odd_dir).passages(), block_rows=2
    )
    assert_close(collect_sorted_tuples(centrality_df), brute_force_centrality(odd_dir))


def assert_peer_quality(peers, passages: list[dict]) -> None:
    vectors = TfidfCorpus.of_documents(passages).vectors
    companies = {}
    for row in sorted(passages, key=lambda row: row["chunk_id"]):
        companies.setdefault(row["doc_id"], row["cik"] or object())
    hits_by_doc = defaultdict(list)
    for doc_id, _, peer, score in collect_sorted_tuples(
        peers, "doc_id", "rank", "peer_doc_id", "score"
    ):
        assert companies[doc_id] != companies[peer]
        assert 0 < score == pytest.approx(dot(vectors[doc_id], vectors[peer]))
        hits_by_doc[doc_id].append((-round(score, 6), peer))
    assert all(
        len(hits) <= 5 and hits == sorted(set(hits)) for hits in hits_by_doc.values()
    )

    ideal_totals, n_expected, n_recalled = [], 0, 0
    for a, vector in vectors.items():
        scores = (
            dot(vector, vectors[b]) for b in vectors if companies[a] != companies[b]
        )
        top_scores = sorted(filter(None, scores))[-5:]
        ideal_totals.append(sum(top_scores))
        n_expected += len(top_scores)
        n_recalled += sum(
            -score >= round(top_scores[0], 6) for score, _ in hits_by_doc.get(a, [])
        )
    assert n_recalled >= 0.9 * n_expected
    assert -sum(
        score for hits in hits_by_doc.values() for score, _ in hits
    ) >= 0.8 * sum(ideal_totals)
    assert len(hits_by_doc) >= 0.95 * sum(total > 0 for total in ideal_totals)
