import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from factmill.learning.clusters import DocumentClusters
from factmill.learning.embeddings import Embeddings
from factmill.learning.sections import SectionClassifier, build_section_examples
from factmill.plans import learning
from factmill.sources.schemas import SECTIONS, TABLE_SCHEMAS
from factmill.sources.tables import read_table
from tests.brute_force import TfidfCorpus, words
from tests.odd_tables import FILINGS
from tests.support import (
    assert_same_rows,
    frame,
    read_json_lines,
    read_records,
    run_named_query,
    collect_sorted_tuples,
    write_tables,
)


def write_tables_without_annotations(
    doc_ids: set[int], data_dir: str, output_dir: Path
) -> str:
    tables = {name: read_records(data_dir, name) for name in TABLE_SCHEMAS}
    annotations = [
        row for row in tables["doc_annotations"] if row["doc_id"] not in doc_ids
    ]
    return write_tables(output_dir, tables | {"doc_annotations": annotations})


def hits_per_case(ranked: pa.Table, data_dir: str) -> list[bool]:
    retrieved = defaultdict(set)
    cited = defaultdict(set)
    for table, target in (
        (ranked, retrieved),
        (run_named_query(data_dir, "cited_passages"), cited),
    ):
        for row in table.to_pylist():
            target[row["doc_id"], row["variable"]].add(row["chunk_id"])
    return [
        bool(cited[case] & retrieved[case]) for case in cited.keys() & retrieved.keys()
    ]


def test_evidence_ranker_finds_cited_passages_in_held_out_reports(
    spark, sample_dir, tmp_path
):
    ranked = learning.learn_evidence_ranker(
        spark, sample_dir, f"{tmp_path}/out"
    ).toArrow()
    hits = hits_per_case(ranked, sample_dir)
    assert len(hits) >= 50 and np.mean(hits) >= 0.9
    assert read_json_lines(tmp_path / "out" / "evidence_ranker_quality") == [
        {"n_cases": len(hits), "hit_rate": pytest.approx(np.mean(hits))}
    ]

    years = collect_sorted_tuples(
        run_named_query(sample_dir, "report_heads"), "doc_id", "doc_year"
    )
    test_ids = {doc_id for doc_id, year in years if year > 2008}
    passage_counts = Counter(
        row["doc_id"] for row in read_records(sample_dir, "passages")
    )
    variables = set(ranked["variable"].to_pylist())
    assert Counter(collect_sorted_tuples(ranked, "doc_id", "variable")) == {
        (doc_id, variable): min(2, passage_counts[doc_id])
        for doc_id in test_ids
        for variable in variables
    }
    masked_dir = write_tables_without_annotations(
        test_ids, sample_dir, tmp_path / "blind"
    )
    assert_same_rows(learning.learn_evidence_ranker(spark, masked_dir), ranked)


def test_confidence_ranks_and_is_calibrated_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predicted = learning.learn_answer_confidence(
        spark, sample_dir, f"{tmp_path}/out"
    ).collect()
    scored_answers = {
        (row["run_id"], row["doc_id"], row["obs_year"], row["variable"]): row
        for row in run_named_query(sample_dir, "score_model_runs").to_pylist()
        if row["error"] in (None, "missing_truth")
    }
    assert sorted(row[:5] for row in predicted) == sorted(
        (*task, row["error"] is None) for task, row in scored_answers.items()
    )
    labelled = [row for row in predicted if row.is_labelled]
    probs = np.array([row.p_match for row in labelled])
    is_correct = np.array([scored_answers[row[:4]]["is_match"] for row in labelled])
    auc = (np.sign(probs[is_correct, None] - probs[~is_correct]).mean() + 1) / 2
    assert auc >= 0.85 and abs(probs.mean() - is_correct.mean()) <= 0.02
    assert read_json_lines(tmp_path / "out" / "confidence_quality")[0][
        "auc"
    ] == pytest.approx(auc, 0.01)

    ((most_labelled_id, _),) = Counter(row.doc_id for row in labelled).most_common(1)
    masked_dir = write_tables_without_annotations(
        {most_labelled_id}, sample_dir, tmp_path / "blind"
    )
    masked_predictions = (
        learning.learn_answer_confidence(spark, masked_dir)
        .filter(f"doc_id = {most_labelled_id}")
        .collect()
    )
    assert {row[:4]: row.p_match for row in masked_predictions} == {
        row[:4]: row.p_match for row in predicted if row.doc_id == most_labelled_id
    }


def test_section_classifier_is_accurate_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    predicted = learning.learn_section_classifier(
        spark, sample_dir, str(tmp_path)
    ).toArrow()
    assert collect_sorted_tuples(predicted, "doc_id", "section") == sorted(
        (filing["doc_id"], name)
        for filing in read_records(sample_dir, "filings")
        for name in SECTIONS
        if filing["split"] != "train"
        and len(words((filing[name] or "").partition("\n")[2])) >= 20
    )
    n_correct = sum(
        a == b for a, b in collect_sorted_tuples(predicted, "section", "predicted")
    )
    assert n_correct >= 0.92 * predicted.num_rows
    assert (
        sum(
            r["matches"]
            for r in read_json_lines(tmp_path / "section_classifier_quality")
        )
        == n_correct
    )

    held_out = build_section_examples(
        read_table(spark, sample_dir, "filings").filter("split <> 'train'")
    )
    reloaded = SectionClassifier.load(spark, f"{tmp_path}/section_classifier")
    assert_same_rows(reloaded.predict(held_out).drop("split"), predicted)


def test_section_classifier_without_training_examples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"filings": [row | {"split": "test"} for row in FILINGS]}
    )
    predicted = learning.learn_section_classifier(spark, data_dir)
    examples = [(1, "section_1"), (2, "section_1"), (2, "section_7")]
    assert collect_sorted_tuples(predicted) == [
        (*example, None, None) for example in examples
    ]


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array([points[labels == n].mean(axis=0) for n in np.unique(labels)])
    return 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def converged_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).permutation(points)[:10]
    labels = (points @ initial_centroids.T).argmax(axis=1)
    for _ in range(25):
        labels = squared_distances(points, labels).argmin(axis=1)
    return squared_distances(points, labels).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_clustering_cost_is_comparable_to_reference_kmeans(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    vectors = TfidfCorpus.of_documents(read_records(data_dir, "passages")).vectors
    rows = sorted(learning.cluster_documents(spark, data_dir, str(tmp_path)).collect())
    assert [(r.doc_id, r.cluster_no is None) for r in rows] == [
        (doc_id, not any(vectors[doc_id].values())) for doc_id in sorted(vectors)
    ]
    rows = [row for row in rows if row.cluster_no is not None]
    terms = sorted(set().union(*vectors.values()))
    points = np.array(
        [[vectors[row.doc_id].get(term, 0) for term in terms] for row in rows]
    )
    _, labels = np.unique([row.cluster_no for row in rows], return_inverse=True)

    distances = squared_distances(points, labels)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    single_cluster_cost = squared_distances(points, labels * 0).sum()
    reference_cost = np.median([converged_cost(points, seed) for seed in range(5)])
    assert single_cluster_cost - assigned_distances.sum() >= 0.8 * (
        single_cluster_cost - reference_cost
    )

    clusters = DocumentClusters.load(spark, f"{tmp_path}/clusters")
    assigned = sorted(
        clusters.assign(read_table(spark, data_dir, "passages")).dropna().collect()
    )
    np.testing.assert_allclose(
        [row.distance for row in assigned], distances.min(axis=1), atol=1e-9
    )


def test_embeddings_retrieve_cited_evidence(spark, sample_dir):
    ranked = learning.search_learned_embeddings(spark, sample_dir).toArrow()
    hits = hits_per_case(ranked, sample_dir)
    assert len(hits) >= 200 and np.mean(hits) >= 0.9


def test_embeddings_retrieve_passage_without_query_term_overlap(spark, tmp_path):
    texts = (
        ["ship vessel harbor"] * 5
        + ["loan credit bank"] * 5
        + ["vessel", "credit", "", "年"]
    )
    rows = [(int(n >= 10), n, text) for n, text in enumerate(texts)]
    corpus = frame(spark, "doc_id long, chunk_id long, text string", rows)
    Embeddings.fit(corpus, dimensions=2, passes=4).save(spark, str(tmp_path))
    queries = frame(
        spark, "variable_queries", [("a", 0, "ship"), ("b", 0, "loan"), ("c", 0, "?")]
    )
    hits = Embeddings.load(spark, str(tmp_path)).retrieve(corpus, queries, k=1)
    assert collect_sorted_tuples(hits.filter("doc_id = 1"), "variable", "chunk_id") == [
        ("a", 10),
        ("b", 11),
    ]


def test_embeddings_retrieve_passage_by_rare_term_in_large_vocabulary(spark, tmp_path):
    texts = [
        " ".join(f"w{n}x" for n in range(start, start + 50))
        for start in range(0, 50_000, 50)
    ] * 2
    texts += ["warranty reserve", "77"]
    passages = [(1, n, None, 2006, text) for n, text in enumerate(texts)]
    queries = [("words", 0, "warranty reserve"), ("number", 0, "77")]
    data_dir = write_tables(
        tmp_path, {"passages": passages, "variable_queries": queries}
    )
    top_hits = learning.search_learned_embeddings(spark, data_dir).filter("rank = 1")
    assert collect_sorted_tuples(top_hits, "variable", "chunk_id") == [
        ("number", 2001),
        ("words", 2000),
    ]


def test_models_handle_vocabulary_much_larger_than_bucket_count(spark, tmp_path):
    def generate_text(topic: int, doc_id: int) -> str:
        rare_terms = (f"rare{topic}x{doc_id}x{n}" for n in range(100))
        return " ".join(
            [*(f"topic{topic}x{n}" for n in range(20) for _ in range(12)), *rare_terms]
        )

    passages = frame(
        spark,
        "passages",
        [(n, 0, None, 2006, generate_text(n % 2, n)) for n in range(120)],
    )
    _, assignments = DocumentClusters.fit(
        passages, f"{tmp_path}/clusters", k=2, buckets=256
    )
    assert assignments.selectExpr("(doc_id + cluster_no) % 2").distinct().count() == 1

    filings = [
        {"doc_id": n, "split": "train" if n < 80 else "test"}
        | {
            name: f"Item\n{generate_text(topic, n)}"
            for topic, name in enumerate(SECTIONS[:3])
        }
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path / "tables", {"filings": filings})
    predicted = learning.learn_section_classifier(spark, data_dir, buckets=512)
    assert predicted.filter("predicted = section").count() == 60


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        (learning.learn_evidence_ranker, "score"),
        (learning.learn_answer_confidence, "p_match"),
        (learning.learn_value_extractor, "obs_year"),
        (learning.search_learned_embeddings, "score"),
    ],
)
def test_learning_jobs_handle_edge_case_rows(spark, odd_dir, job, measure):
    rows = job(spark, odd_dir).collect()
    assert rows and all(math.isfinite(row[measure]) for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_evidence_ranker,
        learning.learn_answer_confidence,
        learning.learn_section_classifier,
        learning.learn_value_extractor,
        learning.cluster_documents,
        learning.search_learned_embeddings,
    ],
)
def test_learning_jobs_handle_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
