import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from factmill.operators import diagnosis, replies
from factmill.operators.scoring import judge
from factmill.plans import evaluation
from factmill.settings import MatchThresholds
from tests.support import (
    assert_close,
    assert_same_rows,
    frame,
    run_named_query,
    collect_sorted_tuples,
)

# Each case is (kind, answer, ground truth, expected (is_match, metric, error)).
CASES = [
    ("numeric", 101, 100, (True, 0.01, None)),
    ("numeric", 1.01, 1, (False, 0.010000000000000009, None)),
    ("numeric", 91, -91, (False, 2.0, None)),
    ("numeric", "12", 12, (True, 0.0, None)),
    ("numeric", "1,820", 1820, (False, None, "invalid_value")),
    ("numeric", 0, 0, (True, None, None)),
    ("numeric", 0.001, 0, (False, None, None)),
    ("numeric", 5, None, (False, None, "missing_truth")),
    ("numeric", None, 5, (False, None, "extraction_failed")),
    ("categorical", [" A ", "a", "B"], ["a", "b", "c", "d"], (True, 0.5, None)),
    ("categorical", ["a"], ["a", "b", "c"], (False, 1 / 3, None)),
    ("categorical", [], [], (False, 0.0, None)),
    ("categorical", ["a", 1], ["a"], (False, None, "invalid_value")),
    ("categorical", "ab", ["a", "b"], (False, None, "invalid_value")),
    ("date", 1, 1, (False, None, "unknown_kind")),
]


def judge_cases(spark, thresholds: MatchThresholds) -> list[tuple]:
    def parse_values(i: int):
        rows = [
            (n, 2006, case[0], json.dumps({"value": case[i]}))
            for n, case in enumerate(CASES)
        ]
        schema = "doc_id long, obs_year int, variable string, content string"
        return replies.parse_replies(frame(spark, schema, rows))

    kinds = frame(
        spark, "variable string, kind string", {(case[0], case[0]) for case in CASES}
    )
    verdicts = judge(parse_values(1), parse_values(2), kinds, thresholds).orderBy(
        "doc_id"
    )
    return verdicts.selectExpr(
        "is_match", "coalesce(relative_error, jaccard)", "error"
    ).collect()


def test_verdicts_with_default_thresholds(spark):
    assert judge_cases(spark, MatchThresholds()) == [case[3] for case in CASES]


def test_match_thresholds_are_configurable(spark):
    verdicts = judge_cases(spark, MatchThresholds(tolerance=2, threshold=0.6))
    assert [n for n, verdict in enumerate(verdicts) if verdict.is_match] == [
        0,
        1,
        2,
        3,
        5,
    ]


def test_duplicate_json_key_uses_last_value(spark):
    parsed_df = replies.parse_replies(
        frame(spark, "content string", [('{"value": 1, "value": 2}',)])
    )
    assert collect_sorted_tuples(parsed_df, "status", "value_num") == [("ok", 2.0)]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_reliability_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    cells = defaultdict(set)
    for row in run_named_query(data_dir, "resolve_model_answers").to_pylist():
        if row["value_type"] == "number":
            cell = (row["variable"], row["doc_id"], row["obs_year"])
            cells[cell].add((row["model"], row["value_num"]))
    cells = {cell: claims for cell, claims in cells.items() if len(dict(claims)) > 1}

    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        vote_shares = defaultdict(list)
        for (variable, *_), claims in cells.items():
            votes = Counter()
            for model, value in claims:
                votes[value] += weights[variable, model]
            for model, value in claims:
                vote_shares[variable, model].append(votes[value] / votes.total())
        weights = {
            key: sum(shares) / len(shares) for key, shares in vote_shares.items()
        }
    expected = [
        (*key, len(shares), weights[key]) for key, shares in vote_shares.items()
    ]
    assert_close(
        collect_sorted_tuples(evaluation.estimate_model_reliability(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_bootstrap_agrees_with_numpy_resampling(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    verdicts = defaultdict(lambda: defaultdict(list))
    for row in run_named_query(data_dir, "score_model_runs").to_pylist():
        verdicts[row["model"]][row["doc_id"]].append(row["is_match"])

    rows = evaluation.bootstrap_accuracy(spark, data_dir).collect()
    assert sorted(row.model for row in rows) == sorted(verdicts)
    for row in rows:
        matches, totals = np.array(
            [(sum(v), len(v)) for v in verdicts[row.model].values()]
        ).T
        assert (row.n_docs, row.total) == (len(totals), totals.sum())
        assert row.accuracy == pytest.approx(matches.sum() / totals.sum())
        if row.n_docs < 20:
            assert row.ci_low is None and row.ci_high is None
            continue
        draws = np.random.default_rng(0).integers(0, row.n_docs, (20_000, row.n_docs))
        accuracies = matches[draws].sum(axis=1) / totals[draws].sum(axis=1)
        bounds = np.percentile(accuracies, [0.5, 6, 94, 99.5])
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_sample_has_exact_counts_and_weights(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(set)
    for row in run_named_query(data_dir, "score_model_runs").to_pylist():
        outcome = row["error"] or ("match" if row["is_match"] else "miss")
        groups[row["variable"], outcome].add(
            (row["run_id"], row["doc_id"], row["obs_year"])
        )

    samples = defaultdict(list)
    for row in evaluation.sample_review_queue(spark, data_dir).collect():
        group = groups[row.variable, row.outcome]
        assert (row.group_size, row.weight) == (
            len(group),
            len(group) / min(len(group), 20),
        )
        samples[row.variable, row.outcome].append(
            (row.run_id, row.doc_id, row.obs_year)
        )
    for key, group in groups.items():
        assert (
            len(samples[key]) == len(group & set(samples[key])) == min(len(group), 20)
        )


def test_sample_is_uniform_and_determined_by_seed(spark):
    verdicts = spark.range(20_000).selectExpr(
        "id AS run_id",
        "1L AS doc_id",
        "2006 AS obs_year",
        "string(id % 100) AS variable",
        "true AS is_match",
        "string(null) AS error",
    )
    sample = diagnosis.stratified_sample(verdicts).toArrow()
    quartile_counts = Counter(run_id // 5000 for run_id in sample["run_id"].to_pylist())
    assert all(420 <= quartile_counts[quartile] <= 580 for quartile in range(4))
    assert_same_rows(diagnosis.stratified_sample(verdicts.repartition(5)), sample)
    assert collect_sorted_tuples(
        diagnosis.stratified_sample(verdicts, seed=1)
    ) != collect_sorted_tuples(sample)
