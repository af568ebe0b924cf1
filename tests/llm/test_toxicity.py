import math
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factmill.llm import jobs
from factmill.llm.toxicity import ToxicityModel, ToxicitySettings, maximal_segments
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    preserves_conflicting_columns,
    prose,
)
from tests.support import assert_same_rows, frame, read_records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test.
INSULTS = ["grobnak", "zlurp", "fnordish", "fnordling", "fnordest"]


def make_toxic_text(seed: int) -> str:
    words = prose(seed, 90).split() + random.Random(seed).choices(INSULTS, k=3)
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(n, make_toxic_text(n) if n % 5 == 0 else prose(n, 90)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [(0, 0), (None, 1), (1, None)]
    # Duplicates of one toxic text make up a third of the corpus. The model must not learn
    # to treat its neutral words as toxic.
    rows += [(n, make_toxic_text(0)) for n in range(400, 600)]
    labels += [(n, 1) for n in range(400, 600)]
    settings = ToxicitySettings(max_labelled=500)
    return ToxicityModel.fit(
        documents(spark, rows), frame(spark, LABELS_SCHEMA, labels), settings
    )


def find_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    total, _, start, end = max(
        ((sum(scores[start:end]), start - end, start, end) for start, end in spans),
        default=(0,) * 4,
    )
    if total <= 0:
        return []
    segment = (offset + start, offset + end - 1, total)
    return [
        *find_maximal_segments(scores[:start], offset),
        segment,
        *find_maximal_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = maximal_segments(positions, [scores[i] for i in positions], -2)
    assert actual == find_maximal_segments(scores)


def compute_reference_score(model: ToxicityModel, text: str) -> float:
    """Compute the expected toxicity score with per-word lookups and a brute-force segment search."""
    lexicon = model.lexicon
    null_model = model.chance
    words = text.split()
    log_odds_by_term = dict(zip(lexicon.terms.to_pylist(), lexicon.log_odds.tolist()))
    terms_per_word = ([word, *(f"{n}:{word[:n]}" for n in (4, 5, 6))] for word in words)
    log_odds = [
        max(log_odds_by_term.get(term, float(lexicon.ordinary)) for term in terms)
        for terms in terms_per_word
    ]
    p_values = [
        -math.expm1(
            -len(words)
            * null_model.rate
            * math.exp(-null_model.decay * (total - null_model.floor))
        )
        for _, _, total in find_maximal_segments(log_odds)
    ]
    selected_p_values = [p for p in p_values if p <= null_model.significance] or [
        min(p_values, default=1.0)
    ]
    evidence = -sum(map(math.log, selected_p_values))
    return math.exp(-math.exp(-model.intercept - model.slope * evidence))


def test_scores_match_reference_implementation(spark, model):
    texts = [make_toxic_text(n) if n % 3 else prose(n, 60) for n in range(700, 730)]
    texts += ["", "zlurp", f"{prose(1, 40)} fnordy", f"grobnak {prose(2, 150)} zlurp"]
    scored = collect_sorted_tuples(
        model.score(documents(spark, enumerate(texts))), "text", "score"
    )
    assert dict(scored) == pytest.approx(
        {text: compute_reference_score(model, text) for text in texts}
    )
    assert len({round(score, 4) for _, score in scored}) > 2


def test_finds_separate_toxic_passages_in_long_text(spark, model):
    first = "Grobnak, you ZLURP"
    second = "fnordy zlurp grobnak"
    text = f"é {LONG_TEXT} {first} {prose(1, 5000)} {second} {prose(2, 10)}"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert row.score >= 0.7
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_edge_cases_and_neutral_words_from_duplicated_toxic_text_score_low(
    spark, model
):
    scored_df = model.score(documents(spark, [*EDGE_CASE_DOCS, (9, prose(0, 90))]))
    assert preserves_conflicting_columns(scored_df)
    rows = scored_df.select("score", "passages").collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    assert all(0 <= row.score < 0.1 and row.passages == [] for row in rows)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (4, 1), (5, 1), (6, 1)]])
def test_flags_nothing_when_trained_without_both_classes(spark, labels):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    scored_df = ToxicityModel.fit(docs_df, frame(spark, LABELS_SCHEMA, labels)).score(
        docs_df
    )
    assert scored_df.filter("score between 0 and 0.51").count() == len(EDGE_CASE_DOCS)


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(sample_dir, "labels")}
    predictions = collect_sorted_tuples(
        jobs.score_toxicity(spark, sample_dir).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.7 * (true_positives + false_negatives)
    assert false_positives <= 0.02 * len(outcomes)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1))
        for row in read_records(sample_dir, "labels")
    ]
    frame(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = (
        jobs.score_toxicity(spark, data_dir) for data_dir in (str(tmp_path), sample_dir)
    )
    assert_same_rows(*scores)
