"""The sentences in this file are synthetic."""

from itertools import product

import numpy as np
import pytest

from factmill.learning import list_features
from factmill.learning.chain_crf import ChainCrf, SequenceBatch
from factmill.learning.list_features import (
    TokenizedStatements,
    build_cue_words,
    find_name_spans,
)
from factmill.learning.list_tagger import ListTagger, explode_statements
from factmill.learning.mixing import fit_by_parameter_mixing
from factmill.plans.open_lists import extract_freeform_label_lists, learn_list_tagger
from tests.support import frame, read_json_lines, read_records, collect_sorted_tuples

SAMPLE_CHAINS = SequenceBatch(np.array([3, 1, 4]), np.array([1, 0, 1, 1, 1, 0, 0, 1]))
SEGMENT_CUES = {
    "segments": build_cue_words("Business Segments", ["operating segments"])
}


@pytest.fixture
def small_crf() -> tuple[ChainCrf, np.ndarray]:
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(9 + 12, 6)), list_features.allowed_transitions())
    return crf, rng.integers(0, 9, (8, 3))


@pytest.fixture(scope="module")
def learnt(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tagger")
    return (
        output_dir,
        learn_list_tagger(spark, sample_dir, str(output_dir)).toArrow().to_pandas(),
    )


def read(spark, model_dir, *documents: list[str]) -> dict[int, list[str]]:
    indexed_docs = enumerate(map(enumerate, documents))
    rows = [
        (doc_id, chunk_id, "7", 2006, text)
        for doc_id, chunks in indexed_docs
        for chunk_id, text in chunks
    ]
    tagger = ListTagger.load(spark, f"{model_dir}/list_tagger")
    lists = tagger.read_lists(frame(spark, "passages", rows), SEGMENT_CUES)
    return dict(collect_sorted_tuples(lists, "doc_id", "labels"))


def test_best_tags_and_probabilities_match_brute_force(small_crf):
    crf, features = small_crf
    emissions = crf.emissions(features)
    transitions = crf.weights[9:].reshape(2, 6, 6)
    best_tags = crf.best_tags(SAMPLE_CHAINS, emissions)
    probs = crf.chances(SAMPLE_CHAINS, emissions, best_tags)
    for start, length, prob in zip(SAMPLE_CHAINS.starts, SAMPLE_CHAINS.lengths, probs):
        weights = {}
        for tags in product(range(6), repeat=length):
            transition_idx = (
                SAMPLE_CHAINS.kinds[start : start + length],
                (0, *tags[:-1]),
                tags,
            )
            score = (
                transitions[transition_idx].sum()
                + emissions[range(start, start + length), tags].sum()
            )
            weights[tags] = np.exp(score) * crf.allowed[transition_idx].all()
        assert tuple(best_tags[start : start + length]) == max(weights, key=weights.get)
        assert prob == pytest.approx(max(weights.values()) / sum(weights.values()))


def test_log_likelihood_gradient_matches_finite_differences(small_crf):
    (crf, features), tags = small_crf, np.array([1, 2, 5, 0, 2, 4, 2, 3])

    def log_likelihood(weights: np.ndarray) -> float:
        perturbed_crf = ChainCrf(weights, crf.allowed)
        return np.log(
            perturbed_crf.chances(
                SAMPLE_CHAINS, perturbed_crf.emissions(features), tags
            )
        ).sum()

    row_indices, gradients = crf.gradient(SAMPLE_CHAINS, features, tags)
    for seed in range(5):
        perturbation = np.random.default_rng(seed).normal(0, 1e-6, crf.weights.shape)
        delta = log_likelihood(crf.weights + perturbation) - log_likelihood(
            crf.weights - perturbation
        )
        assert delta == pytest.approx(
            2 * (gradients * perturbation[row_indices]).sum(), rel=1e-4
        )


def test_labels_are_tagged_with_source_sentence():
    list_text = "Our units are:\n1. St. Ives Rail\n2. Rail – mostly freight"
    texts = ["Railways.", f"It was Mail. {list_text}\nSales rose.", ""]
    batch = TokenizedStatements(texts)
    tags = batch.tags(
        [find_name_spans(text, ["rail", "st. ives rail"]) for text in texts]
    )
    ((statement_idx, _, names, source),) = batch.lists(tags)
    assert (statement_idx, names, source) == (1, ["St. Ives Rail", "Rail"], list_text)


def test_parameter_mixing_preserves_weights_updated_by_single_shard(spark):
    def compute_gradients(weights, rows, rng):
        for indices in 200 * [rows["id"].to_numpy()]:
            yield indices, indices / 10 - weights[indices]

    fitted_weights = fit_by_parameter_mixing(
        spark.range(12), compute_gradients, np.zeros(13, np.float32), n_shards=3
    )
    assert fitted_weights == pytest.approx([*np.arange(12) / 10, 0], abs=0.01)


def test_statement_splitting_preserves_lists_and_abbreviations(spark):
    expected = [
        "Our units are U.S. Retail and St. Ives Shipping.",
        "They are:\r\n• Rail, which moves freight.\r\n• Ports\r\nThat is all for 2005.",
        "We have:\n1. Rail.\n2. Harbours.",
        "No ending",
    ]
    text = f"{expected[0]}  {expected[1]}\r\n\r\n{expected[2]}\n{expected[3]}\n"
    statements = explode_statements(frame(spark, "passages", [(1, 0, "7", 2006, text)]))
    assert collect_sorted_tuples(statements, "at", "statement") == list(
        enumerate(expected)
    )


def test_lists_from_held_out_reports_match_annotations(learnt):
    output_dir, scored = learnt
    by_corpus = scored.groupby("corpus").jaccard
    assert by_corpus.size().min() >= 10 and by_corpus.mean().min() >= 0.8
    quality = read_json_lines(output_dir / "list_tagger_quality")
    assert sum(row["n_lists"] for row in quality) == len(scored) and len(quality) == 4


def test_tagger_is_correct_or_abstains_on_unseen_subject(spark, learnt):
    segments = ["Rail", "Ports", "Mail"]
    cases = {
        "Our segments are U.S. Retail, International and eCommerce.": [
            "U.S. Retail",
            "International",
            "eCommerce",
        ],
        "Our segments are Rail, which moves freight; Ports, which runs terminals; and Mail.": segments,
        "Our segments are Rail, Ports and Oil and Gas.": [
            "Rail",
            "Ports",
            "Oil and Gas",
        ],
        "We have two reportable segments: retail and wholesale.": [
            "retail",
            "wholesale",
        ],
        "Our segments are as follows:\n• Rail\n• Ports\n• Mail\nThe year went well.": segments,
        "Our segments are as follows:\n- Rail\n- Ports\n- Mail": segments,
        "Our business segments are (1) Rail, (2) Ports and (3) Mail": segments,
        "Our main subsidiaries are Ice Works and Salt Pans.": None,
        "The segments buy from Acme Tools and Beta Paints.": None,
        "The heads of our segments are Ann Lee and Bo Ray.": None,
        "Our former segments were Tin and Zinc.": None,
        "Across all segments, Europe was weak.": None,
        "Our sales regions are North and South.": None,
        "": None,
        "word " * 20_000: None,
    }
    actual = read(spark, learnt[0], *([text] for text in cases))
    expected = list(cases.values())
    assert actual == {n: expected[n] for n in actual} and len(actual) >= 6


def test_extracts_list_across_passage_boundary(spark, learnt):
    names = [
        "Marine Freight",
        "Coastal Ferries",
        "Harbor Towage",
        "Quarry Stone",
        "Air Cargo",
    ]
    list_text = f"{', '.join(names[:-1])} and {names[-1]}"
    text = f"Sales rose. Our business segments are {list_text}. Costs fell."
    boundary = text.index("Quarry") + 3
    assert read(spark, learnt[0], [text[:boundary], text[boundary - 40 :]]) == {
        0: names
    }


def test_saved_tagger_returns_rows_for_every_freeform_report(spark, sample_dir, learnt):
    label_lists = extract_freeform_label_lists(
        spark, sample_dir, tagger_dir=f"{learnt[0]}/list_tagger"
    )
    rows = label_lists.toArrow().to_pandas()
    n_reports = len(
        {row["doc_id"] for row in read_records(sample_dir, "freeform_passages")}
    )
    assert len(rows) == 2 * n_reports and (rows.n_labels > 0).mean() > 0.6
    for row in rows.dropna().itertuples():
        assert all(
            name in " ".join(row.source_text.split()) for name in row.labels.split("|")
        )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_tagger_abstains_with_insufficient_training_data(request, spark, tables):
    scored = learn_list_tagger(
        spark, request.getfixturevalue(tables), last_training_year=2005
    )
    assert scored.where("labels IS NOT NULL OR jaccard > 0").isEmpty()
