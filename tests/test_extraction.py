import pytest

from factmill.operators.labels import label_lists, open_label_lists
from factmill.plans.open_lists import extract_open_label_lists, suggest_new_labels
from tests.odd_tables import LABEL_VOCAB, EDGE_CASE_TABLES, PASSAGES
from tests.support import (
    assert_same_rows,
    frame,
    run_named_query,
    collect_sorted_tuples,
    write_tables,
)


def test_large_vocabulary_path_returns_same_labels(spark):
    passages_df = frame(spark, "passages", PASSAGES)
    short_labels = [
        ("regions", label)
        for label in ("年度", "\N{CHART WITH UPWARDS TREND}", "e", ".\na m")
    ]
    vocabulary_df = frame(spark, "label_vocab", LABEL_VOCAB + short_labels)
    assert_same_rows(
        label_lists(passages_df, vocabulary_df, 2),
        label_lists(passages_df, vocabulary_df),
    )


def test_open_lists_extract_labels_without_vocabulary(spark):
    three_segments = ["Rail", "Ports", "Mail"]
    cases = {
        "Our segments are Wind & Sun, Île Shops and Mail.": [
            "Wind & Sun",
            "Île Shops",
            "Mail",
        ],
        "Our segments are MAIL AND RAIL.": ["MAIL", "RAIL"],
        "A subsidiary of the segment is Tiny. We report these segments: Big.": ["Big"],
        "The lines we run are Ports; Ships, and Bank of Quenland.": [
            "Ports",
            "Ships",
            "Bank of Quenland",
        ],
        "Its activities include both Life & Pensions and Cars operations. Other significant "
        "activities include Loans and Funds.": [
            "Life & Pensions",
            "Cars",
            "Loans",
            "Funds",
        ],
        "The head of the segment is John Smith. Our segments are Rail and Mail.": [
            "Rail",
            "Mail",
        ],
        "The Company, through its subsidiaries, operates in these segments: "
        "Rail, Ports and Mail.": three_segments,
        "We operate in three segments, Rail, Ports and Mail.": three_segments,
        "We have three segments—Rail, Ports, and Mail—which are run apart.": three_segments,
        "The segments are as follows: (1) Rail (“RL”); (2) Ports; and (3) Mail.": three_segments,
        "Rail, Ports and Mail are our three reportable segments.": three_segments,
        "It trades through its Rail, Ports and Mail segments.": three_segments,
        "Our segments are the Rail segment and the Ports segment. New segments include RAIL as "
        "well as Mail.": three_segments,
        "We have a single operating segment, Rail.": ["Rail"],
        "Our segments are Property and Casualty, Life and Health, and Banking.": [
            "Property and Casualty",
            "Life and Health",
            "Banking",
        ],
        "The heads of our segments are Ann Lee and Bo Ray.": None,
        "Our segments serve customers including Acme and Beta.": None,
        "Across all segments, Europe was weak.": None,
        "Our former segments were Tin and Zinc. The subsidiary's segments are Ice and Salt.": None,
        "The segments are Cut, Off and Unfinis": None,
        "Weak segments are a risk. Our towns are Alpha and Beta.": None,
        "Our segments are Rail, Ports and Mail\nA line needs no full stop.": three_segments,
        "Our segments are U.S. Retail, International and eCommerce.": None,
        "Our segments are Rail, which moves freight; Ports, which runs terminals; and Mail.": None,
        "Our segments are Rail, Ports and Oil and Gas.": None,
        "": None,
    }
    phrases = ["lines we run", "primary activities"]
    rows = [(context, "Business Segments", phrases) for context in cases]
    contexts_df = frame(
        spark, "context string, display_name string, phrases array<string>", rows
    )
    assert (
        dict(open_label_lists(contexts_df).select("context", "labels").collect())
        == cases
    )


def test_open_lists_agree_with_ground_truth(spark, sample_dir):
    ground_truth = run_named_query(sample_dir, "truth_values").to_pylist()
    expected = {
        (row["doc_id"], row["variable"]): {
            label.strip().lower() for label in row["labels"]
        }
        for row in sorted(ground_truth, key=lambda row: row["obs_year"])
        if row["labels"]
    }
    matches = []
    for row in extract_open_label_lists(spark, sample_dir).collect():
        if labels := expected.get((row.doc_id, row.variable)):
            extracted = set((row.labels or "").lower().split("|"))
            matches.append(len(extracted & labels) / len(extracted | labels) >= 0.5)
    assert len(matches) >= 40 and sum(matches) / len(matches) >= 0.85


@pytest.mark.parametrize(
    ("tables", "expected"), [("odd_dir", [100, 103]), ("empty_dir", [])]
)
def test_open_lists_exclude_subsidiaries(request, spark, tables, expected):
    extracted_df = extract_open_label_lists(
        spark, request.getfixturevalue(tables)
    ).filter("n_labels > 0")
    expected_labels = "Marine Freight Leasing|Café Concessions|Air Cargo"
    assert collect_sorted_tuples(extracted_df, "doc_id", "labels") == [
        (doc_id, expected_labels) for doc_id in expected
    ]


def test_suggests_only_out_of_vocabulary_labels(spark, tmp_path):
    known_labels = [
        ("divisions", " AIR cargo"),
        ("regions", "Café Concessions"),
        ("divisions", None),
    ]
    data_dir = write_tables(tmp_path, EDGE_CASE_TABLES | {"label_vocab": known_labels})
    assert collect_sorted_tuples(suggest_new_labels(spark, data_dir)) == [
        ("divisions", "café concessions", 2, 100),
        ("divisions", "marine freight leasing", 2, 100),
    ]


def test_suggests_labels_from_every_sentence_containing_a_list(spark, tmp_path):
    text = (
        "The head of the division is Kim Lee. We run two divisions, Air Cargo and Tugs. "
        "Other divisions include Fire and Theft, and Loans."
    )
    passages = [(1, 0, "7", 2006, text), (1, 1, "7", 2006, "Nothing else.")]
    data_dir = write_tables(tmp_path, EDGE_CASE_TABLES | {"passages": passages})
    suggested = collect_sorted_tuples(suggest_new_labels(spark, data_dir), "label")
    assert suggested == [("fire and theft",), ("loans",), ("tugs",)]
