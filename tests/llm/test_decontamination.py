import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from factmill.llm import decontamination, jobs
from factmill.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakSettings,
    align,
    find_leaks,
    find_unsearchable_items,
)
from factmill.llm.words import TokenizedTexts
from factmill.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    preserves_conflicting_columns,
    physical_plan,
    prose,
)
from tests.support import frame, read_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def best_local_alignment_score(left, right) -> int:
    best, row = 0, [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            diagonal_score = prev_row[j] + (
                MATCH if left_word == right_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[j] + GAP))
        best = max(best, *row)
    return best


def collect_leaked_items(result) -> dict[int, list]:
    return dict(
        collect_sorted_tuples(
            result.selectExpr("doc_id", "leaks.item_id").filter("size(item_id) > 0")
        )
    )


def search_with_all_words_rare(items: list[str], texts: list[str]) -> list[list[dict]]:
    words = TokenizedTexts.of_letters(pa.array(items))
    ids = pa.array([[i] for i in range(len(items))])
    log_probs = np.full(len(words.vocabulary), -20.0)
    index = decontamination._SeedIndex(ids, words, log_probs, LeakSettings())
    return decontamination._search([index], pa.array(texts)).to_pylist()


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_alignment_matches_full_smith_waterman(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert score == best_local_alignment_score(item, passage)
    assert score == best_local_alignment_score(item, passage[first : last + 1])


@pytest.mark.parametrize("is_mapped", [True, False])
def test_finds_edited_copies_with_sharded_index(cramped_spark, monkeypatch, is_mapped):
    if not is_mapped:
        monkeypatch.setattr(decontamination.TaskFolder, "of", lambda *_: None)
    rng, template = random.Random(1), prose(99, 12)
    items = [(n, f"{template} {prose(1000 + n, 36)}") for n in range(4)]
    rows = []
    for i in range(40):
        words = items[i % 4][1].split()
        for _ in range(i // 4):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "added"]])
        rows.append(
            (i, f"{prose(i, 200)} {', '.join(words).upper()} {prose(500 + i, 50)}")
        )
    reordered = " ".join(sorted(items[0][1].split()))
    rows += [(40, f"{prose(40, 99)} {template} {prose(41, 99)}"), (41, reordered)]
    rows += [(i, prose(i, 300)) for i in range(42, 60)]

    result = find_leaks(
        documents(cramped_spark, rows), frame(cramped_spark, ITEMS_SCHEMA, items)
    )
    assert collect_leaked_items(result) == {i: [i % 4] for i in range(40)}
    assert ("Exchange" not in physical_plan(result)) == is_mapped


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_shared_passage_matches_every_item_containing_it(request, session):
    spark = request.getfixturevalue(session)
    passage = prose(1000, 200)
    if session == "cramped_spark":
        # Split the index into two shards of ten items.
        spark.conf.set(BROADCAST_LIMIT_SETTING, "120000")
    items = [(i, f"{passage} {prose(2000 + i, 15)}") for i in range(20)]
    rows = [
        (0, f"{prose(0, 50)} {passage}"),
        *((i, prose(i, 300)) for i in range(1, 20)),
    ]
    result = find_leaks(documents(spark, rows), frame(spark, ITEMS_SCHEMA, items))
    expected = [
        (0, i, 200 / 215, rows[0][1].index(passage), len(rows[0][1])) for i in range(20)
    ]
    assert (
        collect_sorted_tuples(result.selectExpr("doc_id", "inline(leaks)")) == expected
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_excerpts_match_all_item_ids_with_duplicate_text(request, session):
    spark = request.getfixturevalue(session)
    text = prose(1000, 200)
    if session == "cramped_spark":
        # Split the index into two shards of about ten items.
        spark.conf.set(BROADCAST_LIMIT_SETTING, "120000")
    items = [
        *((i, text) for i in range(20)),
        (20, prose(1001, 30)),
        (None, prose(1001, 30)),
    ]
    rows = [(i, " ".join(text.split()[25 * i : 25 * i + 25])) for i in range(8)]
    rows += [(8, prose(1001, 30)), *((i, prose(i, 300)) for i in range(9, 30))]
    result = find_leaks(documents(spark, rows), frame(spark, ITEMS_SCHEMA, items))
    assert collect_leaked_items(result) == {i: list(range(20)) for i in range(8)} | {
        8: [None, 20]
    }


@pytest.mark.parametrize("hits_at_once", [7, 10**6])
def test_alignment_reuse_preserves_per_item_scores(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, passage = random.Random(2), prose(1000, 40)
    items = [f"{prose(i, i % 4 * 3)} {passage} {prose(50 + i, i)}" for i in range(12)]
    texts = []
    for i, item in enumerate(items):
        words = [word if rng.random() > i / 40 else "other" for word in item.split()]
        texts.append(f"{prose(100 + i, 9 * i)} {' '.join(words)} {prose(200 + i, 20)}")

    for text, leaks in zip(
        texts, search_with_all_words_rare(items, texts), strict=True
    ):
        scores = [
            best_local_alignment_score(item.split(), text.split()) for item in items
        ]
        assert {leak["item_id"]: leak["similarity"] for leak in leaks} == {
            i: score / (MATCH * len(items[i].split()))
            for i, score in enumerate(scores)
            if score >= MATCH * LeakSettings.sure_words
        }


def test_shared_passage_is_not_realigned_for_each_item(monkeypatch):
    original_advance = decontamination._advance
    row_counts = []

    def advance_spy(passage, prev_row, run):
        row_counts.append(len(run) // 8)
        return original_advance(passage, prev_row, run)

    monkeypatch.setattr(decontamination, "_advance", advance_spy)
    passage = prose(1000, 400)
    items = [
        f"{prose(i, i % 7)} {passage} {prose(2000 + i, i % 13)}" for i in range(100)
    ]
    (leaks,) = search_with_all_words_rare(
        items, [f"{prose(500, 900)} {passage} {prose(501, 900)}"]
    )
    assert len(leaks) == 100
    assert sum(row_counts) < 100 * 400 / 4


def test_frequently_leaked_item_requires_no_shuffle(spark):
    item = prose(1000, 15)
    rows = [(i, f"{prose(i, 20)} {item if i % 3 == 0 else ''}") for i in range(600)]
    result = find_leaks(documents(spark, rows), frame(spark, ITEMS_SCHEMA, [(7, item)]))
    assert collect_leaked_items(result) == {i: [7] for i in range(0, 600, 3)}
    assert "Exchange" not in physical_plan(result)


def test_handles_edge_case_documents_and_items(spark):
    question = prose(1000, 30)
    cjk_text = "今天的天气非常好我们去公园"
    long_item = prose(1001, 3000)
    items = [
        (1, question),
        (1, question),
        (None, cjk_text),
        (3, long_item),
        (4, None),
        (5, ""),
    ]
    items.append((6, " ".join(LONG_TEXT.split()[:2])))
    excerpt = " ".join(long_item.split()[2000:2025])
    text = f"é🙂 {LONG_TEXT} {question} and {question}。{cjk_text}。 {excerpt}"
    result = find_leaks(
        documents(spark, [*EDGE_CASE_DOCS, (9, text)]),
        frame(spark, ITEMS_SCHEMA, items),
    )

    *clean, (leaks,) = sorted(
        result.select("leaks").collect(), key=lambda row: len(row.leaks)
    )
    assert [row.leaks for row in clean] == [[]] * len(EDGE_CASE_DOCS)
    actual = [
        (leak.item_id, leak.similarity, text[leak.start : leak.end]) for leak in leaks
    ]
    assert actual == [
        (None, 1.0, cjk_text),
        (1, 1.0, question),
        (3, 25 / 3000, excerpt),
    ]
    assert leaks[1].start == text.index(question)
    assert preserves_conflicting_columns(result, "leaks")


@pytest.mark.parametrize(
    "alphabet",
    [[*map(chr, range(0x3042, 0x3070))], [f"{n} " for n in range(100)], ["0 ", "1 "]],
)
def test_finds_all_excerpts_of_items_with_only_common_words(spark, alphabet):
    rng = random.Random(5)
    items = [rng.choices(alphabet, k=200) for _ in range(10)]
    rows = []
    for i in range(100):
        excerpt = items[i % 10][
            (start := rng.randrange(181)) : start + LeakSettings.sure_words
        ]
        rows.append((i, "".join(rng.choices(alphabet, k=i) + excerpt)))
    items_df = frame(spark, ITEMS_SCHEMA, enumerate(map("".join, items)))
    actual = collect_leaked_items(find_leaks(documents(spark, rows), items_df))
    assert all(i % 10 in actual[i] for i in range(100))


def test_recall_on_edited_common_word_items_is_close_to_brute_force(spark):
    rng = random.Random(6)
    alphabet = list(map(str, range(60)))
    items = [rng.choices(alphabet, k=50) for _ in range(3)]
    texts = []
    for i in range(90):
        edited = [
            w if rng.random() > i / 250 else rng.choice(alphabet) for w in items[i % 3]
        ]
        texts.append(rng.choices(alphabet, k=20) + edited)
    expected = {
        (i, item_id)
        for i, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if best_local_alignment_score(item, text) >= MATCH * LeakSettings.sure_words
    }
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result = find_leaks(
        docs_df, frame(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    )
    actual = set(
        collect_sorted_tuples(result.selectExpr("doc_id", "explode(leaks.item_id)"))
    )
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 50


def test_short_items_match_in_full_or_are_reported_unsearchable(spark):
    items = [
        (1, "Who painted the Night Watch?"),
        (2, "of the of"),
        (3, "Night Watch"),
        (4, None),
    ]
    rows = [
        (1, "who painted the night watch"),
        (2, "Who painted the night"),
        (3, "of the " * 500),
    ]
    docs_df = documents(spark, rows)
    items_df = frame(spark, ITEMS_SCHEMA, items)
    assert collect_leaked_items(find_leaks(docs_df, items_df)) == {1: [1]}
    assert collect_sorted_tuples(find_unsearchable_items(docs_df, items_df)) == [
        (2,),
        (3,),
        (4,),
    ]


def test_empty_tables(spark):
    for items in ([], [(1, None)]):
        result = find_leaks(
            documents(spark, EDGE_CASE_DOCS[:3]), frame(spark, ITEMS_SCHEMA, items)
        )
        assert collect_sorted_tuples(result, "leaks") == [([],)] * 3
    assert (
        find_leaks(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, prose(1, 9))])
        ).count()
        == 0
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(regex.findall(r"[\p{L}\p{N}]+", row["text"].lower()))

    items = list(map(normalize_text, read_records(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_records(sample_dir, "documents")
    }
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = jobs.find_benchmark_leaks(spark, sample_dir).filter("contaminated")
    flagged = {doc_id for (doc_id,) in collect_sorted_tuples(result, "doc_id")}
    assert verbatim and verbatim <= flagged
    assert len(flagged) <= 1.2 * len(verbatim)
