import random
import re

import pytest
from pyspark.sql.functions import col

from factmill.llm.line_dedup import remove_repeated_lines, within_edits
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    preserves_conflicting_columns,
    prose,
)
from tests.support import frame, collect_sorted_tuples

COLUMNS = ("doc_id", "text", "n_exact", "n_near")


def distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(prev[j] + (left_word != right_word), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in sorted(rows):
        kept_lines, match_types = [], []
        for line in text.split("\n"):
            words = re.findall(r"[^ \t\r]+", line)
            candidates = (
                other for other in seen if min(len(words), len(other)) >= min_words
            )
            if words in seen:
                match_types.append("exact")
            elif any(distance(words, other) <= max_edits for other in candidates):
                match_types.append("near")
            else:
                kept_lines.append(line)
            seen += [words] * bool(words)
        results.append(
            (doc_id, "\n".join(kept_lines), *map(match_types.count, ("exact", "near")))
        )
    return results


def apply_random_edits(rng: random.Random, words: list[str]) -> list[str]:
    words = list(words)
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices("abcdefg", k=rng.randrange(2))
    return words


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [rng.choices("abcdefg", k=n % 20) for n in range(100)]

    def make_line() -> str:
        return rng.choice([" ", "  ", "\t"]).join(
            apply_random_edits(rng, rng.choice(originals))
        )

    rows = [
        (n, rng.choice(["\n", "\r\n"]).join(make_line() for _ in range(5)))
        for n in range(-5, 55)
    ]
    result = remove_repeated_lines(documents(spark, rows), max_edits, min_words=4)
    expected = brute_force_line_dedup(rows, max_edits, 4)
    assert collect_sorted_tuples(result, *COLUMNS) == expected
    assert sum(row[3] for row in expected) >= 40 * max_edits


@pytest.mark.parametrize("max_edits", [1, 2])
def test_within_edits_matches_levenshtein_distance(spark, max_edits):
    rng = random.Random(3)
    pairs = [
        [rng.choices("ab", k=rng.randrange(6)) for _ in range(2)] for _ in range(500)
    ]
    rows = [(*pair, distance(*pair) <= max_edits) for pair in pairs]
    pairs_df = frame(spark, "a array<string>, b array<string>, is_near boolean", rows)
    actual = within_edits(col("a"), col("b"), max_edits)
    assert pairs_df.filter(actual == col("is_near")).count() == len(rows)


def test_handles_edge_cases_long_line_and_skewed_variant(spark):
    footers = [
        (n, f"own {n}\n\nyou are visitor {n} of this fine page")
        for n in range(100, 1100)
    ]
    extra_docs = [(10, LONG_TEXT.replace(" ", " new ", 1)), (11, prose(8, 40))]
    result = remove_repeated_lines(
        documents(spark, EDGE_CASE_DOCS + extra_docs + footers)
    )

    def make_unchanged_row(doc_id, text):
        return doc_id, text, 0, 0

    expected = [
        make_unchanged_row(*row)
        for row in EDGE_CASE_DOCS
        if row != (None, prose(8, 40))
    ]
    expected += [(None, "", 1, 0), (10, "", 0, 1), make_unchanged_row(*extra_docs[1])]
    expected += [
        (*footers[0], 0, 0),
        *((n, f"own {n}\n", 0, 1) for n, _ in footers[1:]),
    ]
    assert sorted(collect_sorted_tuples(result, *COLUMNS), key=str) == sorted(
        expected, key=str
    )
    assert preserves_conflicting_columns(result)


def test_removes_near_duplicate_lines_of_four_to_seven_words(spark):
    rows = [(n, f"{prose(n, n)}\n{prose(n, n - 1)} other") for n in range(4, 8)]
    result = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(result, *COLUMNS) == [
        (n, prose(n, n), 0, 1) for n in range(4, 8)
    ]


def test_unspaced_scripts_are_tokenized_by_character(spark):
    # The sentences and their edited copies are synthetic test data.
    near_pairs = [
        ("今天的天气非常好，我们去公园。", "今天的天气非常好，他们去公园。"),
        ("きょうはとてもいいてんきです", "きょうはとてもいいてんきですね"),
        ("コンピュータプログラム", "コンピュータプロラム"),
        ("วันนี้อากาศดีมาก", "วันนี้อากาศดีมาด"),
        ("𠮷野家使用Spark处理 数据", "𠮷野家使用Flink处理数据"),
    ]
    distinct_pairs = [
        ("明年春季学校开始招生", "明年秋季学校停止招生"),
        ("достопримечательность", "достопримечательности"),
    ]
    rows = list(enumerate(map("\n".join, near_pairs + distinct_pairs)))
    expected = [
        (doc_id, original, 0, 1) for doc_id, (original, _) in enumerate(near_pairs)
    ]
    expected += [(*row, 0, 0) for row in rows[len(near_pairs) :]]
    assert (
        collect_sorted_tuples(remove_repeated_lines(documents(spark, rows)), *COLUMNS)
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
