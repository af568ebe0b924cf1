"""Test that a search scans only a small part of a stored index, using a synthetic corpus."""

import random

import pytest

from factmill.operators import search
from factmill.operators.index import PassageIndex
from factmill.operators.search import cosine_search, pruned_search
from tests.odd_tables import PASSAGES, SAVED_SEARCHES
from tests.support import assert_same_rows, frame, sum_scan_metric

YEARS = (2005, 2006)


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory):
    rng = random.Random(4)
    output_dir = tmp_path_factory.mktemp("index")

    def generate_text() -> str:
        rare_terms = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(2, 6))]
        return " ".join(rare_terms + rng.sample(["the", "of", "and", "in"], 3))

    rows = [
        (n // 10, n % 10, "7", YEARS[n // 10 % 2], generate_text())
        for n in range(100_000)
    ]
    PassageIndex.build(
        frame(spark, "passages", rows), str(output_dir), shard_postings=300_000
    )
    return output_dir


def test_year_filter_prunes_partitions(spark, index_dir):
    index = PassageIndex.open(spark, str(index_dir))

    def count_scanned_files(*searches: tuple) -> int:
        postings = index.relevant(
            frame(spark, "query_text string, year int", searches), 0
        )
        return sum_scan_metric(postings, "numFiles")

    all_shards_query = " ".join(f"w{n}" for n in range(2000))
    assert (
        index.n_shards == 3 and len(list(index_dir.glob("postings/*/*/*.parquet"))) == 6
    )
    assert count_scanned_files((all_shards_query, None)) == 6
    assert count_scanned_files((all_shards_query, 2006), ("the", 1999)) == 3
    assert count_scanned_files((all_shards_query, 2006), ("the", None)) == 4
    assert count_scanned_files(("the", 2005)) == 1


def test_block_pruning_returns_same_hits_and_scans_fewer_rows(
    spark, index_dir, monkeypatch
):
    index = PassageIndex.open(spark, str(index_dir))
    searches = frame(spark, "saved_searches", [(1, "the w7 of w8 in", None, 3)])
    expected = cosine_search(index, searches).toArrow()

    rows_scanned = []
    original_impacts = search._impacts

    def impacts_spy(postings, *args):
        rows_scanned.append(sum_scan_metric(postings, "numOutputRows"))
        return original_impacts(postings, *args)

    monkeypatch.setattr(search, "_impacts", impacts_spy)
    assert_same_rows(pruned_search(index, searches), expected)
    n_unpruned = sum_scan_metric(index.relevant(searches, 0), "numOutputRows")
    assert (
        len(expected) == 3
        and sum(rows_scanned) < n_unpruned / 5
        and n_unpruned < index.model.n_postings / 2
    )
    assert index.bounds.filter("term = 'the'").count() < 200


@pytest.mark.parametrize("buckets", [None, 32])
def test_block_pruning_preserves_hits_under_low_size_limits(
    cramped_spark, tmp_path, buckets
):
    passages = frame(
        cramped_spark, "passages", [*PASSAGES, (900, 0, "7", None, "cargo reserve")]
    )
    searches = frame(cramped_spark, "saved_searches", SAVED_SEARCHES)
    index = PassageIndex.build(passages, str(tmp_path), buckets)
    expected = cosine_search(
        PassageIndex.under(index.model, passages, buckets), searches
    )
    assert_same_rows(pruned_search(index, searches), expected)
