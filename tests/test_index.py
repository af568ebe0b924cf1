from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

from factmill.operators.index import PassageIndex
from factmill.operators.live_index import LiveIndex
from factmill.operators.search import cosine_search, pruned_search
from factmill.operators.terms import TermModel, count_terms, explode_terms, postings
from factmill.plans.indexing import build_search_index
from tests.odd_tables import PASSAGES, SAVED_SEARCHES
from tests.support import assert_close, assert_same_rows, frame, collect_sorted_tuples


def test_scores_match_worked_example(spark):
    texts = ["x a a b", "x b c", "x c"]
    passages = frame(
        spark, "passages", [(1, n, None, 2006, text) for n, text in enumerate(texts)]
    )
    query_rows = [(text, text) for text in ["b", "c", "b z", "x"]]
    queries = frame(spark, "name string, query_text string", query_rows)
    scores = collect_sorted_tuples(
        PassageIndex.fit(passages).scores(queries, ["name"]).drop("doc_id", "n_shared")
    )
    assert [(name, chunk_id, round(score, 6)) for name, chunk_id, score in scores] == [
        ("b", 0, 0.203190),
        ("b", 1, 0.707107),
        ("b z", 0, 0.041286),
        ("b z", 1, 0.143677),
        ("c", 1, 0.707107),
        ("c", 2, 1.0),
    ]


def test_term_counts_are_correct_for_short_and_long_texts(spark):
    texts = [
        " ".join(f"w{n * n % 53}" for n in range(size))
        for size in (0, 1, 150, 2000, 50_000)
    ]
    df = frame(spark, "doc_id long, text string", enumerate([*texts, None]))
    counts = [Counter(text.split()) for text in texts]
    expected = [
        (n, *pair)
        for n, term_counts in enumerate(counts)
        for pair in term_counts.items()
    ]
    assert (
        collect_sorted_tuples(postings(df))
        == collect_sorted_tuples(explode_terms(count_terms(df)))
        == sorted(expected)
    )


@pytest.mark.parametrize("buckets", [16, 1 << 18])
def test_hashed_weights_match_mllib(spark, buckets):
    passages = frame(spark, "passages", PASSAGES)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    expected = [
        (
            row.doc_id,
            row.chunk_id,
            int(bucket),
            float(weight),
            float(row.weights.norm(2)),
        )
        for row in Pipeline(stages=stages).fit(passages).transform(passages).collect()
        for bucket, weight in zip(row.weights.indices, row.weights.values)
    ]
    postings = PassageIndex.fit(passages, buckets).postings
    assert_close(
        collect_sorted_tuples(postings, "doc_id", "chunk_id", "term", "weight", "norm"),
        expected,
    )


def test_hits_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, cramped_spark
):
    def run_search(session):
        index = PassageIndex.fit(frame(session, "passages", PASSAGES))
        return cosine_search(index, frame(session, "saved_searches", SAVED_SEARCHES))

    assert_same_rows(run_search(cramped_spark), run_search(spark))


@pytest.mark.parametrize("buckets", [None, 16])
def test_map_side_weighting_matches_join_based_weighting(spark, buckets):
    model = TermModel.fit(frame(spark, "passages", PASSAGES[:8]), buckets)
    texts = [*(row[4] for row in PASSAGES), None, "", "?", "never seen " * 5000]
    df = frame(spark, "doc_id long, text string", enumerate(texts))
    joined = model.vectorize(df, ["doc_id"], buckets=buckets)
    expected = joined.select("doc_id", "term", "tf", "weight", "norm").toArrow()
    for model_variant in (model, replace(model, size=1 << 40)):
        assert_same_rows(
            model_variant.weigh_in_place(df, ["doc_id"], buckets), expected
        )
    assert (
        model.weigh_in_place(df.filter("text = ''"), ["doc_id"], buckets).count() == 0
    )


def test_reopened_hashed_index_preserves_bucket_count(spark, tmp_path):
    passages = frame(spark, "passages", PASSAGES)
    searches = frame(spark, "saved_searches", SAVED_SEARCHES)
    PassageIndex.build(passages, str(tmp_path), buckets=32)
    assert_same_rows(
        cosine_search(PassageIndex.open(spark, str(tmp_path)), searches),
        cosine_search(PassageIndex.fit(passages, 32), searches),
    )


def test_sharded_index_returns_same_hits(spark, tmp_path):
    passages = frame(spark, "passages", PASSAGES)
    searches = frame(spark, "saved_searches", SAVED_SEARCHES)
    PassageIndex.build(passages, str(tmp_path), shard_postings=40)
    stored_index = PassageIndex.open(spark, str(tmp_path))
    assert len(list(tmp_path.glob("postings/shard=*"))) == stored_index.n_shards > 3
    expected = cosine_search(PassageIndex.fit(passages), searches).toArrow()
    assert_same_rows(cosine_search(stored_index, searches), expected)
    assert_same_rows(pruned_search(stored_index, searches), expected)


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    updated_passage = (*PASSAGES[0][:4], "entirely new words")
    upserts = frame(spark, "passages", [updated_passage, *PASSAGES[10:]])
    deletes = frame(spark, "passages", [*PASSAGES[1:4], (999, 0, None, 2006, "")])

    index = LiveIndex(spark, str(tmp_path))
    index.deliver(frame(spark, "passages", PASSAGES[:12]))
    index.refresh()
    for _ in range(2):
        index.deliver(upserts)
        index.withdraw(deletes)
    assert index.norms().count() == 12
    index.deliver(frame(spark, "passages", [PASSAGES[1]]))

    reopened = LiveIndex(spark, str(tmp_path))
    reopened.refresh()
    reopened.refresh()
    rebuilt = PassageIndex.fit(
        frame(spark, "passages", [updated_passage, PASSAGES[1], *PASSAGES[4:]])
    )
    assert_same_rows(reopened.searchable().postings, rebuilt.postings)
