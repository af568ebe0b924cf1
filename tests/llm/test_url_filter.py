import math
import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from factmill.llm import jobs, url_filter
from factmill.llm.boosting import BoostedTrees, BoostingSettings
from factmill.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel
from tests.llm.corpora import (
    WORDS,
    preserves_conflicting_columns,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_tuples

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
POINTS_SCHEMA = "x double, y double, label boolean"


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, labelling random hosts, crawler traps and known bad domains as blocked."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        kind = rng.choice(["fine", "fine", "fine", "generated", "trap", "known"])
        host = f"{rng.choice(WORDS[:5] if kind == 'known' else WORDS[5:])}.example"
        path = "/".join(rng.choices(WORDS, k=rng.randint(1, 3)))
        if kind == "generated":
            host = (
                "".join(rng.choices(string.ascii_lowercase + string.digits, k=14))
                + ".example"
            )
        n_parameters = rng.randint(5, 9) if kind == "trap" else rng.randint(0, 2)
        query = "&".join(f"{word}={rng.randrange(99)}" for word in WORDS[:n_parameters])
        rows.append((f"https://{host}/{path}?{query}", kind != "fine"))
    return rows


@pytest.fixture(scope="module")
def blank_model(spark) -> UrlModel:
    return UrlModel.fit(
        frame(spark, LABELLED_URLS_SCHEMA, [(None, True), ("http://a.example", None)])
    )


def test_trees_learn_feature_interaction_and_compile_to_sql(spark):
    x, y = np.random.default_rng(1).uniform(-1, 1, (2, 3000))
    examples = zip(x.tolist(), y.tolist(), ((x > 0.2) ^ (y > -0.3)).tolist())
    trees = BoostedTrees.fit(frame(spark, POINTS_SCHEMA, examples), ["x", "y"], "label")
    points_df = frame(spark, "x double, y double", product((-0.8, 0.8), repeat=2))
    predictions = collect_sorted_tuples(
        points_df.withColumn("is_positive", trees.probability() > 0.5)
    )
    assert [row[2] for row in predictions] == [False, False, True, True]
    assert [x == y for x, y, _ in predictions] == [True, True, False, False]


def test_compiled_trees_match_mllib_probabilities(spark):
    x, y, noise = np.random.default_rng(2).normal(size=(3, 300))
    # Scale the features so that split thresholds are printed in scientific notation.
    rows = zip((x * 1e-6).tolist(), (y * 1e9).tolist(), (x + y > noise).tolist())
    points_df = frame(spark, POINTS_SCHEMA, sorted(rows)).coalesce(1)
    trees = BoostedTrees.fit(
        points_df, ["x", "y"], "label", BoostingSettings(n_trees=3, depth=2)
    )

    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    features_df = assembler.transform(
        points_df.withColumn("label", col("label").cast("double"))
    )
    model = GBTClassifier(maxIter=3, maxDepth=2, stepSize=0.3, maxBins=64, seed=0).fit(
        features_df
    )
    probability_pairs = (
        model.transform(features_df)
        .select("probability", trees.probability())
        .collect()
    )
    assert [row[1] for row in probability_pairs] == pytest.approx(
        [row[0][1] for row in probability_pairs], abs=1e-12
    )


@pytest.mark.parametrize(("label", "chance"), [(True, 0.8), (False, 0.2), (None, 0.5)])
def test_single_class_model_predicts_smoothed_prior(spark, label, chance):
    points_df = frame(
        spark, POINTS_SCHEMA, [(1.0, 2.0, label)] * 3 + [(None, 2.0, not label)]
    )
    trees = BoostedTrees.fit(points_df, ["x", "y"], "label")
    assert points_df.select(trees.probability()).first()[0] == pytest.approx(chance)


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark):
    model = UrlModel.fit(
        frame(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 4000)),
        max_labelled=3000,
    )
    classified_df = model.judge(
        frame(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(2, 1000))
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 970
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hash", physical_plan(classified_df)
    )


def test_applies_rules_and_handles_edge_case_urls(spark, blank_model):
    rules = [
        Rule(BLOCK, "net"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(ALLOW, "a.b", "/cd"),
    ]
    rules.append(Rule(BLOCK, "b", "/cdef"))
    long_path = "/" + "x1" * 50_000
    cases = [
        (
            "http://M.Example.NET/en/1?a=/b#c",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/en/", "example.net", "/en/", "example.net/en/", ALLOW),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net?to=http://b.net/", "example.net", "", None, ALLOW),
        ("x://É.planet/a\nb", "É.planet", "/a\nb", None, ALLOW),
        ("x://a.b/cdefg", "a.b", "/cdefg", "b/cdef", BLOCK),
        (f"://{long_path}", "", long_path, None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = frame(spark, "url string, host int", [(case[0], 1) for case in cases])
    classified_df = blank_model.judge(with_conflicting_columns(pages_df), rules)
    actual = collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    )
    assert sorted(actual, key=str) == sorted(cases, key=str)
    assert preserves_conflicting_columns(classified_df)
    assert blank_model.judge(pages_df.limit(0)).count() == 0


def test_extracts_url_features(spark):
    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    url, host = "https://A-1.shop.example/en//item7/?q=1&r;s#x?y", "a-1.shop.example"
    expected = {
        "url_length": len(url),
        "host_length": len(host),
        "host_depth": 3,
        "path_depth": 2,
        "host_hyphens": 1,
        "url_digit_ratio": 3 / len(url),
        "host_digit_ratio": 1 / len(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": 3,
        "query_length": len("q=1&r;s"),
    }
    features_df = url_filter._extract_url_features(frame(spark, "url string", [(url,)]))
    assert features_df.select(*expected).first().asDict() == pytest.approx(expected)


def test_job_trains_on_label_table_and_classifies_unseen_hosts(spark, tmp_path):
    train_rows = make_labelled_urls(11, 1500)
    train_hosts = {url.split("/")[2] for url, _ in train_rows}
    test_rows = [
        row
        for row in make_labelled_urls(12, 1500)
        if row[0].split("/")[2] not in train_hosts
    ]
    frame(spark, LABELLED_URLS_SCHEMA, train_rows).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    pages_df = frame(
        spark, "page_id long, url string", enumerate(url for url, _ in test_rows)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    predictions = collect_sorted_tuples(
        jobs.classify_page_urls(spark, str(tmp_path)), "page_id", "verdict"
    )
    is_correct = [
        (verdict == BLOCK) == test_rows[page_id][1] for page_id, verdict in predictions
    ]
    assert len(is_correct) > 300 and sum(is_correct) >= 0.95 * len(is_correct)
