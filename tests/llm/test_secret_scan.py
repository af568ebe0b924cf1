import hashlib
import math
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyspark
import pytest

from factmill.llm import jobs
from factmill.llm.corpus import read_corpus
from factmill.llm.secret_scan import SecretModel, generate_training_samples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    preserves_conflicting_columns,
)
from tests.support import frame, read_records, collect_sorted_tuples

# All credentials in this file are synthetic test data.
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def by_patterns(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> SecretModel:
    docs = read_corpus(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    return SecretModel.fit(generate_training_samples(docs, max_documents=300))


def collect_secrets(model, spark, texts) -> list[list[tuple]]:
    scanned = model.scan(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [
        list(map(tuple, row.secrets)) for row in scanned.select("secrets").collect()
    ]


def test_untrained_model_matches_regex_search(spark):
    invalid_samples = frame(
        spark, "value string, random boolean", [(None, True), ("a", None)]
    )
    untrained_model = SecretModel.fit(invalid_samples)
    parts = ["token", "PassWord", "api_key", "ſecret", "toKen", "=", ":", " ", '"']
    parts += ["é🙂", "abc", "\n", "AKIA", "Z9" * 8, "0af3" * 3, "0af3" * 6]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    texts += ["token=token:abcdefgh", f"{LONG_TEXT} secret = '{'ab12' * 6}'"]
    assert collect_secrets(untrained_model, spark, texts) == list(
        map(by_patterns, texts)
    )


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, sample_dir, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets.append("0189ABEF")
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    holdout_texts = [
        row["text"] for row in read_records(sample_dir, "documents")[1:200:2]
    ]
    words = [
        word
        for word in " ".join(holdout_texts).split()
        if re.fullmatch("[a-z]{5,}", word)
    ]
    names = [
        rng.choice(["", "_", "-", "/"]).join(rng.choices(words, k=4))
        for _ in range(300)
    ]

    detections = collect_secrets(
        model, spark, [f"é {value} é" for value in keys + names]
    )
    n_exact = sum(
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, detections)
    )
    assert n_exact >= 0.97 * len(keys)
    assert sum(map(bool, detections[len(keys) :])) <= 0.01 * len(names)


def test_distinguishes_real_identifiers_from_keys_regardless_of_corpus_language(
    spark, model
):
    sources = (file.read_text() for file in Path(pyspark.__file__).parent.rglob("*.py"))
    names = {
        name
        for source in sources
        for name in re.findall(r"(?:def|class) (\w{20,})", source)
    }
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    cyrillic_docs = documents(spark, [(1, "Это текст без латинских букв.")])
    for fitted_model in (
        model,
        SecretModel.fit(generate_training_samples(cyrillic_docs)),
    ):
        name_hits, key_hits = collect_secrets(
            fitted_model, spark, [" ".join(names), " ".join(keys)]
        )
        assert len(name_hits) <= 0.01 * len(names) and len(key_hits) >= 0.97 * len(keys)


def test_model_does_not_duplicate_regex_matches(spark, model):
    text = 'token = "9f86d081884c7d659a2feaa0c55ad015"'
    assert collect_secrets(model, spark, [text]) == [
        [("assign", 0, 41), ("hex", 9, 41)]
    ]


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS[:-1])
    scanned = SecretModel.fit(generate_training_samples(docs)).scan(docs)
    assert preserves_conflicting_columns(scanned)
    assert collect_sorted_tuples(scanned, "secrets") == [([],)] * docs.count()
    empty_df = documents(spark, [])
    assert (
        SecretModel.fit(generate_training_samples(empty_df)).scan(empty_df).count() == 0
    )


def test_job_reports_match_counts_and_hashes(spark, sample_dir):
    expected = []
    for row in read_records(sample_dir, "documents"):
        spans = by_patterns(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = jobs.scan_secrets(spark, sample_dir)
    assert collect_sorted_tuples(result, *result.columns[:5]) == sorted(expected)


def fit_reference_markov_model(values: list[str]):
    """Fit an interpolated character trigram model and return its log-likelihood function."""

    def get_trigrams(value: str) -> list[tuple[str, str]]:
        return [
            (f"^^{value}"[i : i + 2], character) for i, character in enumerate(value)
        ]

    ngrams = [
        (context[start:], c)
        for value in values
        for context, c in get_trigrams(value)
        for start in range(3)
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)

    def estimate_prob(context: str, character: str) -> float:
        backoff_prob = estimate_prob(context[1:], character) if context else 1 / 67
        return (ngram_counts[context, character] + 30 * backoff_prob) / (
            context_counts[context] + 30
        )

    return lambda value: sum(
        math.log(estimate_prob(*trigram)) for trigram in get_trigrams(value)
    )


def test_likelihood_ratio_matches_reference_models(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(300)
    ]
    parts = "read write table column index value".split()
    names = ["_".join(rng.choices(parts, k=5)) for _ in range(300)]
    samples = [(key, True) for key in keys[25:]] + [
        (name, False) for name in names[25:]
    ]
    fitted_model = SecretModel.fit(
        frame(spark, "value string, random boolean", samples)
    )

    key_loglik = fit_reference_markov_model(keys[25:])
    name_loglik = fit_reference_markov_model(names[25:])
    mixed_values = [keys[n][:n] + names[n][n:] for n in range(25)]
    log_ratios = [
        (key_loglik(value) - name_loglik(value)) / len(value) for value in mixed_values
    ]
    median = sorted(log_ratios)[12]
    for threshold in (median - 1e-4, median + 1e-4, 1.0):
        scanned = fitted_model.scan(
            documents(spark, enumerate(mixed_values)), min_log_ratio=threshold
        )
        flagged = collect_sorted_tuples(scanned.filter("size(secrets) > 0"), "doc_id")
        assert flagged == [
            (n,) for n, ratio in enumerate(log_ratios) if ratio >= threshold
        ]
