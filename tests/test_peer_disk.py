"""Tests for peer search, which stores only a few copies of the vectors on disk."""

import numpy as np
import pytest

from factmill.functions import vectors
from tests.support import make_arrow_table, frame


@pytest.fixture
def passages(spark):
    word_ids = np.random.default_rng(1).integers(60, size=(30, 12))
    texts = [
        " ".join(f"w{word_id}" for word_id in doc_word_ids) for doc_word_ids in word_ids
    ] * 2
    return frame(
        spark, "passages", [(n, 0, str(n % 7), 2006, t) for n, t in enumerate(texts)]
    )


def test_dot_products_include_rare_and_common_terms(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_SCATTER_PRODUCTS", 50)
    rng = np.random.default_rng(2)
    dense = rng.random((200, 300)) * (rng.random((200, 300)) < 1 / np.arange(1, 301))
    rows = [
        ([(int(term), row[term]) for term in np.flatnonzero(row)],) for row in dense
    ]
    table = make_arrow_table("terms array<struct<term: long, weight: double>>", rows)
    assert np.allclose(
        vectors.dot_products(table[:80], table[80:]), dense[:80] @ dense[80:].T
    )
