"""TF-IDF weights and cosine similarities for bounded blocks of sparse vectors within one task.

Joining on term would emit one row per term shared by two passages, typically dozens per pair.
Block matrix multiplication avoids these intermediate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of terms to densify at a time. Bounds task memory regardless of vocabulary size.
_TERMS_PER_CHUNK = 4096
# Approximate cost of one scatter-add, relative to one multiply-add in a dense matrix product.
_SCATTER_COST = 400
# Number of products per scatter-add batch.
_SCATTER_PRODUCTS = 1 << 18


class _CooMatrix(NamedTuple):
    """Sparse matrix with ``height`` rows in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities of ``(term, weight)`` lists in the ``terms`` columns."""
    return _sparse_cosine_similarities(*_blocks(left, right, "weight"))


def dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise dot products of ``(term, weight)`` lists in the ``terms`` columns.

    Only terms shared by many pairs are densified, which keeps a long tail of rare terms cheap.
    """
    *blocks, vocab_size = _blocks(left, right, "weight")
    n_left, n_right = (
        np.bincount(block.terms, minlength=vocab_size) for block in blocks
    )
    is_common = n_left * n_right * _SCATTER_COST >= left.num_rows * right.num_rows
    dots = _sparse_dot_products(
        *(_filter_entries(block, is_common) for block in blocks), vocab_size
    )
    _accumulate_products(
        dots, *(_filter_entries(block, ~is_common) for block in blocks), vocab_size
    )
    return dots


def tfidf_similarities(queries: pa.Table, corpus: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities of ``(term, tf)`` lists, fitting IDF on ``corpus`` only."""
    left, right, vocab_size = _blocks(queries, corpus, "tf")
    idf = np.log(
        (right.height + 1) / (np.bincount(right.terms, minlength=vocab_size) + 1)
    )
    left, right = (
        block._replace(values=block.values * idf[block.terms])
        for block in (left, right)
    )
    return _sparse_cosine_similarities(left, right, vocab_size)


def grouped_tfidf_similarities(
    queries: pa.ListArray, docs: pa.ListArray, groups: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each document to each query in a small query set.

    Both inputs are lists of ``(term, tf)``. IDF is fitted separately on each group of documents.
    ``groups`` holds the zero-based group ID of each document.
    """
    query_entries = queries.flatten()
    doc_entries = docs.flatten()
    group_sizes = np.bincount(groups)
    query_terms, doc_terms = (
        entries.field("term").dictionary_encode()
        for entries in (query_entries, doc_entries)
    )
    query_tf = np.zeros((len(query_terms.dictionary), len(queries)))
    query_tf[query_terms.indices.to_numpy(), _owners(queries)] = query_entries.field(
        "tf"
    ).to_numpy()

    rows = _owners(docs)
    term_ids = doc_terms.indices.to_numpy()
    group_term_keys = groups[rows] * len(doc_terms.dictionary) + term_ids
    _, inverse, doc_freqs = np.unique(
        group_term_keys, return_inverse=True, return_counts=True
    )
    idf = np.log((group_sizes[groups[rows]] + 1) / (doc_freqs[inverse] + 1))
    weights = doc_entries.field("tf").to_numpy() * idf

    columns = (
        pc.index_in(doc_terms.dictionary, query_terms.dictionary)
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    matched = np.flatnonzero(columns >= 0)
    query_idf = np.repeat(np.log(group_sizes + 1)[:, None], len(query_tf), axis=1)
    query_idf[groups[rows[matched]], columns[matched]] = idf[matched]
    matched_weights = np.zeros((len(docs), len(query_tf)))
    matched_weights[rows[matched], columns[matched]] = weights[matched] * idf[matched]

    doc_norms = _norms(_CooMatrix(len(docs), rows, term_ids, weights))
    dots = matched_weights @ query_tf
    norm_products = np.sqrt(query_idf**2 @ query_tf**2)[groups] * doc_norms[:, None]
    return np.divide(dots, norm_products, out=dots, where=norm_products > 0)


def compute_tfidf_weights(
    terms: pa.ListArray,
    counts: pa.ListArray | None,
    get_doc_freqs: Callable[[pa.Array], np.ndarray],
    n_passages: int,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Compute the TF-IDF weight of each distinct term in each list.

    Return the list indices and a matching batch of ``term``, ``tf``, ``weight`` and ``norm``.
    If ``counts`` is None, each list entry counts as one occurrence. ``get_doc_freqs`` returns how
    many of the ``n_passages`` passages contain each given term.
    """
    encoded = terms.flatten().dictionary_encode()
    vocab_size = max(1, len(encoded.dictionary))
    flat_indices = np.repeat(
        np.arange(len(terms)) * vocab_size, terms.value_lengths().to_numpy()
    )
    flat_indices += encoded.indices.to_numpy()
    if counts is not None:
        flat_indices = np.repeat(flat_indices, counts.flatten().to_numpy())
    flat_indices, tf = np.unique(flat_indices, return_counts=True)
    rows, term_ids = np.divmod(flat_indices, vocab_size)

    weights = (
        tf
        * np.log((n_passages + 1) / (get_doc_freqs(encoded.dictionary) + 1))[term_ids]
    )
    norms = np.sqrt(np.bincount(rows, weights**2))
    columns = [
        encoded.dictionary.take(term_ids),
        tf.astype(np.int32),
        weights,
        norms[rows],
    ]
    return rows, pa.record_batch(columns, ["term", "tf", "weight", "norm"])


def _owners(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _blocks(
    left: pa.Table, right: pa.Table, value: str
) -> tuple[_CooMatrix, _CooMatrix, int]:
    """Return both tables as COO matrices over a shared vocabulary, plus the vocabulary size."""
    right_lists = right["terms"].cast(left["terms"].type)
    lists = pa.concat_arrays([*left["terms"].chunks, *right_lists.chunks])
    entries = lists.flatten()
    encoded = entries.field("term").dictionary_encode()
    rows = pc.list_parent_indices(lists).to_numpy()
    term_ids = encoded.indices.to_numpy()
    values = entries.field(value).to_numpy().astype(float)
    split = np.searchsorted(rows, left.num_rows)
    return (
        _CooMatrix(left.num_rows, rows[:split], term_ids[:split], values[:split]),
        _CooMatrix(
            right.num_rows,
            rows[split:] - left.num_rows,
            term_ids[split:],
            values[split:],
        ),
        len(encoded.dictionary),
    )


def _sparse_dot_products(
    left: _CooMatrix, right: _CooMatrix, vocab_size: int
) -> np.ndarray:
    in_left, in_right = (
        np.bincount(block.terms, minlength=vocab_size) > 0 for block in (left, right)
    )
    is_shared = in_left & in_right
    term_to_col = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    dots = np.zeros((left.height, right.height))
    for start in range(0, is_shared.sum(), _TERMS_PER_CHUNK):
        chunk_size = min(_TERMS_PER_CHUNK, is_shared.sum() - start)
        dots += (
            _to_dense(left, term_to_col - start, chunk_size)
            @ _to_dense(right, term_to_col - start, chunk_size).T
        )
    return dots


def _filter_entries(block: _CooMatrix, term_mask: np.ndarray) -> _CooMatrix:
    idx = np.flatnonzero(term_mask[block.terms])
    return _CooMatrix(
        block.height, block.rows[idx], block.terms[idx], block.values[idx]
    )


def _accumulate_products(
    dots: np.ndarray, left: _CooMatrix, right: _CooMatrix, vocab_size: int
) -> None:
    """Scatter-add the products of left and right entries with matching terms into ``dots``."""
    term_order = np.argsort(right.terms)
    counts = np.bincount(right.terms, minlength=vocab_size)
    columns = right.rows[term_order]
    values = right.values[term_order]
    offsets = (np.cumsum(counts) - counts)[left.terms]
    n_matches = counts[left.terms]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(n_matches) // _SCATTER_PRODUCTS)) + 1
    )
    for batch in np.split(np.arange(len(offsets)), split_points):
        n = n_matches[batch]
        matches = np.repeat(offsets[batch] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        flat_indices = np.repeat(left.rows[batch] * right.height, n) + columns[matches]
        np.add.at(
            dots.reshape(-1),
            flat_indices,
            np.repeat(left.values[batch], n) * values[matches],
        )


def _sparse_cosine_similarities(
    left: _CooMatrix, right: _CooMatrix, vocab_size: int
) -> np.ndarray:
    dots = _sparse_dot_products(left, right, vocab_size)
    norm_products = np.outer(_norms(left), _norms(right))
    return np.divide(dots, norm_products, out=dots, where=norm_products > 0)


def _to_dense(block: _CooMatrix, term_to_col: np.ndarray, width: int) -> np.ndarray:
    columns = term_to_col[block.terms]
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((block.height, width))
    matrix[block.rows[in_bounds], columns[in_bounds]] = block.values[in_bounds]
    return matrix


def _norms(block: _CooMatrix) -> np.ndarray:
    return np.sqrt(np.bincount(block.rows, block.values**2, minlength=block.height))
