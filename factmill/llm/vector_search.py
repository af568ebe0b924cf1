"""Exact top-k inner product search using columnar branch and bound (de Vries et al. 2002).

Vectors are stored in dimension-major blocks, and scores are accumulated a few dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the remaining norms,
so candidates that can no longer reach a query's k-th best score are pruned.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from factmill.llm.corpus import MAX_ID, broadcast_batches, broadcast_model
from factmill.operators.ranking import top_k
from factmill.operators.sizing import ROW_BYTES, partition_by, shuffle_partition_count
from factmill.sources.storage import materialize

# Number of vector components per block, and of query-candidate pairs scored per batch.
_BLOCK_VALUES = 1 << 20
_PAIRS_PER_BATCH = 1 << 20
_DIMENSIONS_PER_STEP = 16
# Once at most this fraction of pairs remains, sparse scoring is faster than matrix multiplication.
_SPARSE_DENSITY_THRESHOLD = 1 / 16
# Below this squared norm, every inner product fits in a long. Larger vectors use arbitrary-precision
# integers, and scores that overflow a long are clamped to +/- _LONG_MAX.
_MAX_SQUARED_NORM = 2.0**62
_LONG_MAX = 2**63 - 1
_HITS_SCHEMA = "query long, query_id long, row long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` as a double for each component ``x``, or null if not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Doubles too large for a long are already integral.
        floored = when(
            F.abs(scaled) < 2.0**62, floor(scaled).cast("double")
        ).otherwise(scaled)
        return when(F.abs(scaled) < float("inf"), floored)

    return transform(vector, quantize_component)


def nearest_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = _BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``; other columns are ignored. One
    candidate row with the same id and vector as the query is excluded as a self-match. Ties are
    broken by ascending id, nulls last. A query with fewer than ``k`` candidates returns all of them,
    so an empty input yields no rows. Duplicate queries are deduplicated, and different vectors that
    share an id are ranked independently. Shorter vectors are zero-padded. Rows are skipped only if
    the vector or one of its components is null. An error is raised if a score in the result
    overflows a long.

    Candidates are materialized in blocks once, and queries are split into batches small enough to
    broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # At most k + 1 identical rows matter: one self-match plus the top k.
    blocks = _pack_vector_blocks(_rows(candidates, max_copies=k + 1), block_values)
    row_bytes = size("vector").cast("long") * 8 + ROW_BYTES
    batches = broadcast_batches(_rows(queries, max_copies=1), row_bytes)
    return reduce(
        DataFrame.union,
        [materialize(_search(b, blocks, k), "nearest") for b in batches],
    )


def _rows(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Return the valid vectors with a surrogate key ``row``, which is odd if the id is null."""
    vec_id = col("vec_id")
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    row_key = shiftleft(xxhash64(vec_id, "vector", "copy"), 1) + vec_id.isNull().cast(
        "int"
    )
    return (
        vectors.select(vec_id.cast("long"), "vector")
        .filter(forall("vector", isnotnull))
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(max_copies)).alias("copies"))
        .select("*", copy_number)
        .select(
            row_key.alias("row"),
            coalesce(vec_id, lit(MAX_ID)).alias("vec_id"),
            "vector",
        )
    )


def _pack_vector_blocks(rows: DataFrame, block_values: int) -> DataFrame:
    """Materialize blocks of about ``block_values`` components as ``ids``, ``columns``, ``rows``."""
    rows = materialize(rows, "vectors")
    n_rows, n_dims = rows.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = max(
        shuffle_partition_count(rows.sparkSession),
        -(-n_rows * (n_dims or 1) // block_values),
    )

    def pack_block(block: pa.Table) -> pa.Table:
        return pa.table(
            [[_serialize_array(array)] for array in _to_numpy_arrays(block)],
            ["ids", "columns", "rows"],
        )

    bucketed = rows.withColumn("block", pmod(xxhash64("row"), lit(n_blocks)))
    grouped = partition_by(bucketed, "block").groupBy("block")
    blocks = grouped.applyInArrow(pack_block, "ids binary, columns binary, rows binary")
    return materialize(blocks, "vector-blocks")


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, a matrix with one column per vector, and the ``row`` keys."""
    vectors = rows["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    max_abs = int(np.abs(values.astype(float)).max(initial=0))
    min_dtype = np.min_scalar_type(-max_abs - 1) if max_abs < 2**31 else values.dtype
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), min_dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return (
        rows["vec_id"].to_numpy(),
        np.ascontiguousarray(matrix.T),
        rows["row"].to_numpy(),
    )


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def _search(queries: pa.Table, blocks: DataFrame, k: int) -> DataFrame:
    broadcast_queries = broadcast_model(blocks, _to_numpy_arrays(queries))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BlockSearch(*broadcast_queries.value, k=k)
        for batch in batches:
            for block in zip(*batch.columns):
                search.visit(
                    *(np.load(io.BytesIO(serialized.as_py())) for serialized in block)
                )
        yield pa.record_batch(
            search.results(), ["query", "query_id", "row", "vec_id", "score"]
        )

    def restore_null_id(id_column: str, key_column: str) -> Column:
        return when(col(key_column) % 2 == 0, col(id_column)).alias(id_column)

    hits = blocks.mapInArrow(search_blocks, _HITS_SCHEMA)
    hits = hits.select(
        "query",
        restore_null_id("query_id", "query"),
        restore_null_id("vec_id", "row"),
        "score",
    )
    top_hits = top_k(hits, ["query"], [desc("score"), asc_nulls_last("vec_id")], k)
    overflow_check = when(
        F.abs("score") == _LONG_MAX, raise_error("a score does not fit a long")
    )
    return top_hits.select(
        "query_id",
        "rank",
        "vec_id",
        overflow_check.otherwise(col("score")).alias("score"),
    )


class BlockSearch:
    """Running top-k candidates for a batch of queries. Matrices have one row per dimension."""

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int
    ) -> None:
        self._query_ids = ids
        self._queries = queries
        self._query_rows = rows
        self._k = k
        self._is_huge = _is_huge(queries)
        # One column per hit: query index, candidate row key, candidate id and score.
        self._best = np.zeros((4, 0), np.int64)
        # Lower bound on each query's k-th best score.
        self._floors = np.full(len(ids), -np.inf)
        # Number of component multiplications performed.
        self.work = 0

    def results(self) -> list[np.ndarray]:
        """Return the query row key and id, candidate row key and id, and score of each hit."""
        query_idx, *hits = self._best
        return [self._query_rows[query_idx], self._query_ids[query_idx], *hits]

    def visit(self, ids: np.ndarray, candidates: np.ndarray, rows: np.ndarray) -> None:
        """Score one block of candidates and merge the hits into the running top k."""
        all_hits = [self._best]
        is_huge = _is_huge(candidates)
        for query_idx, candidate_idx, scores in chain(
            self._bounded(
                np.flatnonzero(~self._is_huge), candidates, np.flatnonzero(~is_huge)
            ),
            self._unbounded(
                np.flatnonzero(~self._is_huge), candidates, np.flatnonzero(is_huge)
            ),
            self._unbounded(
                np.flatnonzero(self._is_huge), candidates, np.arange(len(ids))
            ),
        ):
            hits = np.stack(
                [
                    query_idx,
                    rows[candidate_idx],
                    ids[candidate_idx],
                    scores.astype(np.int64),
                ]
            )
            all_hits.append(
                self._top(hits[:, rows[candidate_idx] != self._query_rows[query_idx]])
            )
        self._best = query_idx, _, _, scores = self._top(
            np.concatenate(all_hits, axis=1)
        )
        is_kth = _ranks_within_groups(query_idx) == self._k - 1
        np.maximum.at(self._floors, query_idx[is_kth], scores[is_kth])

    def _unbounded(
        self, query_idx: np.ndarray, candidates: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator:
        """Yield query indices, candidate indices and scores of all pairs, using Python integers."""
        n_dims = min(len(candidates), len(self._queries))
        to_python_int = np.frompyfunc(int, 1, 1)
        candidates = to_python_int(candidates[:n_dims, candidate_idx])
        for i in query_idx if len(candidate_idx) else ():
            scores = to_python_int(self._queries[:n_dims, i]) @ candidates
            yield np.full(len(candidate_idx), i), candidate_idx, np.clip(
                scores, -_LONG_MAX, _LONG_MAX
            )

    def _bounded(
        self, query_idx: np.ndarray, candidates: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator:
        """Like ``_unbounded``, but with top-k pruning, for vectors that cannot overflow a long."""
        if not len(query_idx) or not len(candidate_idx):
            return
        n_dims = min(len(candidates), len(self._queries))
        queries = self._queries[:n_dims, query_idx].astype(float)
        candidates = candidates[:n_dims, candidate_idx].astype(float)
        # Process the highest-magnitude dimensions first so that the bounds tighten fastest.
        order = np.argsort(-(queries**2).sum(axis=1) * (candidates**2).sum(axis=1))
        queries = queries[order]
        candidates = candidates[order]
        query_tail_norms = _remaining_norms(queries)
        tail_norms = _remaining_norms(candidates)
        score_bound = query_tail_norms[0].max() * tail_norms[0].max()
        if score_bound >= 2**52:
            queries = queries.astype(np.int64)
            candidates = candidates.astype(np.int64)

        batch_size = max(1, _PAIRS_PER_BATCH // len(candidate_idx))
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            # The bounds are floating point, so allow a tolerance for rounding error.
            bounds = (
                query_tail_norms[1:, batch],
                tail_norms[1:],
                self._floors[query_idx[batch]],
                1e-9 * score_bound,
            )
            query_pos, candidate_pos, scores = self._survivors(
                queries[:, batch], candidates, *bounds
            )
            yield query_idx[query_pos + start], candidate_idx[candidate_pos], scores

    def _survivors(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        query_tail_norms: np.ndarray,
        tail_norms: np.ndarray,
        thresholds: np.ndarray,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and scores of unpruned pairs. Tightens ``thresholds`` in place."""
        starts = range(0, len(candidates), _DIMENSIONS_PER_STEP)
        steps = zip(
            (slice(start, start + _DIMENSIONS_PER_STEP) for start in starts),
            query_tail_norms,
            tail_norms,
        )
        # Use k + 1 to allow for a self-match.
        n_top = self._k + 1
        scores = np.zeros((queries.shape[1], candidates.shape[1]), candidates.dtype)
        for dimensions, query_tail_norm, tail_norm in steps:
            scores += queries[dimensions].T @ candidates[dimensions]
            self.work += scores.size * len(candidates[dimensions])
            if candidates.shape[1] >= n_top:
                top_idx = np.argpartition(scores, -n_top, axis=1)[:, -n_top:]
                full_scores = np.einsum("dq,dql->ql", queries, candidates[:, top_idx])
                np.maximum(thresholds, full_scores.min(axis=1), out=thresholds)
            is_active = (
                scores + np.outer(query_tail_norm, tail_norm)
                >= thresholds[:, None] - tolerance
            )
            if is_active.mean() <= _SPARSE_DENSITY_THRESHOLD:
                break

        query_idx, candidate_idx = np.nonzero(is_active)
        scores = scores[is_active]
        for dimensions, query_tail_norm, tail_norm in steps:
            scores += (
                queries[dimensions, query_idx] * candidates[dimensions, candidate_idx]
            ).sum(axis=0)
            self.work += scores.size * len(candidates[dimensions])
            is_active = (
                scores + query_tail_norm[query_idx] * tail_norm[candidate_idx]
                >= thresholds[query_idx] - tolerance
            )
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            scores = scores[is_active]
        return query_idx, candidate_idx, scores

    def _top(self, hits: np.ndarray) -> np.ndarray:
        query_idx, rows, ids, scores = hits
        hits = hits[:, np.lexsort((rows & 1, ids, -scores, query_idx))]
        return hits[:, _ranks_within_groups(hits[0]) < self._k]


def _is_huge(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("dn,dn->n", matrix, matrix, dtype=float) >= _MAX_SQUARED_NORM


def _ranks_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among the equal values of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's norm over the unprocessed dimensions, initially and after each step."""
    squared_norms = np.add.reduceat(
        matrix**2, np.arange(0, len(matrix), _DIMENSIONS_PER_STEP)
    )
    return np.sqrt(
        np.pad(np.cumsum(squared_norms[::-1], axis=0)[::-1], ((0, 1), (0, 0)))
    )
