"""Exact BM25 top-k search using the Best Position Algorithm (Akbarinia et al. 2007).

Each term has a posting list sorted by descending impact. A search reads the next positions of
every list and looks up those documents in all other lists, which also marks their positions there
as seen. A list's *best position* is the end of its contiguous prefix of seen positions, and is
usually well past the last position read. The sum of the impacts just after the best positions is
an upper bound on any unseen document's score, so the search stops once it is below the k-th score.

The index is partitioned by document, so posting lists stay bounded even for very common terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    octet_length,
    spark_partition_id,
)

from factmill.llm.corpus import broadcast_batches, broadcast_model, sanitized_text
from factmill.llm.words import (
    TokenizedTexts,
    blocks,
    lengths_to_offsets,
    lookup_indices,
    ranges,
    unique_counts,
)
from factmill.operators.ranking import top_k
from factmill.operators.sizing import ROW_BYTES
from factmill.sources.storage import materialize, create_scratch_dir

# The inverted index of one block of documents. ``docs`` and ``tfs`` hold the concatenated posting
# lists, whose lengths are given by ``dfs``. Values in ``docs`` are indices into ``doc_ids``.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, dfs array<int>, "
    "docs array<int>, tfs array<int>"
)
# Each segment is a large row, so Parquet must be able to close a row group after any row.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Approximate upper bound on the size of a parsed query, in bytes per byte of query text.
_QUERY_GROWTH = 8
# Number of salt buckets used to pre-aggregate a query's hits before the final top-k merge.
_LANES = 256


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term, in thousandths."""
        idfs = (
            math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, as a percentage of the mean length."""
        scaled = (
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        )
        return 100 - self.b_percent + np.fromiter(scaled, np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies for the given length norms, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """A full-text inverted index, tokenized with ``TokenizedTexts.between_marks``."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> LexicalIndex:
        """Index the documents without a shuffle, writing a new table to ``path`` or scratch space.

        Every row is a document, including duplicates and rows with a null id. Null or empty texts
        have no terms and never match. Other columns are ignored, regardless of their names.
        """
        spark = docs.sparkSession
        path = path or f"{create_scratch_dir(spark, 'lexical-index')}/rows"
        texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        texts.mapInArrow(_build_segments, _SEGMENT_SCHEMA).write.options(
            **_ROW_GROUP_OPTIONS
        ).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def search(self, queries: DataFrame, k: int, scorer: Bm25 = Bm25()) -> DataFrame:
        """Return the top ``k`` hits per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has a nullable ``item_id`` and a ``text`` whose terms count once each. Only
        positive scores are hits, so a query without terms or an empty index yields no results.
        Ties are broken by ascending ``doc_id``, nulls last. Queries are deduplicated, and
        different texts with the same id are ranked independently.

        Queries run in batches small enough to broadcast. The document texts are not re-read.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = queries.select(
            sanitized_text().alias("text"), col("item_id").cast("long")
        ).distinct()
        query_bytes = (
            octet_length("text").cast("long") * _QUERY_GROWTH + ROW_BYTES + 8 * k
        )
        ranked = (
            self._search(batch, k, scorer)
            for batch in broadcast_batches(queries, query_bytes)
        )
        return reduce(DataFrame.union, [materialize(hits, "hits") for hits in ranked])

    def _search(self, queries: pa.Table, k: int, scorer: Bm25) -> DataFrame:
        tokens = TokenizedTexts.between_marks(queries["text"].combine_chunks())
        query_indices, terms = np.divmod(
            unique_counts(tokens.owners() << 32 | tokens.codes)[0], 2**32
        )
        counts = self._statistics(tokens.vocabulary)
        n_docs, n_terms = counts[-2:].tolist()
        query_batch = _QueryBatch(
            item_ids=queries["item_id"].combine_chunks(),
            vocabulary=tokens.vocabulary,
            terms=terms,
            bounds=np.searchsorted(query_indices, np.arange(len(queries) + 1)),
            weights=scorer.weights(counts[:-2], n_docs),
        )
        queries_bc = broadcast_model(self.segments, query_batch)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _PartitionSearcher(queries_bc.value, k)
            for segment in _iter_segments(batches):
                norms = scorer.norms(segment["lengths"].to_numpy(), n_docs, n_terms)
                impact_lists = _build_impact_lists(
                    segment, queries_bc.value.vocabulary, norms, scorer
                )
                yield from searcher.visit(impact_lists, segment["doc_ids"])

        hits = self.segments.mapInArrow(
            search_partition, "query long, item_id long, doc_id long, score long"
        )
        order = [desc("score"), asc_nulls_last("doc_id")]
        salted_hits = hits.withColumn("lane", spark_partition_id() % _LANES)
        top_hits = top_k(
            top_k(salted_hits, ["query", "lane"], order, k), ["query"], order, k
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _statistics(self, vocabulary: pa.Array) -> np.ndarray:
        """Return document frequencies, then the count and total length of documents with terms."""
        vocabulary_bc = broadcast_model(self.segments, vocabulary)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(vocabulary_bc.value) + 2, np.int64)
            for segment in _iter_segments(batches):
                lengths = segment["lengths"].to_numpy()
                counts[:-2] += _posting_ranges(segment, vocabulary_bc.value)[1]
                counts[-2:] += np.count_nonzero(lengths), lengths.sum()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch([nonzero, counts[nonzero]], ["at", "n"])

        partial_counts = self.segments.select("lengths", "terms", "dfs").mapInArrow(
            count_partition, "at long, n long"
        )
        totals = partial_counts.groupBy("at").sum("n").toArrow()
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts


class ImpactLists:
    """Concatenated posting lists over ``n_docs`` documents, delimited by ``offsets``.

    Each input list must be sorted by document, which enables lookups by binary search. Positions
    refer to descending impact order.
    """

    def __init__(
        self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int
    ) -> None:
        terms = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32
        by_impact = np.argsort(terms - impacts)
        self._edges, self._n_docs = offsets, n_docs
        self._ranked_docs = docs[by_impact]
        self._ranked_impacts = impacts[by_impact]
        # Append a sentinel so that key lookups always stay in bounds.
        self._keys = np.append(terms | docs, np.iinfo(np.int64).max)
        self._impacts = np.append(impacts, 0)

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate documents, their scores, and the updated ``top_scores``.

        ``top_scores`` holds the k highest scores so far in ascending order, padded with zeros.
        All other documents score 0 or strictly below the k-th score, so they cannot even tie.
        """
        starts, ends = self._edges[terms], self._edges[terms + 1]
        can_contribute = (ends > starts) & (weights > 0)
        terms, weights, cursors, ends = (
            a[can_contribute] for a in (terms, weights, starts, ends)
        )
        is_seen = np.zeros(self._n_docs, bool)
        scores = np.zeros(self._n_docs, np.int64)
        k = len(top_scores)
        step = 1 + k // max(len(terms), 1)
        while True:
            is_active = cursors < ends
            threshold = weights[is_active] @ self._ranked_impacts[cursors[is_active]]
            if threshold < max(top_scores[0], 1):
                return np.flatnonzero(is_seen), scores[is_seen], top_scores
            # Direct access resumes after the best positions, skipping postings already seen.
            widths = np.minimum(ends - cursors, step)
            docs = self._ranked_docs[ranges(cursors, widths)]
            docs = unique_counts(docs[~is_seen[docs]])[0]
            is_seen[docs], scores[docs] = True, weights @ self._look_up(terms, docs)
            top_scores = np.sort(np.append(top_scores, scores[docs]))[-k:]
            cursors = self._first_unseen(cursors + widths, ends, is_seen)
            step += 1 + step // 2

    def _look_up(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the term-by-document impact matrix, with 0 where a term is absent."""
        keys = terms[:, None] << 32 | docs
        indices = np.searchsorted(self._keys, keys)
        return self._impacts[indices] * (self._keys[indices] == keys)

    def _first_unseen(self, cursors: np.ndarray, ends: np.ndarray, is_seen: np.ndarray):
        """Advance each cursor to just after its list's best position."""
        active, width = np.flatnonzero(cursors < ends), 16
        while len(active):
            lookahead = cursors[active, None] + np.arange(width)
            can_skip = is_seen[self._ranked_docs.take(lookahead, mode="clip")]
            can_skip &= lookahead < ends[active, None]
            n_skipped = np.logical_and.accumulate(can_skip, axis=1).sum(axis=1)
            cursors[active] += n_skipped
            active = active[n_skipped == width]
            width = 4 * width
        return cursors


@dataclass(frozen=True)
class _QueryBatch:
    """The distinct ``terms`` of each query, as indices into ``vocabulary`` and ``weights``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray


class _PartitionSearcher:
    """Searches a partition's segments, carrying top-k scores forward for early termination."""

    # Number of queries per output record batch.
    _AT_ONCE = 1024

    def __init__(self, queries: _QueryBatch, k: int) -> None:
        self._queries, self._k = queries, k
        self._best = np.zeros((len(queries.item_ids), k), np.int64)

    def visit(
        self, impact_lists: ImpactLists, doc_ids: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        """Search one segment and yield the hits that reach each query's running top k."""
        tie_order = pc.rank(doc_ids).to_numpy()
        for start in range(0, len(self._best), self._AT_ONCE):
            query_range = range(start, min(start + self._AT_ONCE, len(self._best)))
            query, docs, scores = np.hstack(
                [self._hits(i, impact_lists, tie_order) for i in query_range]
            )
            columns = [
                query,
                self._queries.item_ids.take(query),
                doc_ids.take(docs),
                scores,
            ]
            yield pa.record_batch(columns, ["query", "item_id", "doc_id", "score"])

    def _hits(
        self, query: int, impact_lists: ImpactLists, tie_order: np.ndarray
    ) -> np.ndarray:
        terms = self._queries.terms[slice(*self._queries.bounds[query : query + 2])]
        weights = self._queries.weights[terms]
        docs, scores, self._best[query] = impact_lists.contenders(
            terms, weights, self._best[query]
        )
        indices = np.flatnonzero(scores >= max(self._best[query, 0], 1))
        indices = indices[
            np.lexsort((tie_order[docs[indices]], -scores[indices]))[: self._k]
        ]
        return np.stack([np.full(len(indices), query), docs[indices], scores[indices]])


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one index segment per block of documents, skipping blocks with no terms."""
    for batch in batches:
        for block in blocks(batch["text"]):
            tokens = TokenizedTexts.between_marks(batch["text"][block])
            postings, term_freqs = unique_counts(
                tokens.codes.astype(np.int64) << 32 | tokens.owners()
            )
            segment = {
                "doc_ids": batch["doc_id"][block],
                "lengths": tokens.counts,
                "terms": tokens.vocabulary.cast(pa.string()),
                "dfs": np.bincount(postings >> 32).astype(np.int32),
                "docs": postings.astype(np.int32),
                "tfs": term_freqs.astype(np.int32),
            }
            if len(postings):
                row = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in segment.values()
                ]
                yield pa.record_batch(row, list(segment))


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row].values for name in batch.column_names}


def _posting_ranges(
    segment: dict[str, pa.Array], terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and length of each term's posting list. Missing terms have length 0."""
    indices = lookup_indices(terms, segment["terms"])
    doc_freqs = segment["dfs"].to_numpy()
    return lengths_to_offsets(doc_freqs)[indices], np.append(doc_freqs, 0)[indices]


def _build_impact_lists(
    segment: dict[str, pa.Array], terms: pa.Array, norms: np.ndarray, scorer: Bm25
) -> ImpactLists:
    starts, lengths = _posting_ranges(segment, terms)
    indices = ranges(starts, lengths)
    docs, term_freqs = (
        segment[name].to_numpy()[indices].astype(np.int64) for name in ("docs", "tfs")
    )
    return ImpactLists(
        lengths_to_offsets(lengths),
        docs,
        scorer.impacts(term_freqs, norms[docs]),
        len(norms),
    )
