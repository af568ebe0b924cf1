"""Dense embeddings trained by latent semantic analysis (LSA) of the corpus's sentences.

Terms that occur in similar contexts get similar vectors, so a sentence can match a query without
sharing any words with it. Terms are hashed into a fixed number of buckets, so the model size is
independent of the vocabulary and no term is out of vocabulary. The factorisation uses subspace
iteration (Halko et al., 2011), with one pass over the sentences per iteration.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, get, posexplode

from factmill.functions.arrays import literal_array
from factmill.functions.text import sentences, tokens
from factmill.operators.ranking import score_ordering, top_k
from factmill.operators.retrieval import TOPIC_KEY
from factmill.settings import MODEL_BUCKETS
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import write_table

# Sentences per matrix multiplication, limited to keep the dense count matrix small.
_SLICE_ROWS = 256
# Term matrix rows per chunk. Each chunk is aggregated as a unit.
_TERMS_PER_CHUNK = 1024
# Variables scored in one pass over the sentences.
_VARIABLES_PER_PASS = 2048
# Down-weight numbers: they are rare, so their IDF is high, but they say little about the topic.
_NUMBER_WEIGHT = 0.1
# The top components do not capture rare terms, so each bucket also gets a low-magnitude random
# signature. This lets texts that share a rare term still match.
_SIGNATURE_DIMENSIONS = 64
_SIGNATURE_LENGTH = 0.15


def explode_sentences(passages: DataFrame) -> DataFrame:
    """Explode passages into one row per sentence, with the sentence in ``text``."""
    return passages.select(*PASSAGE_KEY, explode(sentences("text")).alias("text"))


@dataclass(frozen=True)
class Embeddings:
    """Term embeddings, one row of ``vectors`` per hash bucket, summed to embed a text."""

    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        dimensions: int = 192,
        buckets: int = MODEL_BUCKETS,
        passes: int = 2,
        seed: int = 0,
    ) -> Embeddings:
        """Fit the embeddings. Only matrices with ``buckets`` rows ever leave the executors."""
        # Each partition emits one matrix to be summed, so keep the partition count low.
        n_partitions = 4 * texts.sparkSession.sparkContext.defaultParallelism
        tokenized = texts.select(tokens("text").alias("tokens")).coalesce(n_partitions)
        idf = _bucket_idf(tokenized, buckets)

        rng = np.random.default_rng(seed)
        basis = rng.standard_normal(
            (buckets, min(dimensions, buckets)), dtype=np.float32
        )
        for _ in range(passes):
            basis = _orthonormalize(_multiply_gram_matrix(tokenized, idf, basis))
        signatures = rng.standard_normal(
            (buckets, _SIGNATURE_DIMENSIONS), dtype=np.float32
        )
        return cls(
            np.hstack([basis, _SIGNATURE_LENGTH * _normalize_rows(signatures)])
            * idf[:, None]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        chunks = np.split(
            self.vectors, range(_TERMS_PER_CHUNK, len(self.vectors), _TERMS_PER_CHUNK)
        )
        rows = [
            (i, self.vectors.shape[1], chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
        write_table(
            spark.createDataFrame(rows, "no int, dimensions int, stripe binary"), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Embeddings:
        rows = sorted(spark.read.parquet(path).collect())
        values = np.frombuffer(b"".join(row.stripe for row in rows), np.float32)
        return cls(values.reshape(-1, rows[0].dimensions))

    def encode(self, token_lists: pa.Array) -> np.ndarray:
        """Encode each token list as a unit vector, or as a zero vector if it is empty."""
        matrices = _count_matrices(token_lists, len(self.vectors))
        parts = [counts @ self.vectors[bucket_ids] for counts, bucket_ids in matrices]
        return _normalize_rows(np.concatenate([self.vectors[:0], *parts]))

    def retrieve(self, texts: DataFrame, queries: DataFrame, k: int = 2) -> DataFrame:
        """Return the top ``k`` passages per document and variable, scored by their best sentence.

        Each variable is represented by the centroid of its query vectors.
        """
        broadcast_vectors = texts.sparkSession.sparkContext.broadcast(self.vectors)

        def compute_centroid(group: pa.Table) -> pa.Table:
            vectors = Embeddings(broadcast_vectors.value).encode(
                group["tokens"].combine_chunks()
            )
            centroid = _normalize_rows(vectors.sum(axis=0, keepdims=True))
            return pa.table(
                {"variable": group["variable"][:1], "centre": _to_list_array(centroid)}
            )

        def score_sentences(variables: list[Row]) -> DataFrame:
            centroids = np.array([row.centre for row in variables], np.float32)
            centroids = centroids.reshape(-1, self.vectors.shape[1])

            @arrow_udf("array<float>")
            def cosine_similarity(token_lists: pa.Array) -> pa.Array:
                return _to_list_array(
                    Embeddings(broadcast_vectors.value).encode(token_lists)
                    @ centroids.T
                )

            names = literal_array([row.variable for row in variables], "string")
            return (
                texts.select(
                    *PASSAGE_KEY,
                    posexplode(cosine_similarity(tokens("text"))).alias("nth", "score"),
                )
                .filter(col("score") > 0)
                .select(*PASSAGE_KEY, get(names, "nth").alias("variable"), "score")
            )

        grouped_queries = queries.select(
            "variable", tokens("query_text").alias("tokens")
        ).groupBy("variable")
        query_centroids = grouped_queries.applyInArrow(
            compute_centroid, "variable string, centre array<float>"
        )
        centroid_rows = query_centroids.toLocalIterator()
        batch_scores = map(
            score_sentences,
            iter(lambda: list(islice(centroid_rows, _VARIABLES_PER_PASS)), []),
        )
        passage_scores = (
            reduce(DataFrame.union, list(batch_scores) or [score_sentences([])])
            .groupBy(*PASSAGE_KEY, "variable")
            .agg(F.max("score").cast("double").alias("score"))
        )
        ranked = top_k(passage_scores, TOPIC_KEY, score_ordering("chunk_id"), k)
        return ranked.select(*TOPIC_KEY, "rank", "chunk_id", "score")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _count_matrices(
    token_lists: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of token lists, yield dense counts of the buckets it uses, and their IDs."""
    terms = token_lists.flatten().dictionary_encode()
    codes = terms.indices.to_numpy()
    vocabulary = terms.dictionary.cast(pa.binary()).to_pylist()
    token_buckets = (np.array([*map(zlib.crc32, vocabulary)], np.int64) % buckets)[
        codes
    ]
    weights = np.where(
        [*map(bytes.isdigit, vocabulary)], np.float32(_NUMBER_WEIGHT), 1
    )[codes]
    rows = pc.list_parent_indices(token_lists).to_numpy()
    for start in range(0, len(token_lists), _SLICE_ROWS):
        token_slice = slice(*np.searchsorted(rows, [start, start + _SLICE_ROWS]))
        bucket_ids, columns = np.unique(token_buckets[token_slice], return_inverse=True)
        counts = np.zeros(
            (min(_SLICE_ROWS, len(token_lists) - start), len(bucket_ids)), np.float32
        )
        np.add.at(counts, (rows[token_slice] - start, columns), weights[token_slice])
        yield counts, bucket_ids


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis spanning the columns of ``matrix``. All-zero rows stay zero."""
    nonzero_rows = matrix.any(axis=1)
    basis = np.zeros_like(matrix)
    q, _ = np.linalg.qr(matrix[nonzero_rows])
    basis[nonzero_rows, : q.shape[1]] = q
    return basis


def _bucket_idf(tokenized: DataFrame, buckets: int) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total number of texts.
        doc_freq = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for counts, bucket_ids in _count_matrices(batch["tokens"], buckets):
                doc_freq[bucket_ids] += np.count_nonzero(counts, axis=0)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freq), "df": doc_freq[doc_freq > 0]}
        )

    partial_counts = tokenized.mapInArrow(count_doc_freq, "bucket long, df long")
    totals = partial_counts.groupBy("bucket").sum("df").toArrow()
    doc_freq = np.zeros(buckets + 1)
    doc_freq[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.log((doc_freq[-1] + 1) / (doc_freq[:-1] + 1)).astype(np.float32)


def _multiply_gram_matrix(
    tokenized: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where X has one unit-length TF-IDF row per text."""
    broadcast_basis = tokenized.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for counts, bucket_ids in _count_matrices(batch["tokens"], len(idf)):
                weights = _normalize_rows(counts * idf[bucket_ids])
                product[bucket_ids] += weights.T @ (
                    weights @ broadcast_basis.value[bucket_ids]
                )
        starts = range(0, len(product), _TERMS_PER_CHUNK)
        chunks = [
            product[start : start + _TERMS_PER_CHUNK].tobytes() for start in starts
        ]
        yield pa.record_batch({"start": list(starts), "stripe": chunks})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            start = batch["start"][0]
            total += sum(
                np.frombuffer(chunk, np.float32)
                for chunk in batch["stripe"].to_pylist()
            )
        yield pa.record_batch({"start": [start], "stripe": [total.tobytes()]})

    schema = "start long, stripe binary"
    summed = (
        tokenized.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
    )
    buffer = b"".join(chunk for _, chunk in sorted(summed.collect())) or bytes(
        basis.nbytes
    )
    broadcast_basis.destroy()
    return np.frombuffer(buffer, np.float32).reshape(basis.shape)
