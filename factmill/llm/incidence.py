"""Build the sparse document-by-n-gram incidence matrix and prefix-filter it for a similarity join.

With word n-grams in one global order, rarest first, two sets with Jaccard similarity ``t`` must
share one of their first ``size - ceil(t * size) + 1`` n-grams (Bayardo et al. 2007). These form a
row's *prefix* (``leading``). A row whose prefix n-grams occur in no other row can be pruned.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from factmill.llm.corpus import row_key, settle, sanitized_text
from factmill.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    lookup_indices,
    unique_counts,
)
from factmill.operators.sizing import ROW_BYTES, shuffle_partition_count

_BLOCK_BYTES = 4 << 20
# Each ``block`` of rows sends each column ``band`` its column ids (four bytes each) and their counts
# (one byte each). The band responds with one byte per column, in the same order.
_COUNT_REQUEST_SCHEMA = "block int, band int, columns binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block int, band int, heights binary"
_KEY = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_INCIDENCE_SCHEMA = (
    "key struct<id: long, text_hash: long>, doc_id long, size long, digest binary, "
    "reach long, leading array<long>, shingles binary"
)


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct 64-bit n-gram hashes for each text, concatenated into one array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> Shingles:
        """Shingle each text. Texts under ``n`` words yield one shingle, or none if without words."""
        words = TokenizedTexts.between_spaces(texts)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, n)
        shingle_sets = [np.zeros(0, np.uint64)]
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < n:
                shingle_sets.append(hash_ngrams(hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(ngrams[start : end - n + 1])
                shingle_sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return cls(
            np.concatenate(shingle_sets),
            np.cumsum([len(doc_shingles) for doc_shingles in shingle_sets]),
        )


def build_incidence_rows(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return the ``doc_id`` and the shingle set's ``size`` and ``digest`` per distinct ``key``.

    Rows that pass the prefix filter also have their ``shingles`` and, in ``leading``, the prefix
    n-grams shared with other rows. ``reach`` is an upper bound on the size of any similar set.
    Texts are shuffled once, into blocks. Each block pre-aggregates its n-gram counts, sends them to
    the band for each column and gets the global counts back, so even an n-gram that occurs in every
    document is shuffled only once per block.
    """
    texts_df = docs.select(
        row_key().alias("key"),
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
    )
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )
    n_partitions = shuffle_partition_count(docs.sparkSession)
    n_blocks = n_partitions * (1 + total_bytes // (n_partitions * _BLOCK_BYTES))
    with_block_df = texts_df.withColumn("block", pmod(F.hash("key"), lit(n_blocks)))
    blocks = (
        with_block_df.repartitionById(n_partitions, "block").distinct().groupBy("block")
    )

    def request_counts(block: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"].combine_chunks(), n)
        return _build_count_requests(
            block["block"][0].as_py(), _column_ids(shingles.hashes, n_blocks)
        )

    def summarize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"].combine_chunks(), n)
        column_ids = _column_ids(shingles.hashes, n_blocks)
        log_doc_freqs = np.frombuffer(
            b"".join(responses.sort_by("band")["heights"].to_pylist()), np.uint8
        )
        requested_ids, _ = unique_counts(column_ids)
        summary = _summarize_shingles(
            shingles,
            log_doc_freqs[lookup_indices(column_ids, requested_ids)],
            threshold,
        )
        return pa.table(
            {"key": block["key"].cast(_KEY), "doc_id": block["doc_id"], **summary}
        )

    requests = blocks.applyInArrow(
        request_counts, _COUNT_REQUEST_SCHEMA
    ).repartitionById(n_partitions, "band")
    responses = requests.groupBy("band").applyInArrow(_answers, _COUNT_RESPONSE_SCHEMA)
    responses = responses.repartitionById(n_partitions, "block").groupBy("block")
    return settle(
        blocks.cogroup(responses).applyInArrow(summarize_block, _INCIDENCE_SCHEMA),
        "incidence",
    )


def _column_ids(hashes: np.ndarray, n_bands: int) -> np.ndarray:
    """Return each n-gram's column id: its band in the high 32 bits, and 32 hash bits in the low.

    Colliding n-grams are counted together. This only overestimates their frequency, and prefix
    filtering finds every pair under any column order.
    """
    return ((hashes >> 32) % n_bands << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _build_count_requests(block_id: int, column_ids: np.ndarray) -> pa.Table:
    column_ids, counts = unique_counts(column_ids)
    bands, band_sizes = unique_counts(column_ids >> 32)
    return pa.table(
        {
            "block": np.full(len(bands), block_id, np.int32),
            "band": bands.astype(np.int32),
            "columns": _pack_binary(column_ids.astype(np.uint32), band_sizes),
            "counts": _pack_binary(
                np.minimum(counts, 255).astype(np.uint8), band_sizes
            ),
        }
    )


def _answers(band: pa.Table) -> pa.Table:
    """Sum a band's counts into ``heights``: log-scaled document frequencies, 0 for singletons."""
    counts = band["counts"].to_pylist()
    column_ids = np.frombuffer(b"".join(band["columns"].to_pylist()), np.uint32)
    codes = pa.array(column_ids).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, np.frombuffer(b"".join(counts), np.uint8))
    log_doc_freqs = np.minimum(8 * np.log2(doc_freqs), 255).astype(np.uint8)[codes]
    packed = _pack_binary(log_doc_freqs, np.array([*map(len, counts)]))
    return band.select(["block", "band"]).append_column("heights", packed)


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` with the given ``sizes`` into an Arrow binary array."""
    offsets = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _summarize_shingles(
    shingles: Shingles, log_doc_freqs: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    sizes = np.diff(shingles.bounds)
    prefix_lengths = sizes + -sizes * threshold.numerator // threshold.denominator + 1
    n_singletons = np.diff(np.append(0, np.cumsum(log_doc_freqs == 0))[shingles.bounds])
    # Similar sets overlap in at least ``t / (1 + t)`` of their summed sizes, never in a singleton.
    max_match_sizes = (
        sizes - n_singletons
    ) * threshold.denominator // threshold.numerator - n_singletons
    digests = []
    prefixes = [None] * len(sizes)
    serialized = [None] * len(sizes)
    for row, (start, end) in enumerate(zip(shingles.bounds, shingles.bounds[1:])):
        doc_shingles = shingles.hashes[start:end]
        digests.append(xxhash.xxh3_128_digest(doc_shingles))
        if n_singletons[row] < min(prefix_lengths[row], sizes[row]):
            frequency_order = np.argsort(log_doc_freqs[start:end], kind="stable")
            prefixes[row] = doc_shingles[
                frequency_order[n_singletons[row] : prefix_lengths[row]]
            ].view(np.int64)
            serialized[row] = doc_shingles.tobytes()
    return {
        "size": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "reach": pa.array(max_match_sizes, pa.int64()),
        "leading": pa.array(prefixes, pa.list_(pa.int64())),
        "shingles": pa.array(serialized, pa.binary()),
    }
