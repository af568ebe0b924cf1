"""Count the tokens in documents without fully tokenizing them.

A document's token count is the sum, over its distinct pre-tokens, of frequency times piece count.
Piece counts are computed once per distinct pre-token in the corpus and joined to the frequencies.
The join is split to handle skew: piece counts for the most frequent pre-tokens are broadcast, and
only the remaining frequencies are shuffled to the tasks that compute their piece counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    when,
    xxhash64,
)

from factmill.llm.corpus import settle, sanitized_text
from factmill.llm.tokenizing import Tokenizer, TokenizerFile
from factmill.llm.words import blocks, lookup_indices, unique_counts
from factmill.operators.sizing import shuffle_partition_count

# Longer pre-tokens, such as text without spaces, cost more to transfer than to count locally.
_MAX_BROADCAST_PRE_TOKEN_BYTES = 64
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# If ``pre_token`` is set, ``n`` is its frequency. If it is null, the row is the document's summary
# row: ``n`` is its partial token count and ``n_bytes`` is its size.
_PARTIAL_COUNTS_SCHEMA = (
    "doc_id long, text_hash long, pre_token string, n long, n_bytes long"
)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, n_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the tokenizer library.

    Up to ``n_common`` pre-tokens of at most 64 bytes are broadcast; this does not affect the
    result. Texts are never truncated, and null or empty texts have no tokens. Every input row
    yields an output row, even if ids are null or duplicated.
    """
    text = sanitized_text()
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _common_piece_counts(texts, tokenizer, n_common)
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_common_tokens(
            batches, tokenizer.load(), broadcast_counts.value
        ),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # The most frequent pre-tokens were broadcast, so the remaining ones cannot be hot keys.
    summary_salt = when(col("pre_token").isNull(), xxhash64(*_DOCUMENT_KEY))
    token_counts = (
        partial_counts.repartition(
            shuffle_partition_count(docs.sparkSession), "pre_token", summary_salt
        )
        .sortWithinPartitions("pre_token")
        .mapInArrow(
            lambda batches: _count_rare_tokens(batches, tokenizer.load()),
            "doc_id long, text_hash long, n long, n_bytes long",
        )
    )
    totals = token_counts.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_bytes").alias("n_bytes"),
        expr("sum(n) div count(n_bytes)").alias("n_tokens"),
        F.count("n_bytes").alias("n_rows"),
    )
    exploded = totals.withColumn("no", explode(sequence(lit(1), "n_rows")))
    return exploded.select("doc_id", "n_bytes", "n_tokens")


def _common_piece_counts(
    texts: DataFrame, tokenizer_file: TokenizerFile, n_common: int
) -> pa.Table:
    """Return ``pre_token`` and ``n_pieces`` for up to ``n_common`` most repeated pre-tokens."""

    def count_repeated_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        for batch in batches:
            for block in blocks(batch["text"]):
                words = tokenizer.pre_tokens(batch["text"][block])
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                is_candidate = (counts > 1) & _is_short(words.vocabulary)
                columns = [
                    words.vocabulary.filter(is_candidate).cast(pa.string()),
                    counts[is_candidate],
                ]
                yield pa.record_batch(columns, ["pre_token", "n"])

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        for batch in batches:
            yield batch.append_column(
                "n_pieces", pa.array(tokenizer.count(batch["pre_token"]))
            )

    block_counts = texts.select("text").mapInArrow(
        count_repeated_pre_tokens, "pre_token string, n long"
    )
    frequency_bucket = floor(log2(F.sum("n")) * 4).alias("level")
    bucketed = settle(
        block_counts.groupBy("pre_token").agg(frequency_bucket), "pre-tokens"
    )
    top_buckets, remaining_capacity = [], n_common
    for frequency_bucket, count in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - count) >= 0:
            top_buckets.append(frequency_bucket)
    common_pre_tokens = bucketed.filter(col("level").isin(top_buckets)).select(
        "pre_token"
    )
    return common_pre_tokens.mapInArrow(
        add_piece_counts, "pre_token string, n_pieces long"
    ).toArrow()


def _is_short(pre_tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(pre_tokens).to_numpy() <= _MAX_BROADCAST_PRE_TOKEN_BYTES


def _count_common_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, lookup_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    common_pre_tokens = lookup_table["pre_token"].combine_chunks()
    common_piece_counts = np.append(lookup_table["n_pieces"].to_numpy(), -1)
    column_names = [*_DOCUMENT_KEY, "pre_token", "n", "n_bytes"]
    for batch in batches:
        for block in blocks(batch["text"]):
            rows = batch[block]
            words = tokenizer.pre_tokens(rows["text"])
            piece_counts = common_piece_counts[
                lookup_indices(words.vocabulary, common_pre_tokens)
            ]
            is_long = ~_is_short(words.vocabulary)
            piece_counts[is_long] = tokenizer.count(words.vocabulary.filter(is_long))

            packed_keys, frequencies = unique_counts(words.owners() << 32 | words.codes)
            text_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF
            is_rare = piece_counts[codes] < 0
            partial_counts = np.bincount(
                text_indices, frequencies * piece_counts[codes] * ~is_rare, len(rows)
            )
            byte_lengths = pc.binary_length(rows["text"]).cast(pa.int64())
            summary_cols = [
                pa.nulls(len(rows), pa.string()),
                partial_counts.astype(np.int64),
                byte_lengths,
            ]
            yield pa.record_batch(
                [*rows.select(_DOCUMENT_KEY).columns, *summary_cols], column_names
            )

            doc_keys = rows.select(_DOCUMENT_KEY).take(text_indices[is_rare])
            rare_pre_tokens = words.vocabulary.take(codes[is_rare]).cast(pa.string())
            rare_cols = [
                rare_pre_tokens,
                frequencies[is_rare],
                pa.nulls(len(rare_pre_tokens), pa.int64()),
            ]
            yield pa.record_batch([*doc_keys.columns, *rare_cols], column_names)


def _count_rare_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Convert pre-token frequencies to token counts. The input is sorted by pre-token."""
    for batch in batches:
        dict_encoded = batch["pre_token"].dictionary_encode()
        piece_counts = pa.array(tokenizer.count(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        token_counts = pc.multiply(batch["n"], piece_counts.fill_null(1))
        columns = [*batch.select(_DOCUMENT_KEY).columns, token_counts, batch["n_bytes"]]
        yield pa.record_batch(columns, [*_DOCUMENT_KEY, "n", "n_bytes"])
