"""Pack tokenized documents into as few training sequences as possible, avoiding needless splits.

The packing plan is computed from a histogram of piece lengths, which has at most ``capacity`` rows.
Each piece is then assigned to a slot in the plan by its global rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from factmill.llm.corpus import broadcast_model, unpack_row, sanitized_text
from factmill.llm.packing_plan import SequenceLayout, plan_sequences
from factmill.llm.tokenizing import TokenizerFile
from factmill.llm.words import blocks, ranges
from factmill.operators.skew import with_running_totals
from factmill.sources.storage import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger blocks add little pre-token reuse, and their arrays need fresh memory pages each time.
_BLOCK_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to each document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    are full. Rows are processed independently, even if their ids are null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_tokenizer = broadcast_model(docs, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = broadcast_tokenizer.value.loaded
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                token_ids, offsets = loaded_tokenizer.ids(batch["text"][block])
                token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                yield _pieces(
                    batch["doc_id"][block], token_ids, np.diff(offsets) + 1, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int = 256) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Requires only ``length``, between 1 and ``capacity``; all other columns are passed through.
    Pieces of equal length are interchangeable, so ties are broken by a hash of their integer
    columns, which also mitigates skew from very common lengths. Empty input yields no sequences.
    """
    integer_cols = [
        field.name
        for field in pieces.schema
        if isinstance(field.dataType, IntegralType)
    ]
    tiebreaker = xxhash64(*(f"`{name}`" for name in integer_cols)).alias("tie")
    keyed = materialize(
        pieces.select(struct("*").alias("row"), "length", tiebreaker), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked = with_running_totals(keyed, ["length", "tie"], rank=lit(1))
    assigned = ranked.withColumn(
        "at", _placement_for_rank(plan_sequences(histogram, capacity, n_groups), "rank")
    )
    return unpack_row(
        assigned, sequence_id=col("at.sequence_id"), offset=col("at.offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated ``token_ids`` into pieces, given each document's token count."""
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = ranges(np.zeros_like(doc_lengths), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _placement_for_rank(layouts: Sequence[SequenceLayout], rank_col: str) -> Column:
    """Map a piece's global rank by length to its ``sequence_id`` and ``offset``."""
    slots, first_sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.contents:
            slots.append(
                (length, first_sequence_id, offset, repeats, layout.count * repeats)
            )
            offset += length * repeats
        first_sequence_id += layout.count
    lengths, sequence_starts, offsets, repeats, piece_counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    first_ranks = np.cumsum(piece_counts) - piece_counts

    @arrow_udf("sequence_id long, offset long")
    def assign_placements(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_index, repeat_index = np.divmod(
            ranks.to_numpy() - first_ranks[slot], repeats[slot]
        )
        fields = [
            sequence_starts[slot] + sequence_index,
            offsets[slot] + repeat_index * lengths[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return assign_placements(rank_col)
