"""Aligning the tokens of two tokenizers, to carry a model's outputs or embeddings over to another.

Both tokenizers tile the same bytes, so their tokens are intervals. Sorted by start, the intervals
coalesce into *groups*: a new one opens wherever a start reaches the greatest end so far, which is
where a token of each side ends. Inside a group, every two tokens that overlap are a *link*.

No token spans two pre-tokens, and so no group does. A task therefore aligns just the distinct
pre-tokens of a block of texts, and puts each text's alignment together from theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    shiftright,
)

from factmill.llm.corpus import broadcast_model, sanitized_text
from factmill.llm.tokenizing import Tokenizer, TokenizerFile
from factmill.llm.words import (
    TokenizedTexts,
    blocks,
    lengths_to_offsets,
    concat_by_offsets,
    group_structs_by_text,
    ranges,
    sum_by_offsets,
    unique_counts,
)
from factmill.operators.sizing import (
    ROW_BYTES,
    broadcast_limit,
    top_rows_predicate,
    union,
)
from factmill.sources.storage import materialize

# The details of an alignment that can be asked for.
DETAIL_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    # The positions in ``a_ids`` and ``b_ids`` of every two tokens that overlap.
    "links": "array<struct<a: int, b: int>>",
    # The ids of each group, written like ``a1,a2|b1;a3|b2,b3``.
    "groups": "string",
}
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# A text has about a link for every second byte, so blocks are small to keep their arrays so.
_BLOCK_BYTES = 768 << 10


def count_linked_pairs(
    docs: DataFrame, a: TokenizerFile, b: TokenizerFile
) -> DataFrame:
    """For each ``a_id`` and ``b_id`` that are linked anywhere, in how many rows: ``n_docs``.

    ``is_best`` marks the pairs whose count is the highest of their ``a_id``, ties included. These
    are the natural map from one vocabulary to the other. Odd rows count as in ``align_tokens``.
    """
    counts = _aggregate_pair_counts(_compute_alignments(docs, a, b, details=[]))
    b_id = (col("pair") % 2**32).cast("int").alias("b_id")
    return counts.select(_unpack_a_id().alias("a_id"), b_id, "n_docs", "is_best")


def align_tokens(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    details: Sequence[str] = tuple(DETAIL_TYPES),
    condense: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For each row, its ``doc_id``, the chosen ``details`` of its alignment, and figures on it.

    The figures are the numbers of tokens, groups and links: ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``. Two more say how usual its links are by ``count_linked_pairs``: ``n_best`` counts
    those that are best, and ``count_sum`` adds up their ``n_docs``. Details are larger than their
    text; ``condense`` may reduce each, for instance to a digest, before anything is stored.

    If one tokenizer puts a space before every text, both get that space. The strings of special
    tokens are plain text. A text that is null or empty, or that the tokens of either side do not
    spell byte for byte, has no tokens: its figures are 0 and its details empty. Texts of any length
    are aligned whole. Every row counts as a document and gives a row, even if it is repeated or
    has no id, so an empty table gives none. Other columns are ignored, whatever their names.

    The texts are read once and never shuffled. The counts of the commonest pairs are broadcast,
    and only links of the pairs that do not fit, which are rare, are shuffled to theirs.
    """
    aligned = _compute_alignments(docs, a, b, details)
    if condense is not None:
        aligned = aligned.withColumns({name: condense(col(name)) for name in details})
    stored = materialize(
        aligned.withColumn("row_no", monotonically_increasing_id()), "aligned"
    )
    counts = materialize(_aggregate_pair_counts(stored), "linked-pairs")

    is_common = top_rows_predicate(
        counts, "n_docs", broadcast_limit(docs.sparkSession) // ROW_BYTES
    )
    common = broadcast(counts.filter(is_common))
    rare = counts.filter(~is_common)
    held = stored.select("row_no", inline("pairs"))
    counted = held.join(common, "pair")
    if not rare.isEmpty():
        counted = union(
            counted, held.join(common, "pair", "left_anti").join(rare, "pair")
        )
    support = counted.groupBy("row_no").agg(
        F.sum(col("n") * col("is_best").cast("long")).alias("n_best"),
        F.sum(col("n") * col("n_docs")).alias("count_sum"),
    )
    supported = stored.drop("pairs").join(
        support.hint("shuffle_hash"), "row_no", "left"
    )
    return supported.drop("row_no").fillna(0, ["n_best", "count_sum"])


def coalesce_intervals(
    a_edges: np.ndarray, b_edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The groups and links of two tilings of the same bytes, each given by its tokens' edges.

    Both results have a row of positions for each side: the first tokens of each group, and the two
    tokens of each link.
    """
    starts = np.append(a_edges[:-1], b_edges[:-1])
    ends = np.append(a_edges[1:], b_edges[1:])
    is_b = np.arange(len(starts)) >= len(a_edges) - 1
    order = np.lexsort((is_b, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = starts[order] >= np.append(0, reach)[:-1]
    # A token that opens no group starts inside the latest token of the other side, and in no other.
    latest = np.cumsum([~is_b[order], is_b[order]], axis=1) - 1
    return latest[:, np.flatnonzero(opens) + 1], latest[:, ~opens]


def _compute_alignments(
    docs: DataFrame, a: TokenizerFile, b: TokenizerFile, details: Sequence[str]
) -> DataFrame:
    """Each row's id, details and sizes, and its ``pairs``: the ``n`` links of each id ``pair``."""
    files = broadcast_model(docs, (a, b))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, aligned in _iter_aligned_blocks(batches, *files.value):
            lists = {name: getattr(aligned, name)() for name in [*details, "pairs"]}
            yield pa.record_batch({"doc_id": doc_ids} | lists | aligned.sizes())

    schema = [
        "doc_id long",
        *(f"{name} {DETAIL_TYPES[name]}" for name in details),
        "pairs array<struct<pair: long, n: int>>",
        *(f"{name} long" for name in _SIZE_COLUMNS),
    ]
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(align, ", ".join(schema))


def _aggregate_pair_counts(aligned: DataFrame) -> DataFrame:
    pairs = aligned.select(explode("pairs.pair").alias("pair"))
    counts = pairs.groupBy("pair").agg(count("*").alias("n_docs"))
    # An id has no more partners than the other vocabulary has ids, however common it is.
    highest = F.max("n_docs").over(Window.partitionBy(_unpack_a_id()))
    return counts.withColumn("is_best", col("n_docs") == highest)


def _unpack_a_id() -> Column:
    return shiftright("pair", 32).cast("int")


def _iter_aligned_blocks(
    batches: Iterator[pa.RecordBatch], *files: TokenizerFile
) -> Iterator[tuple[pa.Array, _Alignment]]:
    """The ids and the alignment of each block of a task's documents."""
    tokenizers = [file.load(plain_specials=True) for file in files]
    spellings = [
        pa.array(tokenizer.spellings(), pa.large_binary()) for tokenizer in tokenizers
    ]
    leader = max(tokenizers, key=lambda tokenizer: tokenizer.lead)
    for batch in batches:
        for block in blocks(batch["text"], _BLOCK_BYTES):
            words = leader.pre_tokens(batch["text"][block])
            sides = (
                _FlatTokens.of(words.vocabulary, *side)
                for side in zip(tokenizers, spellings)
            )
            yield batch["doc_id"][block], _Alignment(words, *sides)


@dataclass(frozen=True)
class _FlatTokens:
    """One side's tokens of some pre-tokens, all in a row."""

    ids: np.ndarray
    widths: np.ndarray
    # For each pre-token: how many tokens it has, and whether their bytes are its own.
    counts: np.ndarray
    is_spelled: np.ndarray

    @classmethod
    def of(
        cls, pre_tokens: pa.Array, tokenizer: Tokenizer, spellings: pa.Array
    ) -> _FlatTokens:
        pool, starts, counts = tokenizer.encode(pre_tokens)
        ids = pool[ranges(starts, counts)].astype(np.int32)
        pieces = spellings.take(ids).view(pa.large_string())
        is_spelled = pc.equal(
            concat_by_offsets(pieces, lengths_to_offsets(counts)), pre_tokens
        )
        widths = pc.binary_length(pieces).to_numpy()
        return cls(ids, widths, counts, is_spelled.to_numpy(zero_copy_only=False))

    def only(self, is_kept: np.ndarray) -> _FlatTokens:
        """Without the tokens of the other pre-tokens."""
        stays = np.repeat(is_kept, self.counts)
        return _FlatTokens(
            self.ids[stays], self.widths[stays], self.counts * is_kept, is_kept
        )


class _Alignment:
    """The alignment of a block of texts, held as that of its distinct pre-tokens."""

    def __init__(self, words: TokenizedTexts, a: _FlatTokens, b: _FlatTokens) -> None:
        is_spelled = a.is_spelled & b.is_spelled
        has_tokens = sum_by_offsets(~is_spelled[words.codes], words.bounds) == 0
        self._codes = words.codes[np.repeat(has_tokens, words.counts)]
        self._bounds = lengths_to_offsets(words.counts * has_tokens)
        is_used = np.bincount(self._codes, minlength=len(is_spelled)) > 0
        self._a, self._b = a, b = a.only(is_used), b.only(is_used)

        self._firsts, self._links = coalesce_intervals(
            lengths_to_offsets(a.widths), lengths_to_offsets(b.widths)
        )
        self._n_groups = np.diff(
            np.searchsorted(self._firsts[0], lengths_to_offsets(a.counts))
        )
        self._n_links = np.diff(
            np.searchsorted(self._links[0], lengths_to_offsets(a.counts))
        )
        linked = a.ids[self._links[0]].astype(np.int64) << 32 | b.ids[self._links[1]]
        linked = pa.array(linked).dictionary_encode()
        # The distinct id pairs, and which of them each link is.
        self._pairs = linked.dictionary.to_numpy()
        self._pair_of = linked.indices.to_numpy()

    def pairs(self) -> pa.Array:
        links = self._in_texts(self._n_links)
        held, n = unique_counts(
            self._owners(self._n_links) << 32 | self._pair_of[links]
        )
        fields = {"pair": self._pairs[held & 0xFFFFFFFF], "n": n.astype(np.int32)}
        return group_structs_by_text(held >> 32, len(self._bounds) - 1, **fields)

    def sizes(self) -> dict[str, np.ndarray]:
        sizes = self._a.counts, self._b.counts, self._n_groups, self._n_links
        return dict(zip(_SIZE_COLUMNS, map(self._per_text, sizes)))

    def a_ids(self) -> pa.Array:
        return self._ids(self._a)

    def b_ids(self) -> pa.Array:
        return self._ids(self._b)

    def links(self) -> pa.Array:
        # From one link to the next, each side moves on by one token or stays.
        steps = np.diff(self._links, prepend=-1)[:, self._in_texts(self._n_links)]
        texts = self._owners(self._n_links)
        firsts = [
            lengths_to_offsets(self._per_text(side.counts))[texts]
            for side in (self._a, self._b)
        ]
        a, b = (np.cumsum(steps, axis=1) - 1 - firsts).astype(np.int32, order="C")
        return group_structs_by_text(texts, len(self._bounds) - 1, a=a, b=b)

    def groups(self) -> pa.Array:
        def written(ids: np.ndarray, firsts: np.ndarray) -> pa.Array:
            edges = np.append(firsts, len(ids)).astype(np.int32)
            return pc.binary_join(
                pa.ListArray.from_arrays(edges, pc.cast(ids, pa.string())), ","
            )

        a, b = map(written, (self._a.ids, self._b.ids), self._firsts)
        groups = concat_by_offsets(
            pc.binary_join_element_wise(";", a, "|", b, ""),
            lengths_to_offsets(self._n_groups),
        )
        groups = concat_by_offsets(groups.take(self._codes), self._bounds)
        return pc.binary_replace_slice(groups, 0, 1, "").cast(pa.string())

    def _ids(self, side: _FlatTokens) -> pa.Array:
        edges = lengths_to_offsets(self._per_text(side.counts)).astype(np.int32)
        return pa.ListArray.from_arrays(edges, side.ids[self._in_texts(side.counts)])

    def _per_text(self, counts: np.ndarray) -> np.ndarray:
        """How many things each text has, given the ``counts`` of each distinct pre-token."""
        return sum_by_offsets(counts[self._codes], self._bounds)

    def _in_texts(self, counts: np.ndarray) -> np.ndarray:
        """Which of the pre-tokens' things the texts have, in reading order."""
        return ranges(lengths_to_offsets(counts)[self._codes], counts[self._codes])

    def _owners(self, counts: np.ndarray) -> np.ndarray:
        """The text of each of those things."""
        return np.repeat(np.arange(len(self._bounds) - 1), self._per_text(counts))
