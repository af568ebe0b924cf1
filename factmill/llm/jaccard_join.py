"""Exact Jaccard self-join of documents using blocked sparse matrix multiplication.

If ``A`` is the document-by-n-gram matrix, ``A @ A.T`` holds the intersection size of every pair.
Identical rows are deduplicated, and the rest are grouped into blocks by their shared columns. A
tile of the product is computed only if its two blocks share a prefix (``leading``) column and have
compatible sizes. Each tile emits a link count and at most one edge per row, so matching pairs are
never shuffled.

A large cluster of near duplicates would still take quadratic time. However, Jaccard distance is a
metric, so all rows within half the maximum distance of a centroid are linked to each other. They
form a *clique*, whose internal tiles do not need to be computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    lpad,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from factmill.llm.corpus import row_key, unpack_row, join_doc_attributes
from factmill.llm.incidence import build_incidence_rows
from factmill.llm.words import ranges, unique_counts
from factmill.operators.components import connected_components, to_star_edges
from factmill.operators.sizing import broadcast_if_small, partition_by
from factmill.operators.skew import salted_join, with_group_totals
from factmill.sources.storage import materialize

# Approximate maximum rows per block. Blocks hold fewer when rows exceed _ROW_ENTRIES n-grams.
BLOCK_ROWS = 512
_ROW_ENTRIES = 1024
# Clique detection runs only on blocks filled to at least this fraction of their row limit.
_CLIQUE_SHARE = 1 / 8
# Columns shared by more than this fraction of a tile's pairs are multiplied as dense panels.
_DENSE_SHARE = 1 / 256
_VALUES_PER_BATCH = 1 << 21


def cluster_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its set of ``n``-word shingles, after splitting on ASCII
    whitespace and lowercasing A to Z. A shorter text is a single shingle, and long texts are never
    truncated. Two documents are linked if their Jaccard similarity is at least ``threshold``,
    compared using integer arithmetic on 64-bit hashes. ``component_id`` is the smallest id in the
    connected component.

    Returns one row per input row, so an empty input gives an empty result. Rows with no words or a
    null id have no links. Rows with the same id and text count as one document. Different texts
    with the same id are linked independently.
    """
    components = _assign_components(docs, n, threshold, block_rows)
    return (
        docs.select(row_key().alias("key")).join(components, "key").drop("key", "stays")
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from ``cluster_near_duplicates``.

    Documents with no links are all kept, but rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _assign_components(docs, n, threshold, BLOCK_ROWS).filter("stays").select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_row(
        join_doc_attributes(docs, canonical_keys, "inner")
        .withColumn("no", row_number)
        .filter("no = 1")
    )


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying two sparse binary matrices.

    Each matrix is given as the distinct column ids of each of its rows.
    """
    columns = pa.array(np.concatenate([*left, *right])).dictionary_encode()
    codes = columns.indices.to_numpy()
    n_columns = len(columns.dictionary)
    left_nnz = sum(map(len, left))
    left_csc = _CscMatrix(left, codes[:left_nnz], n_columns)
    right_csc = _CscMatrix(right, codes[left_nnz:], n_columns)
    pair_counts = left_csc.heights * right_csc.heights
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts > _DENSE_SHARE * overlaps.size
    dense_cols = np.flatnonzero(is_dense)
    panel_width = max(1, _VALUES_PER_BATCH // max(overlaps.shape))
    for panel_cols in np.split(
        dense_cols, np.arange(panel_width, len(dense_cols), panel_width)
    ):
        overlaps += (left_csc.dense(panel_cols).T @ right_csc.dense(panel_cols)).astype(
            np.int64
        )

    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    batch_ids = np.cumsum(pair_counts[sparse_cols]) // _VALUES_PER_BATCH
    for batch_cols in (
        np.split(sparse_cols, np.flatnonzero(np.diff(batch_ids)) + 1)
        if len(sparse_cols)
        else ()
    ):
        entry_cols = np.repeat(batch_cols, left_csc.heights[batch_cols])
        left_rows = np.repeat(left_csc.rows(batch_cols), right_csc.heights[entry_cols])
        flat_indices = left_rows * len(right) + right_csc.rows(entry_cols)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


class _CscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: list[np.ndarray], codes: np.ndarray, n_columns: int
    ) -> None:
        self.heights = np.bincount(codes, minlength=n_columns)
        self._n_rows = len(rows)
        self._starts = np.cumsum(self.heights) - self.heights
        self._rows = np.repeat(np.arange(len(rows)), list(map(len, rows)))[
            np.argsort(codes)
        ]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in ``columns``, concatenated by column."""
        return self._rows[ranges(self._starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(columns), self._n_rows), np.float32)
        panel[
            np.repeat(np.arange(len(columns)), self.heights[columns]),
            self.rows(columns),
        ] = 1
        return panel


def _assign_components(
    docs: DataFrame, n: int, threshold: float, block_rows: int
) -> DataFrame:
    """Compute the output columns per ``key``; ``stays`` flags each cluster's canonical document."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    rows = build_incidence_rows(docs, n, bound).withColumn("node", _encode_node_key())

    # Deduplicate identical shingle sets into one matrix row, keyed by their smallest node.
    linkable = rows.filter(col("leading").isNotNull() & col("doc_id").isNotNull())
    members = with_group_totals(
        linkable.select("node", "digest"),
        ["digest"],
        ["node"],
        [F.min("node").alias("first")],
    )
    members = materialize(
        members.drop("digest").withColumnRenamed("group_rows", "copies"), "sets"
    )
    distinct_sets = members.filter(col("node") == col("first")).drop("first")

    links = materialize(
        _find_similarity_links(linkable, distinct_sets, bound, block_rows), "links"
    )
    roots = connected_components(links.select("node", "root").filter("node != root"))
    set_links = (
        links.groupBy("node").agg(F.sum("n").alias("n")).join(roots, "node", "left")
    )
    member_links = salted_join(
        members, set_links.toDF("first", "n", "root"), ["first"], ["node"], "left"
    )

    root = coalesce("root", "first", "node")
    return rows.join(member_links, "node", "left").select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        when(col("doc_id").isNotNull(), _decode_doc_id(root)).alias("component_id"),
        (coalesce(col("copies") - 1, lit(0)) + coalesce("n", lit(0))).alias("n_links"),
        (root == col("node")).alias("stays"),
    )


def _encode_node_key() -> Column:
    """Encode a row's ``key`` as a hex string that preserves its sort order."""
    key_parts = (
        col(f"key.{field}").bitwiseXOR(lit(-(2**63))) for field in ("id", "text_hash")
    )
    return concat(*(lpad(F.hex(part), 16, "0") for part in key_parts))


def _decode_doc_id(node: Column) -> Column:
    return conv(node.substr(1, 16), 16, -10).cast("long").bitwiseXOR(lit(-(2**63)))


def _find_similarity_links(
    rows: DataFrame, distinct_sets: DataFrame, bound: Fraction, block_rows: int
) -> DataFrame:
    """Return the linked document count ``n`` and a reachable ``root`` per ``node`` and tile."""
    entries = materialize(
        _prefix_filter_entries(rows.join(distinct_sets, "node")), "leading"
    )
    block_assignments = materialize(
        _assign_blocks(entries, block_rows).join(distinct_sets, "node"), "homes"
    )
    assigned_rows = rows.join(broadcast_if_small(block_assignments), "node")
    blocks = materialize(_blocks(assigned_rows, bound, block_rows), "blocks")

    node_units = blocks.select("unit", explode("rows.node").alias("node"))
    operands = blocks.select("unit", "block", "rows")
    tiles = _unit_pairs(entries.join(node_units, "node"), bound)
    tiles = tiles.join(operands.toDF("left_unit", "left_block", "left"), "left_unit")
    tiles = tiles.join(
        operands.toDF("right_unit", "right_block", "right"), "right_unit"
    )
    tiles = partition_by(tiles, "left_block", "right_block").select("left", "right")
    diagonal_tiles = (
        blocks.filter(~col("is_clique") & (size("rows") > 1))
        .select("rows")
        .toDF("left")
    )
    tile_links = tiles.unionByName(diagonal_tiles, allowMissingColumns=True).mapInArrow(
        lambda batches: _multiply_tiles(batches, bound),
        "node string, root string, n long",
    )

    cliques = blocks.filter("is_clique").select("unit", inline("rows")).drop("shingles")
    aggregates = [F.min("node").alias("root"), F.sum("copies").alias("total")]
    clique_links = with_group_totals(cliques, ["unit"], ["node"], aggregates)
    return tile_links.union(
        clique_links.select("node", "root", col("total") - col("copies"))
    )


def _prefix_filter_entries(rows: DataFrame) -> DataFrame:
    """Return each ``node`` and prefix ``column`` that may have a match of compatible size.

    This prunes pages that share a template but have too much unique text, before pairs are built.
    """
    entries = rows.select("node", "size", "reach", explode("leading").alias("column"))
    size_bounds = [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]
    with_bounds = with_group_totals(
        entries, ["column"], ["node"], size_bounds, min_rows=2
    )
    is_candidate = (col("least_size") <= col("reach")) & (
        col("size") <= col("most_reach")
    )
    return with_bounds.filter(is_candidate).drop("least_size", "most_reach")


def _blocks(assigned_rows: DataFrame, bound: Fraction, block_rows: int) -> DataFrame:
    """Collect the ``rows`` of each ``block``. ``unit`` is its clique id, or else its block id."""

    def extract_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_large = (
                batch["rows"].value_lengths().to_numpy() >= _CLIQUE_SHARE * block_rows
            )
            yield batch.filter(~is_large)
            for i in np.flatnonzero(is_large):
                (block,) = batch[i : i + 1].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    _split_by_centroid(block, bound), batch.schema
                )

    rows = collect_list(struct("node", "copies", "shingles")).alias("rows")
    blocks = partition_by(assigned_rows, "block").groupBy("block").agg(rows)
    blocks = blocks.withColumns({"unit": col("block"), "is_clique": lit(False)})
    return blocks.mapInArrow(extract_cliques, blocks.schema)


def _split_by_centroid(block: dict, bound: Fraction) -> list[dict]:
    """Split a block into the clique around its centroid and the remaining rows.

    The centroid is the set of n-grams present in a majority of the rows. Blocks from the same
    near-duplicate cluster have the same centroid, so their cliques are merged.
    """
    shingles = [np.frombuffer(row["shingles"], np.uint64) for row in block["rows"]]
    columns, counts = unique_counts(np.concatenate(shingles))
    centroid = columns[2 * counts > len(shingles)]
    in_clique = _similarity_mask(shingles, [centroid], (1 + bound) / 2)[:, 0]
    clique_fields = {"unit": xxhash.xxh3_64_intdigest(centroid) >> 1, "is_clique": True}
    clique = block | clique_fields | {"rows": list(compress(block["rows"], in_clique))}
    remainder = block | {"rows": list(compress(block["rows"], ~in_clique))}
    return [part for part in (clique, remainder) if part["rows"]]


def _similarity_mask(
    left: list[np.ndarray], right: list[np.ndarray], bound: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``bound``."""
    intersection_sizes = count_overlaps(left, right)
    union_sizes = (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersection_sizes
    )
    return intersection_sizes * bound.denominator >= union_sizes * bound.numerator


def _assign_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign each ``node`` to a ``block``.

    Rows of similar size are grouped by their most frequent prefix column, which keeps a cluster of
    near duplicates in few blocks. Groups too large for one block are hash-partitioned.
    """
    keyed = entries.groupBy("node", "size").agg(F.max(struct("group_rows", "column")))
    keyed = keyed.toDF("node", "size", "crowded").select(
        "node",
        col("crowded.column").alias("anchor"),
        floor(log2("size")).alias("octave"),
        greatest("size", lit(_ROW_ENTRIES)).alias("weight"),
    )
    blocking_keys = ["anchor", "octave"]
    with_totals = with_group_totals(
        keyed, blocking_keys, ["node"], [F.sum("weight").alias("total")]
    )
    bucket = pmod(xxhash64("node"), ceil(col("total") / (block_rows * _ROW_ENTRIES)))
    return with_totals.select("node", xxhash64(*blocking_keys, bucket).alias("block"))


def _unit_pairs(entries: DataFrame, bound: Fraction) -> DataFrame:
    """Return pairs of distinct units that share a prefix column in rows of compatible sizes."""
    unit_bounds = entries.groupBy("column", "unit").agg(F.min("size"), F.max("reach"))
    left = unit_bounds.toDF("column", "left_unit", "left_size", "left_reach")
    right = unit_bounds.toDF("column", "right_unit", "right_size", "right_reach")
    return (
        salted_join(left, right, ["column"], ["left_unit"])
        .filter(
            "left_unit < right_unit AND left_size <= right_reach AND right_size <= left_reach"
        )
        .select("left_unit", "right_unit")
        .distinct()
    )


@dataclass(frozen=True)
class _Block:
    nodes: list[str]
    copies: np.ndarray
    shingles: list[np.ndarray]

    @classmethod
    def read(cls, rows: pa.ListScalar) -> _Block:
        nodes, copies, shingle_bytes = rows.values.flatten()
        shingles = [
            np.frombuffer(buffer, np.uint64) for buffer in shingle_bytes.to_pylist()
        ]
        return cls(nodes.to_pylist(), copies.to_numpy(), shingles)


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], bound: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for left, right in zip(batch["left"], batch["right"]):
            right_block = _Block.read(right) if right.is_valid else None
            links += _links(_Block.read(left), right_block, bound)
        if links:
            yield pa.record_batch(
                list(map(pa.array, zip(*links))), ["node", "root", "n"]
            )


def _links(
    left: _Block, right: _Block | None, bound: Fraction
) -> list[tuple[str, str, int]]:
    """Compute the links in one tile, comparing ``left`` with itself if ``right`` is None."""
    other = right or left
    adjacency = _similarity_mask(left.shingles, other.shingles, bound)
    if right is None:
        np.fill_diagonal(adjacency, False)
    nodes, counts = left.nodes, adjacency @ other.copies
    src, dst = np.nonzero(adjacency)
    if right is not None:
        nodes, counts = nodes + right.nodes, np.append(counts, left.copies @ adjacency)
        dst += len(left.nodes)
    roots = np.arange(len(nodes))
    children, parents = to_star_edges(src, dst)
    roots[children] = parents
    return [(nodes[i], nodes[roots[i]], int(counts[i])) for i in np.flatnonzero(counts)]
