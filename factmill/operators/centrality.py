"""Passage centrality within each document, computed by PageRank on the passage similarity graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    md5,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from factmill.functions.measures import SCORE_DECIMALS
from factmill.functions.vectors import cosine_similarities
from factmill.operators.similarity import long_documents
from factmill.operators.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    partition_by,
    union,
)
from factmill.operators.terms import TermModel
from factmill.operators.tiles import Side, compare_in_tiles
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import materialize

_STEPS_PER_PLAN = 5
# A weighted edge whose endpoints are indices within its tile.
_EDGE_DTYPE = np.dtype(
    [("source", np.int32), ("target", np.int32), ("strength", float)]
)


@dataclass(frozen=True)
class RandomWalkSettings:
    """PageRank settings: similarity threshold for edges, damping factor and iteration count."""

    min_similarity: float = 0.1
    damping: float = 0.85
    steps: int = 20


def passage_centrality(
    passages: DataFrame,
    settings: RandomWalkSettings = RandomWalkSettings(),
    block_rows: int = 1024,
) -> DataFrame:
    """Compute the ``centrality`` of every passage. Scores sum to 1 within each document.

    A document with up to ``block_rows`` passages is processed in a single task. For longer ones,
    edges are computed and materialized in tiles, and each iteration is a block matrix multiplication.
    """
    vectors = TermModel.fit(passages).vectors(
        passages.select(*PASSAGE_KEY, "text"), PASSAGE_KEY
    )
    nodes = passages.select(*PASSAGE_KEY, md5("text").alias("digest")).join(
        vectors, PASSAGE_KEY, "left"
    )
    long_docs = long_documents(passages, block_rows)
    if long_docs is None:
        return _pagerank_in_memory(nodes, settings)
    nodes = materialize(nodes, "vectors")
    return union(
        _pagerank_in_memory(nodes.join(long_docs, "doc_id", "left_anti"), settings),
        _pagerank_deduplicated(
            nodes.join(long_docs, "doc_id", "left_semi"), settings, block_rows
        ),
    )


def _edge_weights(
    sources: pa.Table, targets: pa.Table, min_similarity: float
) -> np.ndarray:
    """Return source-to-target edge weights summed over source ``copies``, excluding self-loops."""
    scores = cosine_similarities(sources, targets)
    is_self = sources["chunk_id"].to_numpy()[:, None] == targets["chunk_id"].to_numpy()
    n_edges = sources["copies"].to_numpy()[:, None] - is_self
    return np.where(
        scores.round(SCORE_DECIMALS) >= min_similarity, scores * n_edges, 0.0
    )


def _pagerank_in_memory(nodes: DataFrame, settings: RandomWalkSettings) -> DataFrame:
    def compute_pagerank(document: pa.Table) -> pa.Table:
        n = document.num_rows
        weights = _edge_weights(document, document, settings.min_similarity)
        totals = weights.sum(axis=1, keepdims=True)
        transition_matrix = np.divide(
            weights, totals, out=np.full((n, n), 1 / n), where=totals > 0
        )
        ranks = np.full(n, 1 / n)
        for _ in range(settings.steps):
            ranks = (1 - settings.damping) / n + settings.damping * (
                ranks @ transition_matrix
            )
        return document.select(PASSAGE_KEY).append_column("centrality", pa.array(ranks))

    single_copy_nodes = nodes.select(*PASSAGE_KEY, "terms", lit(1).alias("copies"))
    documents = partition_by(single_copy_nodes, "doc_id").groupBy("doc_id")
    return documents.applyInArrow(
        compute_pagerank, "doc_id long, chunk_id long, centrality double"
    )


def _pagerank_deduplicated(
    nodes: DataFrame, settings: RandomWalkSettings, block_rows: int
) -> DataFrame:
    """Rank identical passages as one node to avoid pairwise edges, as their scores are equal."""
    representatives = nodes.groupBy("doc_id", "digest").agg(
        F.min("chunk_id").alias("chunk_id"), count("*").alias("copies")
    )
    distinct_nodes = materialize(
        nodes.drop("digest").join(representatives, PASSAGE_KEY), "distinct-passages"
    )
    ranks = _pagerank_with_joins(distinct_nodes, settings, block_rows).drop("chunk_id")
    return nodes.join(ranks, ["doc_id", "digest"]).select(*PASSAGE_KEY, "centrality")


def _links(
    nodes: DataFrame, settings: RandomWalkSettings, block_rows: int
) -> DataFrame:
    """Return one row per tile, with sorted ``sources`` and ``targets`` and edges in ``links``."""

    def compute_tile_edges(sources: pa.Table, targets: pa.Table) -> pa.Table:
        sources = sources.sort_by("chunk_id")
        targets = targets.sort_by("chunk_id")
        weights = _edge_weights(sources, targets, settings.min_similarity)
        edges = np.rec.fromarrays(
            [*np.nonzero(weights), weights[weights > 0]], _EDGE_DTYPE
        )
        return pa.table(
            {
                "doc_id": sources["doc_id"][:1],
                "block": sources["chunk_id"][:1],
                "sources": [sources["chunk_id"].to_numpy()],
                "targets": [targets["chunk_id"].to_numpy()],
                "links": [edges.tobytes()],
            }
        )

    side = Side(nodes, ["chunk_id"], block_rows)
    schema = "doc_id long, block long, sources array<long>, targets array<long>, links binary"
    return compare_in_tiles(
        side, side, ["doc_id"], compute_tile_edges, StructType.fromDDL(schema)
    )


def _sum_incoming_contributions(tiles: DataFrame, output_column: str) -> DataFrame:
    """Sum the source contributions in ``offers`` for each target passage, scaled by edge weight."""

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, targets, packed_edges, contributions in zip(*batch.columns):
                edges = np.frombuffer(packed_edges.as_buffer(), _EDGE_DTYPE)
                weighted = (
                    contributions.values.to_numpy()[edges["source"]] * edges["strength"]
                )
                incoming = np.bincount(edges["target"], weighted, len(targets)).astype(
                    float
                )
                columns = [pa.repeat(doc_id, len(targets)), targets.values, incoming]
                yield pa.record_batch(columns, [*PASSAGE_KEY, output_column])

    partial_sums = tiles.select("doc_id", "targets", "links", "offers").mapInArrow(
        multiply_tiles, f"doc_id long, chunk_id long, {output_column} double"
    )
    return (
        partial_sums.filter(col(output_column) > 0)
        .groupBy(*PASSAGE_KEY)
        .agg(F.sum(output_column).alias(output_column))
    )


def _pagerank_with_joins(
    nodes: DataFrame, settings: RandomWalkSettings, block_rows: int
) -> DataFrame:
    tiles = materialize(_links(nodes, settings, block_rows), "links")
    diagonal_tiles = tiles.filter(col("block") == col("targets")[0])
    blocks = diagonal_tiles.select(
        "doc_id", "block", explode("sources").alias("chunk_id")
    )
    ones = array_repeat(lit(1.0), size("sources"))
    totals = blocks.join(
        _sum_incoming_contributions(tiles.withColumn("offers", ones), "total"),
        PASSAGE_KEY,
        "left",
    )
    nodes = nodes.drop("terms").join(totals, PASSAGE_KEY, "left")
    n_dangling = F.sum(when(isnull("total"), col("copies")).otherwise(0))
    document_stats = nodes.groupBy("doc_id").agg(
        F.sum("copies").alias("n"), (n_dangling / F.sum("copies")).alias("unlinked")
    )
    nodes = materialize(nodes.join(document_stats, "doc_id"), "nodes")
    size_bytes = estimate_size_bytes(nodes)

    ranks = nodes.withColumn("centrality", 1 / col("n"))
    for step in range(1, settings.steps + 1):
        contribution = coalesce(col("centrality") / col("total"), lit(0.0)).alias(
            "offer"
        )
        sorted_contributions = sort_array(
            collect_list(struct("chunk_id", contribution))
        )["offer"]
        contributions = ranks.groupBy("doc_id", "block").agg(
            sorted_contributions.alias("offers")
        )
        joined_tiles = tiles.join(
            broadcast_if_small(contributions, size_bytes), ["doc_id", "block"]
        )
        incoming = _sum_incoming_contributions(joined_tiles, "received")
        # Dangling nodes hold only the base rank and redistribute it uniformly, so the base rank
        # is a geometric series and can be computed without a second pass over the ranks.
        dangling_factor = settings.damping * col("unlinked")
        geometric_sum = (1 - dangling_factor**step) / (1 - dangling_factor)
        base_rank = (
            dangling_factor**step + (1 - settings.damping) * geometric_sum
        ) / col("n")
        ranks = nodes.join(
            broadcast_if_small(incoming, size_bytes), PASSAGE_KEY, "left"
        ).withColumn(
            "centrality", base_rank + settings.damping * coalesce("received", lit(0.0))
        )
        if step % _STEPS_PER_PLAN == 0 and step < settings.steps:
            ranks = materialize(ranks, "centrality")
    return ranks
