"""On-disk layout of a stored index, designed to minimize the data a search reads.

Postings are partitioned by term shard and year, so a search reads only the partitions for its
terms and years. Within a file they are sorted by term and ``slot``, a sort key that orders passages
consistently across terms. Pages are kept small so that Parquet can skip those without the
requested terms or slots.

Each term's postings are grouped into *blocks* of adjacent slots. The *bounds* table stores each
block's maximum impact, which bounds the term's contribution to a passage's score without reading
any postings.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    shiftleft,
    xxhash64,
)

from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import write_table

# Maximum number of terms, and of slots, that one scan checks against each page's min/max statistics.
MAX_PAGE_VALUES = 100
# Limits on the terms pushed down to the scan and on the explicitly selected partition directories.
_MAX_PUSHDOWN_TERMS = 1000
_MAX_SELECTED_DIRECTORIES = 200_000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 256}
# A slot holds the year in its high bits, followed by this many bits of the passage key's hash.
_SLOT_BITS = 31
# A term's postings for one year are split into at least 2 ** 4 blocks. The block count doubles each
# time the term's document frequency doubles beyond this threshold.
_MIN_BLOCK_BITS, _BLOCKS_DOUBLE_FROM = 4, 16_384


@dataclass(frozen=True)
class IndexLayout:
    """Storage layout of an index whose terms are hashed into ``n_shards`` shards."""

    n_shards: int

    def write_postings(self, postings: DataFrame, path: str) -> DataFrame:
        return self._write(
            postings.withColumn("slot", _passage_slot()), path, ["year"], "slot"
        )

    def write_bounds(
        self, postings: DataFrame, n_passages: int, path: str
    ) -> DataFrame:
        """Write the maximum ``impact`` per ``term``, ``year`` and ``block``."""
        # Derive the document frequency from the posting's weight to avoid a join with the vocabulary.
        doc_freq = F.round((n_passages + 1) / exp(col("weight") / col("tf"))) - 1
        blocks = postings.filter("weight > 0").groupBy(
            "term", "year", posting_block_id(doc_freq).alias("block")
        )
        bounds = blocks.agg(F.max(col("weight") / col("norm")).alias("impact"))
        return self._write(bounds, path, [], "block")

    def narrowed(self, table: DataFrame, query_terms: DataFrame) -> DataFrame:
        """Prune ``table`` to a superset of the rows for each requested ``term`` and ``year``.

        A null ``year`` matches all years.
        """
        query_terms = query_terms.select("term", "year", self._shard().alias("shard"))
        keys = query_terms.take(_MAX_PUSHDOWN_TERMS + 1)
        if len(keys) > _MAX_PUSHDOWN_TERMS:
            keys = (
                query_terms.drop("term").distinct().take(_MAX_SELECTED_DIRECTORIES + 1)
            )
            return (
                table
                if len(keys) > _MAX_SELECTED_DIRECTORIES
                else table.filter(self._holds(keys))
            )

        terms = [term for _, term in sorted({(row.shard, row.term) for row in keys})]
        scans = []
        for start in range(0, len(terms) or 1, MAX_PAGE_VALUES):
            term_batch = set(terms[start : start + MAX_PAGE_VALUES])
            partition_filter = self._holds(
                [row for row in keys if row.term in term_batch]
            )
            scans.append(
                table.filter(partition_filter & pushdown_isin("term", term_batch))
            )
        return reduce(DataFrame.union, scans)

    def _write(
        self, rows: DataFrame, path: str, partition_cols: list[str], sort_col: str
    ) -> DataFrame:
        if self.n_shards > 1:
            partition_cols = ["shard", *partition_cols]
            rows = rows.withColumn("shard", self._shard())
        rebalanced = rows.hint("rebalance", *partition_cols or ["term"])
        sorted_rows = rebalanced.sortWithinPartitions(*partition_cols, "term", sort_col)
        return write_table(
            sorted_rows, path, partition_cols, options=_SMALL_PAGE_OPTIONS
        )

    def _shard(self) -> Column:
        return pmod(F.hash("term"), lit(self.n_shards))

    def _holds(self, keys: list[Row]) -> Column:
        """Build a partition filter for the requested shards and years."""
        shard_expr = "shard" if self.n_shards > 1 else "0"
        all_year_shards = (row.shard for row in keys if row.year is None)
        partition_ids = (
            row.year * self.n_shards + row.shard for row in keys if row.year is not None
        )
        return _is_in(shard_expr, all_year_shards) | _is_in(
            f"year * {self.n_shards}L + {shard_expr}", partition_ids
        )


def posting_block_id(doc_freq: Column) -> Column:
    """Return the id of the block containing ``slot``, given the term's document frequency."""
    extra_block_bits = floor(log2(greatest(doc_freq / _BLOCKS_DOUBLE_FROM, lit(1))))
    low_bits = greatest(_SLOT_BITS - _MIN_BLOCK_BITS - extra_block_bits, lit(0)).cast(
        "int"
    )
    return call_function("shiftright", col("slot"), low_bits)


def pushdown_isin(col_name: str, values: Collection) -> Column:
    """Build an IN predicate over a small set of values that allows Parquet page skipping.

    Spark pushes down up to ten values individually, but effectively reduces a longer list to its
    min/max range.
    """
    sorted_values = sorted(values)
    batches = (
        sorted_values[start : start + 10]
        for start in range(0, len(sorted_values) or 1, 10)
    )
    return reduce(operator.or_, map(col(col_name).isin, batches))


def _passage_slot() -> Column:
    """Return a passage's sort key within posting lists. The key is not necessarily unique."""
    year = coalesce("year", lit(0)).cast("long")
    return shiftleft(year, _SLOT_BITS) + pmod(
        xxhash64(*PASSAGE_KEY), lit(2**_SLOT_BITS)
    )


def _is_in(expression: str, values: Iterable[int]) -> Column:
    values_sql = ", ".join(map(str, sorted(set(values))))
    return expr(f"{expression} IN ({values_sql})") if values_sql else lit(False)
