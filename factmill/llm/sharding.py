"""Write shards clustered along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column. Each file holds a contiguous range of
the curve (a run), so it spans a narrow range of each column, and a filter on any of them can skip
most files using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from factmill.concurrency import run_concurrently
from factmill.functions.arrays import literal_array
from factmill.llm.corpus import unpack_row
from factmill.operators.membership import with_lookup_value
from factmill.operators.sizing import partition_by, shuffle_partition_count
from factmill.operators.skew import with_running_totals
from factmill.sources.storage import materialize, write_table

# A curve position has the Hilbert index in its high bits and a tie-breaking hash in its low bits.
# The hash spreads out rows that fall in the same cell.
_CURVE_BITS = 32
_TIE_BITS = 31
_MAX_AXIS_BITS = 8
# Duplicate texts are co-located as long as their group fits in this fraction of a shard.
_MAX_GROUP_FRACTION = 1 / 50


def stored_size() -> Column:
    """Return a document's size in its shard: the text's byte length plus one terminator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write the documents to ``path/shard=N/run=M`` in Hilbert order and return the new table.

    Shard sizes deviate from the mean by at most the largest document or 2%, whichever is greater.
    Each shard is split into runs of at most about ``file_bytes``, one file per run, and ``slot``
    numbers the shard's rows consecutively from 0. Boundaries are computed from keys alone, so the
    texts are shuffled and written only once.

    Duplicate texts are stored adjacently in one shard, at the group's lowest curve position, unless
    that would unbalance the shards. ``dimensions`` may be string, numeric or temporal columns, and
    nulls sort first. Rows that tie on every dimension are ordered by a hash of id and text, so a
    hot source or a large duplicate group spreads over as many files as it needs. Fully duplicate
    rows, id included, are always co-located and count as one document. Empty input writes no files.
    """
    if n_shards < 1 or not 1 <= len(dimensions) <= _CURVE_BITS:
        raise ValueError(
            f"sharding needs a shard or more, and 1 to {_CURVE_BITS} dimensions"
        )
    bits = min(_MAX_AXIS_BITS, _CURVE_BITS // len(dimensions))
    bucket_cols = run_concurrently(
        docs.sparkSession,
        *(partial(_quantile_bucket, docs, name, bits) for name in dimensions),
    )

    @arrow_udf("long")
    def hilbert_index_udf(*axes: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in axes]), bits)
        )

    tiebreaker = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _TIE_BITS)
    row_position = shiftleft(hilbert_index_udf(*bucket_cols), _TIE_BITS) + tiebreaker
    key_cols = xxhash64("text").alias("key"), row_position.alias("own")
    sizes = materialize(docs.select(*key_cols, stored_size().alias("size")), "sizes")
    duplicate_groups = materialize(
        _find_small_duplicate_groups(sizes, n_shards), "groups"
    )
    n_groups = duplicate_groups.count()

    def with_curve_position(df: DataFrame) -> DataFrame:
        joined = with_lookup_value(
            df, "key", "first", duplicate_groups, n_groups, spread_by=["own"]
        )
        return joined.withColumn("place", coalesce("first", "own"))

    layout = _FileLayout.cut(with_curve_position(sizes), n_shards, file_bytes)
    assigned = with_curve_position(docs.select(struct("*").alias("row"), *key_cols))
    assigned = assigned.withColumn("at", layout.locate("place")).select(
        "row", "place", "own", "at.*"
    )
    run_window = Window.partitionBy("shard", "run").orderBy("place", "own")
    numbered = partition_by(assigned, "shard", "run").withColumn(
        "slot", col("first_slot") + row_number().over(run_window) - 1
    )
    layout_cols = {name: col(name) for name in ("shard", "run", "slot")}
    return write_table(
        unpack_row(numbered, **layout_cols),
        path,
        ["shard", "run"],
        mode="errorifexists",
    )


def compute_file_ranges(shards: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the per-file ``min`` and ``max`` of each dimension, for file pruning."""
    range_aggs = (
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    )
    return shards.groupBy("shard", "run").agg(count("*").alias("n_rows"), *range_aggs)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``coords``, following Skilling (2004)."""
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes gives the Gray-coded index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _find_small_duplicate_groups(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``key`` and lowest position of each duplicate group small enough to co-locate."""
    max_doc_bytes, total_bytes = sizes.agg(F.max("size"), F.sum("size")).first()
    max_group_bytes = (
        max(max_doc_bytes, _MAX_GROUP_FRACTION * total_bytes / n_shards)
        if total_bytes
        else 0
    )
    groups = sizes.groupBy("key").agg(F.min("own"), count("*"), F.sum("size"))
    should_colocate = (col("n") > 1) & (col("size") <= max_group_bytes)
    return (
        groups.toDF("key", "first", "n", "size")
        .filter(should_colocate)
        .select("key", "first")
    )


def _quantile_bucket(docs: DataFrame, name: str, bits: int) -> Column:
    """Quantize a column into ``2 ** bits`` ordered buckets with roughly equal row counts."""
    counts = docs.groupBy(col(name).alias("value")).count().dropna()
    cumulative = with_running_totals(counts, ["value"], before=col("count"))
    total_rows = cumulative.agg(F.sum("count")).first()[0] or 1
    quantile = (col("before") + col("count") / 2) / total_rows
    bucket_mins = cumulative.groupBy(floor(quantile * 2**bits)).agg(
        F.min("value").cast("string")
    )

    lower_bounds: list[str] = []
    for bucket, value in sorted(bucket_mins.collect()):
        lower_bounds += [value] * (bucket + 1 - len(lower_bounds))
    value_type = counts.schema["value"].dataType.simpleString()
    bounds = literal_array(lower_bounds, "string").cast(f"array<{value_type}>")

    def bisect(bucket: Column, step: Column) -> Column:
        return when(get(bounds, bucket + step) <= col(name), bucket + step).otherwise(
            bucket
        )

    return aggregate(lit([1 << bit for bit in reversed(range(bits))]), lit(0), bisect)


@dataclass(frozen=True)
class _FileLayout:
    """The starting curve position, shard and first slot of each output file."""

    first_places: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray

    @classmethod
    def cut(cls, sizes: DataFrame, n_shards: int, file_bytes: int) -> _FileLayout:
        position_totals = sizes.groupBy("place").agg(
            F.sum("size").alias("size"), count("*").alias("n")
        )
        positions = materialize(position_totals, "places")
        total_bytes = positions.agg(F.sum("size")).first()[0] or 1
        n_files = max(
            -(-total_bytes // file_bytes), shuffle_partition_count(sizes.sparkSession)
        )
        files_per_shard = -(-n_files // n_shards)

        cumulative = with_running_totals(
            positions, ["place"], start=col("size"), row=col("n")
        )
        fractional_shard = (col("start") + col("size") / 2) / total_bytes * n_shards
        runs = (
            cumulative.groupBy(
                floor(fractional_shard).cast("int").alias("shard"),
                floor(fractional_shard * files_per_shard),
            )
            .agg(F.min("place").alias("place"), F.min("row").alias("row"))
            .toArrow()
            .sort_by("place")
        )
        start_positions, shards, row_offsets = (
            runs[name].to_numpy() for name in ("place", "shard", "row")
        )
        return cls(
            start_positions,
            shards,
            row_offsets - row_offsets[np.searchsorted(shards, shards)],
        )

    def locate(self, position_col: str) -> Column:
        @arrow_udf("shard int, run long, first_slot long")
        def lookup_run_udf(positions: pa.Array) -> pa.Array:
            run_indices = (
                np.searchsorted(self.first_places, positions.to_numpy(), "right") - 1
            )
            fields = [
                self.shards[run_indices],
                run_indices,
                self.first_slots[run_indices],
            ]
            return pa.StructArray.from_arrays(fields, ["shard", "run", "first_slot"])

        return lookup_run_udf(position_col)
