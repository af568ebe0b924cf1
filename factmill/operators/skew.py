"""Joins and windows for skewed keys, groups and global orderings too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from factmill.functions.arrays import literal_array
from factmill.operators.sizing import (
    broadcast_limit,
    estimate_size_bytes,
    shuffle_partition_count,
)
from factmill.sources.storage import materialize

# Each salt takes one bit of a 64-bit mask.
_NUM_SALTS = 64


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``table`` on a possibly skewed key: a broadcast join if it fits, else a salted join.

    ``size`` is an optional precomputed upper bound on the table's size in bytes.
    """
    if (estimate_size_bytes(table) if size is None else size) <= broadcast_limit(
        rows.sparkSession
    ):
        return rows.join(broadcast(table), list(key), how)
    return salted_join(rows, table, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` by a hash of the ``spread_by`` columns.

    Each row of ``table`` is replicated only for the salts that occur with its join key, so hot
    keys are split while rare keys shuffle no more data than in an unsalted join.
    """
    salted_df = _with_salt(rows, spread_by)
    replicated_df = _explode_salts(
        table.join(salted_df.groupBy(*key).agg(_salt_bitmask()), list(key))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    totals: Sequence[Column],
    min_rows: int = 1,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``totals`` aggregates and ``group_rows`` count to its rows.

    The aggregates are joined back as in ``salted_join``, with a shuffle hash join because they are
    narrow. Groups that have a null key or fewer than ``min_rows`` rows, or that fail ``having``,
    are dropped.
    """
    salted_df = _with_salt(rows, spread_by)
    groups_df = salted_df.groupBy(*key).agg(
        *totals, count("*").alias("group_rows"), _salt_bitmask()
    )
    groups_df = groups_df.filter(col("group_rows") >= min_rows)
    replicated_df = _explode_salts(
        groups_df if having is None else groups_df.filter(having)
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), [*key, "_salt"]).drop(
        "_salt"
    )


def with_running_totals(
    rows: DataFrame, order_cols: Sequence[str], **weights: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each named integer weight, ordered by ``order_cols``.

    Rows are range partitioned and summed in parallel. Only the partition totals are collected.
    """
    n_partitions = shuffle_partition_count(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(n_partitions, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    totals = {
        row["_range"]: row
        for row in partitioned_df.groupBy("_range").agg(*sums).collect()
    }

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for name, weight in weights.items():
        partition_sums = (
            totals[i][name] if i in totals else 0 for i in range(n_partitions)
        )
        offset = literal_array(list(accumulate(partition_sums, initial=0)), "long")[
            col("_range")
        ]
        columns[name] = offset + F.sum(weight).over(window) - weight
    return partitioned_df.withColumns(columns).drop("_range")


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(_NUM_SALTS)))


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _explode_salts(rows: DataFrame) -> DataFrame:
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda s: getbit("_salts", s) == 1
    )
    return rows.withColumn("_salt", explode(used_salts)).drop("_salts")
