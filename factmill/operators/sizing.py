"""Query planning helpers: size-checked broadcasts, literal inlining and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from factmill.functions.arrays import literal_struct_array

BROADCAST_LIMIT_SETTING = "spark.factmill.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
# Per-row overhead in a broadcast hash table, excluding variable-length values.
ROW_BYTES = 64
# Config tables, such as variables and their queries, are inlined in the plan up to this many rows.
MAX_INLINE_ROWS = 20_000
_PACK_ROWS = 5_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes. Runs at most one aggregation."""
    row_bytes = octet_length(to_json(struct("*"))) + ROW_BYTES
    if df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation":
        return sum(size for (size,) in df.select(row_bytes).collect())
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit; otherwise leave it to a shuffle join.

    ``size`` is an optional precomputed upper bound in bytes.
    """
    size = estimate_size_bytes(df) if size is None else size
    return broadcast(df) if size <= broadcast_limit(df.sparkSession) else df


def top_rows_predicate(df: DataFrame, count_col: str, max_rows: int) -> Column:
    """Build a predicate matching at most ``max_rows`` rows with the highest positive ``count_col``.

    The threshold comes from a log-scale histogram with bins about 6% wide, which avoids a sort.
    """
    bins = (
        df.groupBy(floor(16 * log(count_col)))
        .agg(F.max(count_col), count("*"))
        .collect()
    )
    for _, bin_max, n_rows in sorted(bins, reverse=True):
        max_rows -= n_rows
        if max_rows < 0:
            return col(count_col) > bin_max
    return lit(True)


def as_literal_array(df: DataFrame, max_rows: int) -> Column | None:
    """Collect ``df`` into a literal array of structs, or return None if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    return literal_struct_array(rows, df.schema) if len(rows) <= max_rows else None


def inline_if_small(df: DataFrame) -> DataFrame:
    """Collect a config table into a local relation if it is small, so reuse triggers no job."""
    table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(table) if len(table) <= MAX_INLINE_ROWS else df
    )


def cross_join_config(df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a config table, inlining a small table to avoid the join."""
    literal = as_literal_array(config_df, MAX_INLINE_ROWS)
    return (
        _salted_cross_join(df, config_df)
        if literal is None
        else df.select("*", inline(literal))
    )


def with_config_arrays(
    df: DataFrame, output_col: str, config_df: DataFrame
) -> DataFrame:
    """Add a config table as an array of structs. A large table is split across several rows."""
    literal = as_literal_array(config_df, MAX_INLINE_ROWS)
    if literal is not None:
        return df.withColumn(output_col, literal)
    batch_id = pmod(
        F.hash(*config_df.columns), lit(1 + config_df.count() // _PACK_ROWS)
    )
    batches_df = config_df.groupBy(batch_id).agg(
        collect_list(struct("*")).alias(output_col)
    )
    return _salted_cross_join(df, batches_df.select(output_col))


def _salted_cross_join(df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Cross join by salting ``df`` and replicating the config table once per salt."""
    n_salts = shuffle_partition_count(df.sparkSession)
    salted_df = df.withColumn("lane", pmod(F.hash(*df.columns), lit(n_salts)))
    replicated_df = config_df.withColumn(
        "lane", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, "lane").drop("lane")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` before work that is expensive relative to its input size.

    An explicit partition count stops adaptive query execution from coalescing partitions by size.
    """
    return df.repartition(shuffle_partition_count(df.sparkSession), *key_cols)


def get_hash_partitioning(df: DataFrame) -> tuple[list[str], int]:
    """Return the hash partitioning columns of ``df``, if any, and its partition count."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning()
    if partitioning.getClass().getSimpleName() != "HashPartitioning":
        return [], partitioning.numPartitions()
    keys = [
        partitioning.expressions().apply(i)
        for i in range(partitioning.expressions().size())
    ]
    are_columns = all(key.nodeName() == "AttributeReference" for key in keys)
    return (
        [key.name() for key in keys] if are_columns else []
    ), partitioning.numPartitions()


def union(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Safely union two DataFrames that may have the same partitioning.

    Spark 4.1 assumes that such a union preserves its partitioning, but can lose it when an
    upstream exchange is reused, and then silently produces incorrect aggregates. Passing
    ``right_df`` through a generator hides its partitioning from the planner.
    """
    return left_df.unionByName(
        with_pushdown_barrier(right_df), allowMissingColumns=True
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown into the expressions that produce ``df``.

    The optimizer copies a column's whole expression into each filter on it, which would parse
    the same JSON several times. It does not push filters through a generator.
    """
    return df.select(inline(array(struct("*"))))
