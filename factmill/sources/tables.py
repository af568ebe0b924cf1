"""Input table readers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from factmill.sources.bucketed import read_bucketed
from factmill.sources.schemas import TABLE_SCHEMAS
from factmill.sources.storage import Folder

# Parquet splits only at row group boundaries, and tables below this size may have very few.
_SMALL_TABLE_BYTES = 1 << 30
# Target on-disk bytes per task. A passage's postings and scores are about 50x its size on disk.
_TASK_BYTES = {"passages": 4 << 20}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: list[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    Jobs with expensive per-row work pass ``spread_by`` to repartition small tables by those columns
    across all cores. Passages get extra partitions as needed to keep tasks small. Bucketed tables
    are not repartitioned, nor are large tables, which already have enough input splits.
    """
    path = table_path(data_dir, name)
    if (bucketed_df := read_bucketed(spark, path)) is not None:
        return bucketed_df
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if spread_by and (size_bytes := Folder(spark, path).size()) < _SMALL_TABLE_BYTES:
        tasks_per_core = math.ceil(size_bytes / cores / _TASK_BYTES.get(name, math.inf))
        return df.repartition(cores * max(1, tasks_per_core), *spread_by)
    return df
