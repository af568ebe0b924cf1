"""Hash-bucketed Parquet tables that avoid a shuffle in joins and aggregations on the bucket key.

Spark only tracks bucketing in its catalog. To avoid requiring a metastore, the bucket spec is
stored in the table directory, and the table is registered only while being written or opened.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from factmill.sources.storage import Folder

# Parquet readers ignore files whose names start with an underscore.
_METADATA_FILE = "_buckets.json"
# Target bucket size on disk. One task scores a bucket; postings and scores are many times larger.
_BUCKET_BYTES = 8 << 20


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a bucket count that uses every core and keeps buckets small enough for one task."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    cores = spark.sparkContext.defaultParallelism
    return min(
        max_buckets, cores * max(1, math.ceil(size_bytes / cores / _BUCKET_BYTES))
    )


def write_bucketed(
    df: DataFrame, path: str, key_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write ``df`` as a new bucketed table at ``path`` and read it back.

    Call ``repartition(n_buckets, *key_cols)`` on the input first to get one file per bucket.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    with _temp_table_name(spark) as name:
        df.write.bucketBy(n_buckets, *key_cols).saveAsTable(
            name, "parquet", path=folder.full_path()
        )
    metadata = {
        "schema": df.schema.toDDL(),
        "key": list(key_cols),
        "buckets": n_buckets,
    }
    folder.write_text(_METADATA_FILE, json.dumps(metadata, indent=2))
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the ``write_bucketed`` table at ``path``, or return None if missing or incomplete."""
    folder = Folder(spark, path)
    metadata_json = folder.is_folder() and folder.read_text(_METADATA_FILE)
    if not metadata_json:
        return None
    metadata = json.loads(metadata_json)
    key_sql = ", ".join(f"`{column}`" for column in metadata["key"])
    location = folder.full_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({metadata['schema']}) USING parquet "
            f"CLUSTERED BY ({key_sql}) INTO {metadata['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"spark_catalog.default.factmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
