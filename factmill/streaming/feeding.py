"""Run a streaming job over input tables until all available data has been processed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from factmill.sources.schemas import TABLE_SCHEMAS
from factmill.sources.storage import Folder, is_complete, mark_complete, write_table
from factmill.sources.tables import read_table, table_path
from factmill.streaming.job import StreamJob

# Minimum number of micro-batches used to process a backlog. Each one is a recovery point.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession, table: str, source_dir: str, **options: object
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``, using the schema of ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(source_dir)
    )


def run_incremental(
    job: StreamJob, data_dir: str, *tables: str, unused: Sequence[str] = ()
) -> DataFrame:
    """Run ``job`` on the unprocessed rows of ``tables`` and return its result.

    Directory tables are streamed in place, and later calls pick up newly added files. A single-file
    table cannot be appended to or streamed incrementally, so its rows are first split into staged
    batches, dropping the ``unused`` columns. The job then stops after each batch and resumes from
    its checkpoint for the next.
    """
    spark, streams, landing_dirs = job.spark, [], []
    for table in tables:
        path = table_path(data_dir, table)
        if Folder(spark, path).is_folder():
            n_files = Folder(spark, path).count_files()
            files_per_batch = min(
                math.ceil(n_files / MIN_BATCHES) or 1, MAX_FILES_PER_BATCH
            )
            streams.append(
                read_stream(spark, table, path, maxFilesPerTrigger=files_per_batch)
            )
        else:
            landing_dir = f"{job.path}/landing/{table}"
            _split_into_landing_files(spark, data_dir, table, unused, landing_dir)
            landing_dirs.append(landing_dir)
            streams.append(
                read_stream(
                    spark, table, f"{landing_dir}/landed", recursiveFileLookup=True
                )
            )

    for batch_index in range(MIN_BATCHES if landing_dirs else 1):
        for landing_dir in landing_dirs:
            staged_batch = Folder(
                spark, f"{landing_dir}/waiting/delivery={batch_index}"
            )
            if staged_batch.exists():
                staged_batch.move_to(f"{landing_dir}/landed/{batch_index}")
        job.start(*streams).awaitTermination()
    return job.result()


def _split_into_landing_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    unused: Sequence[str],
    landing_dir: str,
) -> None:
    if not is_complete(spark, f"{landing_dir}/waiting"):
        df = read_table(spark, data_dir, table).drop(*unused)
        repartitioned_df = df.repartition(spark.sparkContext.defaultParallelism)
        batched_df = repartitioned_df.withColumn(
            "delivery", monotonically_increasing_id() % MIN_BATCHES
        )
        write_table(batched_df, f"{landing_dir}/waiting", partition_by=["delivery"])
        mark_complete(spark, f"{landing_dir}/waiting")
    Folder(spark, f"{landing_dir}/landed").create()
