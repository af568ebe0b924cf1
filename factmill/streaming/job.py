"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from factmill.sources.storage import read_manifest, write_manifest
from factmill.sources.versioned import VersionedTable

# Default shard count for tables that a job uses for row lookups.
DEFAULT_SHARDS = 16


def batch_id_column() -> Column:
    """Return a column with each row's micro-batch id, which is stable across batch retries.

    Aggregated into the state, it identifies what a batch changed and which commits hold the rest.
    """

    @arrow_udf("long")
    def batch_id(rows: pa.Array) -> pa.Array:
        current_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(pa.scalar(current_id, pa.int64()), len(rows))

    return batch_id(lit(0))


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for the duration of the block to avoid recomputing it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``path``.

    Each micro-batch commits only its changed rows, versioned by batch id. Spark retries
    interrupted batches and duplicate commits are ignored, which gives exactly-once semantics.
    No job sets a watermark: rows can arrive days late and must still be processed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. By default, ``trigger`` is ``availableNow``."""
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.store)
            .start()
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including stateful ones."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the changes from one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        shard: Column | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{name}", schema, key, shard=shard
        )

    def _shard_by(self, columns: Sequence[str], n_shards: int) -> Column:
        """Return a hash-based shard id column. The shard count is fixed on the job's first run."""
        saved_n_shards = read_manifest(self.spark, self.path).get("shards")
        if saved_n_shards is None:
            write_manifest(self.spark, self.path, {"shards": n_shards})
        return pmod(F.hash(*columns), lit(saved_n_shards or n_shards))
