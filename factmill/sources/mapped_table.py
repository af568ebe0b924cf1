"""A memory-mapped lookup table for data that is too large to broadcast to executors.

Maps 64-bit keys to non-negative integers. Tasks write sorted shards to shared storage, and other
tasks memory-map them. The data never passes through the driver and uses no heap; each machine
holds a single copy of only the pages in use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from factmill.sources.storage import create_scratch_dir
from factmill.sources.task_files import TaskFolder

MAPPED_LIMIT_CONF_KEY = "spark.factmill.mappedBytes"
_DEFAULT_MAPPED_LIMIT = 16 << 30
# Upper bound per key-value pair. Each shard stores its values in the smallest dtype that fits.
_ENTRY_BYTES = 16
_ENTRIES_PER_SHARD = 4_000_000


@dataclass(frozen=True)
class MappedTable:
    """Lookup table sharded by ``key % n_shards``. ``files`` maps non-empty shards to file names."""

    folder: TaskFolder
    n_shards: int
    files: dict[int, str]

    @staticmethod
    def fits(spark: SparkSession, n_entries: int) -> bool:
        """Return whether a table of this size is under the per-executor memory-map limit."""
        max_bytes = int(
            spark.conf.get(MAPPED_LIMIT_CONF_KEY, str(_DEFAULT_MAPPED_LIMIT))
        )
        return n_entries * _ENTRY_BYTES < max_bytes

    @classmethod
    def build(
        cls, df: DataFrame, n_entries: int, entries_per_shard: int = _ENTRIES_PER_SHARD
    ) -> MappedTable | None:
        """Build a table from ``n_entries`` rows with a unique ``key`` and non-negative ``value``.

        Return None if it exceeds the size limit or tasks cannot access the scratch directory.
        """
        spark = df.sparkSession
        folder = cls.fits(spark, n_entries) and TaskFolder.of(
            spark, create_scratch_dir(spark, "mapped")
        )
        if not folder:
            return None
        # An odd shard count also distributes keys that differ only in their high bits.
        n_shards = n_entries // entries_per_shard | 1

        def write_shard(shard: pa.Table) -> pa.Table:
            keys = shard["key"].to_numpy()
            values = shard["value"].to_numpy()
            order = np.argsort(keys)
            min_dtype = np.min_scalar_type(values.max())
            batch = pa.record_batch(
                {"key": keys[order], "value": values[order].astype(min_dtype)}
            )
            with pa.ipc.new_file(
                sink := pa.BufferOutputStream(), batch.schema
            ) as writer:
                writer.write_batch(batch)
            file_name = folder.add(sink.getvalue(), ".arrow")
            return pa.table({"shard": shard["shard"][:1], "name": [file_name]})

        sharded_df = df.select(
            "key", "value", pmod("key", lit(n_shards)).alias("shard")
        )
        files_df = sharded_df.groupBy("shard").applyInArrow(
            write_shard, "shard long, name string"
        )
        return cls(folder, n_shards, dict(files_df.collect()))

    def open(self, default: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized lookup function for use in a task. Missing keys get ``default``."""

        @cache
        def load_shard(shard_id: int) -> list[np.ndarray]:
            batch = pa.ipc.open_file(
                self.folder.memory_map(self.files[shard_id])
            ).get_batch(0)
            return [column.to_numpy() for column in batch.columns]

        def look_up(keys: np.ndarray) -> np.ndarray:
            result = np.full(len(keys), default, np.int64)
            shard_ids = keys % self.n_shards
            order = np.lexsort((keys, shard_ids))
            unique_shard_ids, offsets = np.unique(shard_ids[order], return_index=True)
            for shard_id, idx in zip(
                unique_shard_ids.tolist(), np.split(order, offsets[1:])
            ):
                if shard_id in self.files:
                    shard_keys, shard_values = load_shard(shard_id)
                    pos = np.minimum(
                        np.searchsorted(shard_keys, keys[idx]), len(shard_keys) - 1
                    )
                    is_match = shard_keys[pos] == keys[idx]
                    result[idx[is_match]] = shard_values[pos[is_match]]
            return result

        return look_up
