"""A Parquet table with versioned commits, for jobs that must recover from a restart.

A commit writes only the changed rows to ``version=<n>/attempt=<m>`` and becomes visible once that
directory is marked complete. Readers use the first complete attempt of each version, so commits
are atomic and idempotent, and files are never overwritten.
Only one writer at a time is supported.

Keyed tables periodically snapshot their current rows, and any table is snapshotted after a long
series of batch commits. Reads scan only the latest snapshot and subsequent commits, regardless of
history length. A table can also be sharded by some columns, so that lookups on a few of their
values scan only the matching shards.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from factmill.operators.sizing import broadcast_if_small
from factmill.sources.storage import COMPLETE_MARKER, Folder, mark_complete

_LOG = logging.getLogger(__name__)
_COMPLETE = re.compile(rf"(.*/version=(\d+)/attempt=\d+)/{COMPLETE_MARKER}")
_VERSIONS_PER_SNAPSHOT = 50
_AFTER_ALL = 2**63


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's row with the highest ``order_by``. Map-side aggregation limits key skew."""
    value_cols = [name for name in df.columns if name not in key]
    top_row = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    return df.groupBy(*key).agg(top_row).select(*key, "winner.*").select(*df.columns)


class VersionedTable:
    """Append with ``commit`` and read with ``rows``, or upsert and read with ``current``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        versions_per_snapshot: int = _VERSIONS_PER_SNAPSHOT,
        shard: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._shard = shard
        self._sharding = {} if shard is None else {"shard": shard}
        self._stored_schema = f"{schema}, version long" + ", shard int" * len(
            self._sharding
        )
        self._partition_by = [*partition_by, *self._sharding]
        self._versions_per_snapshot = versions_per_snapshot

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders())

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df`` as ``version``. The default, the next version, requires listing them all.

        ``audit`` is called with the written rows. If it raises, the commit never becomes visible.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self._write(df, version, audit)
        if self.key and version > 0 and version % self._versions_per_snapshot == 0:
            self._snapshots.commit(self.current(), max(self.versions()))

    def commit_each(self, batches: Iterable[DataFrame], next_version: int) -> None:
        """Commit each batch as a separate version, at a cost independent of earlier commits.

        If enough commits have accumulated since the last snapshot, a new one compacts small files.
        """
        version = next_version - 1
        for version, df in enumerate(batches, next_version):
            self._write(df, version)
        if (
            version - max(self._snapshots.versions(), default=-1)
            >= self._versions_per_snapshot
        ):
            df = self.current() if self.key else self.rows().hint("rebalance")
            self._snapshots.commit(df, version)

    def merge(
        self, df: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``df``: insert new keys and replace existing rows with a lower ``order_by``."""
        source_df = deduplicate_by_key(df.select(*self.columns), self.key, order_by)
        if self.versions():
            target_df = self._since_snapshot().alias("stored")
            key_match = [
                col(f"stored.{name}") == col(f"offered.{name}") for name in self.key
            ]
            target_rank, source_rank = (
                struct(*(f"{alias}.{name}" for name in order_by))
                for alias in ("stored", "offered")
            )
            source_df = source_df.alias("offered").join(
                target_df, [*key_match, target_rank >= source_rank], "left_anti"
            )
        self.commit(source_df, version)

    def history(
        self,
        versions: Collection[int] | None = None,
        shards: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the rows of the given commits (default: all) with their commit ``version``."""
        df = self._read(versions)
        if shards is not None:
            df = df.filter(col("shard").isin(shards))
        return df.select(*self.columns, "version")

    def history_of(self, ranges_df: DataFrame) -> DataFrame:
        """Return the ``history`` of the keys in ``ranges_df``, pruned by known version ranges.

        Each key has the ``first`` and ``last`` version that may contain its rows, and only that
        key's shard is scanned in those commits. The table must be sharded.
        """
        shard_ranges_df = ranges_df.select(
            self._shard.alias("shard"), "first", "last"
        ).distinct()
        partitions_df = shard_ranges_df.withColumn(
            "version", explode(sequence("first", "last"))
        )
        shards_by_version = dict(
            partitions_df.groupBy("version").agg(collect_set("shard")).collect()
        )
        partitions = [
            f"{v}/{shard}"
            for v, shards in shards_by_version.items()
            for shard in shards
        ]
        df = self._read(shards_by_version).filter(
            concat_ws("/", "version", "shard").isin(partitions)
        )
        keys_df = ranges_df.drop("first", "last") if shards_by_version else None
        return _semi_join(df.select(*self.columns, "version"), keys_df)

    def rows(
        self, versions: Collection[int] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of the given commits (default: all), semi-joined to ``among`` if set."""
        shards = self._shards_of(among)
        if versions is None and not self.key:
            return _semi_join(self._since_snapshot(shards=shards), among).drop(
                "version"
            )
        return _semi_join(self.history(versions, shards), among).drop("version")

    def current(
        self, among: DataFrame | None = None, before: int = _AFTER_ALL
    ) -> DataFrame:
        """Return the latest committed row per key, limited to keys matching ``among`` if set.

        Only commits with a version lower than ``before`` are included.
        """
        history_df = _semi_join(
            self._since_snapshot(before, self._shards_of(among)), among
        )
        return deduplicate_by_key(history_df, self.key, ["version"]).drop("version")

    @cached_property
    def _snapshots(self) -> VersionedTable:
        path = f"{self.path}_snapshots"
        return VersionedTable(self.spark, path, self.schema, shard=self._shard)

    def _read(self, versions: Collection[int] | None) -> DataFrame:
        commit_dirs = [
            commit_dir
            for version, commit_dir in self._folders().items()
            if versions is None or version in versions
        ]
        if not commit_dirs:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*commit_dirs)

    def _write(
        self, df: DataFrame, version: int, audit: Callable | None = None
    ) -> None:
        attempt = len(
            Folder(self.spark, self.path).glob(f"version={version}/attempt=*")
        )
        commit_dir = f"{self.path}/version={version}/attempt={attempt:06d}"
        df = df.select(*self.columns)
        if self._sharding:
            df = df.withColumns(self._sharding).hint("rebalance", "shard")
        df.write.partitionBy(*self._partition_by).parquet(commit_dir)
        if audit is not None:
            audit(self.spark.read.schema(self.schema).parquet(commit_dir))
        mark_complete(self.spark, commit_dir)
        _LOG.info("committed version %d of %s", version, self.path)

    def _shards_of(self, among: DataFrame | None) -> list[int] | None:
        if among is None or self._shard is None:
            return None
        return among.agg(collect_set(self._shard)).first()[0]

    def _since_snapshot(
        self, before: int = _AFTER_ALL, shards: Collection[int] | None = None
    ) -> DataFrame:
        last_snapshot = max(
            (v for v in self._snapshots.versions() if v < before), default=-1
        )
        delta_df = self.history(range(last_snapshot + 1, before), shards)
        return (
            delta_df
            if last_snapshot < 0
            else self._snapshots.history([last_snapshot], shards).union(delta_df)
        )

    def _folders(self) -> dict[int, str]:
        markers = Folder(self.spark, self.path).glob(
            f"version=*/attempt=*/{COMPLETE_MARKER}"
        )
        commit_dirs: dict[int, str] = {}
        for marker in sorted(markers):
            commit_dir, version = _COMPLETE.fullmatch(marker).groups()
            commit_dirs.setdefault(int(version), commit_dir)
        return commit_dirs


def _semi_join(df: DataFrame, among: DataFrame | None) -> DataFrame:
    if among is None:
        return df
    return df.join(broadcast_if_small(among), among.columns, "left_semi").select(
        *df.columns
    )
