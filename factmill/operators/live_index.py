"""A persistent passage index that supports incremental upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline_outer, lit, sqrt, when

from factmill.operators.index import IndexNotBuilt, PassageIndex
from factmill.operators.sizing import partition_by, union
from factmill.operators.terms import (
    TermModel,
    count_terms,
    explode_terms,
    term_statistics,
)
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.versioned import VersionedTable

_ENTRIES_SCHEMA = (
    "doc_id long, chunk_id long, year int, terms array<struct<term: string, tf: int>>, "
    "retracts long"
)
_STATISTICS_SCHEMA = "term string, df long, n_occurrences long"
_NORMS_SCHEMA = "doc_id long, chunk_id long, n_terms int, norm double"


class LiveIndex:
    """An index that stores raw term counts, which never go stale, and derives weights from them.

    Each change is a single commit of new entries and retractions. A retraction is a copy of the
    removed entry, tagged with the version that wrote it. Term statistics can therefore be updated
    from just the commits since the last ``refresh``. Every method is safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._entries = VersionedTable(spark, f"{path}/entries", _ENTRIES_SCHEMA)
        self._statistics = VersionedTable(spark, f"{path}/terms", _STATISTICS_SCHEMA)
        self._norms = VersionedTable(spark, f"{path}/norms", _NORMS_SCHEMA)

    def deliver(self, passages: DataFrame) -> None:
        """Upsert passages by key, without reading the text of any other passage."""
        new_entries = count_terms(passages.select(*PASSAGE_KEY, "year", "text"))
        self._entries.commit(union(new_entries, self._retractions(passages)))

    def withdraw(self, keys: DataFrame) -> None:
        """Delete the passages with these keys; unknown keys are ignored."""
        self._entries.commit(self._retractions(keys))

    def keys(self) -> DataFrame:
        """Return the key and ``year`` of every passage that has been added and not deleted."""
        return self._live().select(*PASSAGE_KEY, "year")

    def refresh(self) -> None:
        """Update term statistics and norms, making committed changes visible to readers."""
        latest_version = max(self._entries.versions(), default=None)
        if latest_version is None or latest_version in self._norms.versions():
            return
        if latest_version not in self._statistics.versions():
            self._statistics.commit(self._statistics_at(latest_version), latest_version)
        # Every weight depends on the passage count, so all norms must be recomputed.
        model = TermModel.of(self._statistics.rows([latest_version]))
        term_counts = self._live(latest_version).select(
            *PASSAGE_KEY, inline_outer("terms")
        )
        weight = coalesce(col("tf") * model.idf(), lit(0.0))
        norms = (
            model.with_df(term_counts)
            .groupBy(*PASSAGE_KEY)
            .agg(
                count("term").cast("int").alias("n_terms"),
                sqrt(F.sum(weight * weight)).alias("norm"),
            )
        )
        self._norms.commit(norms, latest_version)

    def norms(self) -> DataFrame:
        """Return ``n_terms`` and ``norm`` for every passage, as of the last refresh."""
        return self._norms.rows([self._refreshed()])

    def searchable(self) -> PassageIndex:
        """Return a searchable snapshot of the index as of the last refresh."""
        version = self._refreshed()
        model = TermModel.of(self._statistics.rows([version]))
        entries = partition_by(self._live(version).drop("version"), *PASSAGE_KEY)
        return PassageIndex(
            model, model.weigh(explode_terms(entries), PASSAGE_KEY).drop("df")
        )

    def _refreshed(self) -> int:
        versions = self._norms.versions()
        if not versions:
            raise IndexNotBuilt(f"the index at {self._path} has never been refreshed")
        return versions[-1]

    def _live(self, version: int | None = None) -> DataFrame:
        history = self._entries.history(None if version is None else range(version + 1))
        retracted = history.select(
            *PASSAGE_KEY, col("retracts").alias("version")
        ).dropna()
        entries = history.filter(col("retracts").isNull()).drop("retracts")
        return entries.join(retracted, [*PASSAGE_KEY, "version"], "left_anti")

    def _retractions(self, keys: DataFrame) -> DataFrame:
        removed = self._live().join(keys.select(*PASSAGE_KEY), PASSAGE_KEY, "left_semi")
        return removed.withColumnRenamed("version", "retracts")

    def _statistics_at(self, version: int) -> DataFrame:
        previous_version = max(self._statistics.versions(), default=-1)
        changes = self._entries.rows(range(previous_version + 1, version + 1))
        sign = when(col("retracts").isNull(), 1).otherwise(-1)
        return (
            term_statistics(changes, sign)
            .unionByName(self._statistics.rows([previous_version]))
            .groupBy("term")
            .agg(F.sum("df").alias("df"), F.sum("n_occurrences").alias("n_occurrences"))
            .filter(col("df") > 0)
        )
