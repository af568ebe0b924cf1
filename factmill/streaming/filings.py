"""Streaming jobs that process incoming filings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from factmill.functions.filings import entity
from factmill.operators.chunking import chunk
from factmill.operators.documents import (
    assemble_filings,
    first_in_reading_order,
    with_filing_keys,
    unusable_filings,
)
from factmill.operators.rules import anchor_sentences, explode_year_pairs
from factmill.operators.skew import salted_join
from factmill.settings import DEFAULT_YEAR, ChunkingSettings
from factmill.sources.schemas import COMPANY_YEAR_KEY, SECTIONS
from factmill.streaming.job import DEFAULT_SHARDS, StreamJob, batch_id_column, cached


class FilingChunksJob(StreamJob):
    """Appends chunks of valid filings to ``chunks`` and invalid filings to ``rejected_filings``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        chunking: ChunkingSettings = ChunkingSettings(),
    ) -> None:
        super().__init__(spark, path)
        self._chunking = chunking
        self._chunks = self._table(
            "chunks",
            "doc_id long, chunk_id long, entity string, doc_year int, text string, char_start long",
        )
        self.rejected = self._table(
            "rejected_filings",
            "doc_id long, cik string, year string, file_name string, problem string",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_filings = assemble_filings(batch).filter(col("problem").isNull())
        self._chunks.commit(chunk(valid_filings, self._chunking), batch_id)
        # Every valid filing has a chunk 0, so an anti join finds the rest without the section text.
        first_chunks = self._chunks.rows([batch_id]).filter(col("chunk_id") == 0)
        without_text = batch.withColumns(dict.fromkeys(SECTIONS, lit("")))
        rejected = unusable_filings(
            without_text.join(first_chunks, "doc_id", "left_anti")
        )
        self.rejected.commit(rejected, batch_id)

    def result(self) -> DataFrame:
        return self._chunks.rows()


class FilingRegistryJob(StreamJob):
    """Maintains the first filing and the filing count per company and year in ``register``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._register = self._table(
            "register",
            "entity string, doc_year int, doc_id long, split string, file_name string, "
            "n_filings long, last_landed_at timestamp",
            COMPANY_YEAR_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            with_filing_keys(stream)
            .filter(col("doc_year").isNotNull())
            .groupBy(*COMPANY_YEAR_KEY)
            .agg(
                first_in_reading_order(struct("doc_id", "split", "file_name")).alias(
                    "first"
                ),
                count("*").alias("n_filings"),
                F.max("landed_at").alias("last_landed_at"),
            )
            .select("*", "first.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._register.commit(batch, batch_id)

    def result(self) -> DataFrame:
        return self._register.current()


class LatestFactsJob(StreamJob):
    """Upserts each company's most recently filed ``facts``; amendments supersede originals."""

    _KEY = ["entity", "variable", "obs_year"]

    def __init__(self, spark: SparkSession, path: str, specs: DataFrame) -> None:
        super().__init__(spark, path)
        self._specs = specs
        self._facts = self._table(
            "facts",
            "entity string, variable string, obs_year int, value_num double, doc_id long, "
            "doc_year int",
            self._KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_filings = assemble_filings(stream).filter(
            col("problem").isNull() & (col("entity") != "")
        )
        texts = valid_filings.select("doc_id", *COMPANY_YEAR_KEY, "landed_at", "text")
        fact = struct(col("millions").alias("value_num"), "doc_id", "doc_year")
        precedence_key = struct(
            "doc_year", "landed_at", "doc_id", -col("sentence_no"), -col("pair_no")
        )
        return (
            explode_year_pairs(anchor_sentences(texts, self._specs))
            .groupBy(*self._KEY)
            .agg(max_by(fact, precedence_key).alias("fact"))
            .select(*self._KEY, "fact.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._facts.commit(batch, batch_id)

    def result(self) -> DataFrame:
        return self._facts.current()


class RequestMatchingJob(StreamJob):
    """Matches streams of run requests and filings. A request expires after ``max_wait``.

    Only the earliest filing per company and year can fulfil a request, so no other filing is kept
    in state, and new requests are resolved against it. Outcomes are provisional: a late-arriving
    filing can update them. To allow this, requests are stored in a table sharded by company and
    year. The state tracks which commits contain them, and they are read back only when a new
    earliest filing can fulfil one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_wait: timedelta = timedelta(days=7),
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(spark, path)
        self._patience_micros = max_wait // timedelta(microseconds=1)
        shard = self._shard_by(COMPANY_YEAR_KEY, n_shards)
        self._requests = self._table(
            "requests",
            "request_id long, entity string, doc_year int, requested_at timestamp",
            shard=shard,
        )
        self._outcomes = self._table(
            "outcomes",
            "request_id long, status string, doc_id long, wait_seconds long",
            ["request_id"],
        )

    def transform(self, requests: DataFrame, filings: DataFrame) -> DataFrame:
        keyed_requests = requests.select(
            "request_id",
            entity().alias("entity"),
            coalesce("year", lit(DEFAULT_YEAR)).alias("doc_year"),
            "requested_at",
        )
        keyed_filings = with_filing_keys(filings).filter(col("doc_year").isNotNull())
        filing = when(isnotnull("doc_id"), struct("landed_at", "doc_id", "arrival"))
        company_state = (
            keyed_filings.select(*COMPANY_YEAR_KEY, "doc_id", "landed_at")
            .unionByName(keyed_requests, allowMissingColumns=True)
            .withColumn("arrival", batch_id_column())
            .withColumn("asked_in", when(isnotnull("request_id"), col("arrival")))
            .groupBy(*COMPANY_YEAR_KEY)
            .agg(
                F.min(filing).alias("earliest"),
                F.min("asked_in").alias("first"),
                F.max("asked_in").alias("last"),
                F.max("requested_at").alias("requested_at"),
            )
            .select(*COMPANY_YEAR_KEY, "earliest.*", "first", "last", "requested_at")
        )
        return company_state.unionByName(keyed_requests, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_request = col("request_id").isNotNull()
        with cached(batch):
            self._requests.commit(batch.filter(is_request), batch_id)
            company_state = batch.filter(~is_request)
            affected_requests = self._revived_by(company_state, batch_id)
            pending_requests = self._requests.rows([batch_id]).unionByName(
                affected_requests
            )
            self._outcomes.commit(
                self._decide(pending_requests, company_state), batch_id
            )

    def _revived_by(self, company_state: DataFrame, batch_id: int) -> DataFrame:
        """Return requests from earlier batches whose outcome a filing in this batch may change."""
        is_new_match = (col("arrival") == batch_id) & (
            _wait_micros() <= self._patience_micros
        )
        batch_ranges = company_state.filter(
            is_new_match & (col("first") < batch_id)
        ).select(
            *COMPANY_YEAR_KEY, "first", least("last", lit(batch_id - 1)).alias("last")
        )
        return self._requests.history_of(batch_ranges).drop("version")

    def _decide(self, requests: DataFrame, company_state: DataFrame) -> DataFrame:
        wait = _wait_micros()
        is_fulfilled = wait <= self._patience_micros
        status = (
            when(wait <= 0, "ready").when(is_fulfilled, "waited").otherwise("expired")
        )
        earliest = company_state.select(*COMPANY_YEAR_KEY, "doc_id", "landed_at")
        return salted_join(
            requests, earliest, COMPANY_YEAR_KEY, ["request_id"], "left"
        ).select(
            "request_id",
            status.alias("status"),
            when(is_fulfilled, col("doc_id")).alias("doc_id"),
            when(is_fulfilled, floor(greatest(wait, lit(0)) / 1e6)).alias(
                "wait_seconds"
            ),
        )

    def result(self) -> DataFrame:
        return self._outcomes.current()


def _wait_micros() -> Column:
    return unix_micros("landed_at") - unix_micros("requested_at")
