"""Streaming jobs that process incoming passages and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, pmod

from factmill.functions.measures import idf, to_fixed_point
from factmill.operators.index import PassageIndex
from factmill.operators.similarity import best_passages
from factmill.operators.terms import TermModel, distinct_terms_with_sentinel
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import (
    is_complete,
    mark_complete,
    read_manifest,
    write_manifest,
    write_table,
)
from factmill.streaming.job import StreamJob, cached


def _load_or_fit_model(passages: DataFrame, path: str) -> TermModel:
    """Load the term model from ``path``, or fit and save it on the job's first run."""
    if is_complete(passages.sparkSession, path):
        return TermModel.load(passages.sparkSession, path)
    model = TermModel.fit(passages, path=path)
    mark_complete(passages.sparkSession, path)
    return model


class TermStatisticsJob(StreamJob):
    """Maintains each term's passage count and its first and last year in ``terms``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._terms = self._table(
            "terms", "term string, df long, first_year int, last_year int", ["term"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        terms = stream.select(
            "year", explode(distinct_terms_with_sentinel("text")).alias("term")
        )
        return terms.groupBy("term").agg(
            count("*").alias("df"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._terms.commit(batch, batch_id)

    def result(self) -> DataFrame:
        """Return term statistics. ``idf`` is computed on read, as every new passage changes it."""
        term_stats = self._terms.current()
        is_total = col("term").isNull()
        n_passages = term_stats.filter(is_total).agg(F.max("df")).scalar()
        return term_stats.filter(~is_total).withColumn(
            "idf", idf(col("df"), n_passages)
        )


class QuestionAnsweringJob(StreamJob):
    """Appends each question's top passage, scored with corpus-wide weights, to ``answers``.

    Passage vectors are written once, sharded by ``doc_id``, so each batch reads only the
    partitions containing the documents that its questions refer to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        passages: DataFrame,
        rows_per_shard: int = 1_000_000,
    ) -> None:
        super().__init__(spark, path)
        self._model = _load_or_fit_model(passages, f"{path}/term_model")
        vectors = self._model.vectors(
            passages.select(*PASSAGE_KEY, "text"), PASSAGE_KEY
        )
        saved_n_shards = read_manifest(spark, path).get("shards")
        n_shards = saved_n_shards or 1 + self._model.n_passages // rows_per_shard
        self._shard = pmod(F.hash("doc_id"), lit(n_shards))
        sharded = vectors.withColumn("shard", self._shard)
        if saved_n_shards is None:
            rebalanced = sharded.hint("rebalance", "shard") if n_shards > 1 else sharded
            write_table(rebalanced, f"{path}/vectors", partition_by=["shard"])
            write_manifest(spark, path, {"shards": n_shards})
        self._vectors = spark.read.schema(sharded.schema).parquet(f"{path}/vectors")
        self._answers = self._table(
            "answers",
            "question_id long, doc_id long, n_hits long, chunk_id long, score double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.drop("top_k", "asked_at").dropDuplicates(["question_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            shards = batch.agg(collect_set(self._shard)).first()[0]
            corpus = self._vectors.filter(col("shard").isin(shards)).drop("shard")
            self._answers.commit(best_passages(batch, self._model, corpus), batch_id)

    def result(self) -> DataFrame:
        return self._answers.rows()


class SearchAlertsJob(StreamJob):
    """Appends incoming passages that score at least ``min_score`` for a saved search to ``alerts``.

    The term model is fitted once on ``baseline``, so an alert never depends on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        baseline: DataFrame,
        searches: DataFrame,
        min_score: float = 0.2,
    ) -> None:
        super().__init__(spark, path)
        self._model = _load_or_fit_model(baseline, f"{path}/term_model")
        self._searches = searches.drop("top_k")
        self._min_score = min_score
        self._alerts = self._table(
            "alerts", "search_id long, doc_id long, chunk_id long, score double"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scores = PassageIndex.under(self._model, batch).scores(
            self._searches, ["search_id"]
        )
        meets_threshold = to_fixed_point("score") >= to_fixed_point(
            lit(self._min_score)
        )
        self._alerts.commit(scores.filter(meets_threshold), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.rows()
