"""Streaming jobs that process incoming model replies and ground truth files."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when, window

from factmill.functions.measures import safe_divide
from factmill.functions.values import VALUE_COLUMNS
from factmill.operators import truth
from factmill.operators.replies import parse_replies
from factmill.operators.scoring import judge
from factmill.settings import MatchThresholds
from factmill.sources.schemas import RUN_TASK_KEY
from factmill.sources.storage import materialize
from factmill.sources.versioned import deduplicate_by_key
from factmill.streaming.job import DEFAULT_SHARDS, StreamJob, batch_id_column, cached

_FAILED = "extraction_failed"


class RunAccuracyJob(StreamJob):
    """Maintain the current verdict per task in ``verdicts`` and accuracy per run in ``runs``.

    A successful retry or a late-arriving earlier attempt replaces a task's verdict, and each batch
    applies the delta to the run totals. The state tracks the batches in which a task was first seen
    and first answered, so new tasks, retries and duplicates need no verdict lookup. Only an answer
    that supersedes another needs one, which scans its shard of the commits since the first answer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        expected: DataFrame,
        variables: DataFrame,
        bounds: MatchThresholds = MatchThresholds(),
        n_shards: int = DEFAULT_SHARDS,
    ) -> None:
        super().__init__(spark, path)
        self._expected = materialize(expected, "ground-truth")
        self._variables = variables
        self._bounds = bounds
        self._verdicts = self._table(
            "verdicts",
            "run_id long, doc_id long, obs_year int, variable string, is_match boolean, "
            "error string, first_seen long, first_answered long",
            RUN_TASK_KEY,
            self._shard_by(["run_id", "doc_id"], n_shards),
        )
        self._runs = self._table(
            "runs",
            "run_id long, total long, matches long, n_failed long, accuracy double",
            ["run_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        failed = col("status") == "failed"
        reply = struct(
            failed.alias("failed"), "attempt", "reply_id", "arrival", *VALUE_COLUMNS
        )
        return (
            parse_replies(stream_df)
            .withColumn("arrival", batch_id_column())
            .groupBy(*RUN_TASK_KEY)
            .agg(
                F.min(reply).alias("deciding"),
                F.min("arrival").alias("first_seen"),
                F.min(when(~failed, col("arrival"))).alias("first_answered"),
            )
            .select(*RUN_TASK_KEY, "deciding.*", "first_seen", "first_answered")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new_answer = (col("arrival") == batch_id) & ~col("failed")
        changed_df = batch_df.filter((col("first_seen") == batch_id) | is_new_answer)
        scored_df = judge(changed_df, self._expected, self._variables, self._bounds)
        self._verdicts.commit(scored_df, batch_id)
        updates_df = self._verdicts.rows([batch_id])
        superseded_df = self._replaced_by(updates_df, batch_id)
        prev_totals_df = self._runs.current(
            among=updates_df.select("run_id").distinct(), before=batch_id
        )

        def to_deltas(df: DataFrame, sign: int) -> DataFrame:
            conditions = lit(True), col("is_match"), col("error").eqNullSafe(_FAILED)
            return df.select(
                "run_id", *(sign * condition.cast("long") for condition in conditions)
            )

        count_cols = ["total", "matches", "n_failed"]
        counts_df = prev_totals_df.select("run_id", *count_cols).union(
            to_deltas(updates_df, 1)
        )
        totals_df = (
            counts_df.union(to_deltas(superseded_df, -1))
            .groupBy("run_id")
            .sum(*count_cols)
        )
        totals_df = totals_df.toDF("run_id", *count_cols).withColumn(
            "accuracy", safe_divide("matches", "total")
        )
        self._runs.commit(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self._runs.current()

    def _replaced_by(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the verdicts that the tasks in ``updates_df`` had before this batch."""
        existing_df = updates_df.filter(col("first_seen") < batch_id)
        first_answered = col("first_answered")
        prev_failures_df = existing_df.filter(first_answered == batch_id).withColumns(
            {"is_match": lit(False), "error": lit(_FAILED)}
        )
        ranges_df = existing_df.filter(first_answered < batch_id).select(
            *RUN_TASK_KEY,
            first_answered.alias("first"),
            lit(batch_id - 1).alias("last"),
        )
        superseded_df = deduplicate_by_key(
            self._verdicts.history_of(ranges_df), RUN_TASK_KEY, ["version"]
        )
        return prev_failures_df.unionByName(superseded_df.drop("version"))


class CallMetricsJob(StreamJob):
    """Aggregate calls, retries, errors and latency per model and UTC hour into ``hours``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._hours = self._table(
            "hours",
            "model string, window_start timestamp, n_calls long, n_retries long, "
            "n_rate_limited long, n_other_errors long, mean_latency_ms double",
            ["model", "window_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = col("http_status")
        is_ok = status.eqNullSafe(HTTPStatus.OK.value)
        is_rate_limited = status.eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value)
        return (
            stream_df.select(
                "reply_id", "model", "sent_at", "attempt", "http_status", "latency_ms"
            )
            .dropDuplicates(["reply_id"])
            .groupBy("model", window("sent_at", "1 hour"))
            .agg(
                count("*").alias("n_calls"),
                count_if(col("attempt") > 1).alias("n_retries"),
                count_if(is_rate_limited).alias("n_rate_limited"),
                count_if(~is_ok & ~is_rate_limited).alias("n_other_errors"),
                avg("latency_ms").alias("mean_latency_ms"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.current()


class GroundTruthJob(StreamJob):
    """Upsert each document's latest valid file to ``files``; invalid ones go to ``rejected_files``.

    Each file is stored as one row, so replacing it also deletes values missing from the new file.
    """

    _FILE = "file_id long, doc_id long, saved_at timestamp"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        parsed_schema = f"{self._FILE}, entries {truth.ENTRIES_TYPE}"
        self._files = self._table("files", parsed_schema, ["doc_id"])
        self.rejected = self._table("rejected_files", f"{self._FILE}, problem string")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return truth.parse_files(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._files.merge(
                truth.usable_files(batch_df), truth.FILE_PRECEDENCE, batch_id
            )
            self.rejected.commit(truth.unusable_files(batch_df), batch_id)

    def result(self) -> DataFrame:
        return truth.flatten_files(self._files.current())
