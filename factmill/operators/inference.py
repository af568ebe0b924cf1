"""LLM-based extraction using a caller-supplied model.

Model calls are slow and expensive, and Spark recomputes anything that is not persisted. Each reply
is therefore journaled on arrival, replies are committed to a table in batches, and downstream steps
read from that table. A reply is cached with a digest of its model, system message and prompt. It is
reused only for the same task, and only while that digest is unchanged.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factmill.functions.values import CODE_FENCE, VALUE_COLUMNS
from factmill.operators import replies
from factmill.operators.retrieval import TOPIC_KEY
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.tasks import (
    PROMPT_TEMPLATE_COLUMNS,
    explode_obs_years,
    with_prompts,
)
from factmill.session import limit_arrow_batch_size
from factmill.settings import CallPolicy
from factmill.sources.journal import Journal, Lanes
from factmill.sources.schemas import TASK_KEY
from factmill.sources.storage import (
    Folder,
    materialize,
    read_manifest,
    create_scratch_dir,
    write_manifest,
)
from factmill.sources.versioned import VersionedTable

# Takes a request (the task, ``system_msg``, ``prompt`` and ``attempt``) and returns the raw reply.
Client = Callable[[Mapping[str, Any]], "str | None"]

# Columns recording how a run handled each task.
COST_COLUMNS = ["action", "calls", "old_ids"]
_CALLS_SCHEMA = (
    "doc_id long, obs_year int, variable string, ids string, attempts int, content string, "
    "last_failure string, request_digest string"
)
# Maximum number of prompts a Spark task holds as Python objects at a time.
_PROMPTS_PER_BATCH = 256


@dataclass(frozen=True)
class Model:
    """A language model. ``connect`` runs once per Spark task and returns a client.

    Cached replies are reused only for the same ``name``. ``task_data`` optionally provides extra
    columns to include in the client's requests. It is joined to the tasks on ``task_key``.
    """

    name: str
    connect: Callable[[], Client]
    task_data: DataFrame | None = None
    task_key: Sequence[str] = tuple(TASK_KEY)


class RateLimited(Exception):
    """The service is rate limiting requests; wait ``seconds`` before retrying."""

    def __init__(self, seconds: float) -> None:
        super().__init__(seconds)
        self.seconds = seconds


class FatalModelError(Exception):
    """A non-retryable error, e.g. a bad API key. Aborts the job so no task exhausts its retries."""


class StaleReplies(Exception):
    """The model or settings changed, so every cached reply would have to be requested again."""


def table_digest(df: DataFrame) -> str:
    """Return a fingerprint of a DataFrame that is independent of row order."""
    return str(
        df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))).first()[0]
    )


def extract_by_model(
    tasks: DataFrame,
    contexts: DataFrame,
    variables: DataFrame,
    model: Model,
    path: str,
    policy: CallPolicy = CallPolicy(),
    context_recipe: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``attempts``, the parsed answer, ``tag``, context ``ids`` and ``error`` to each task.

    The latest reply per task is cached at ``path``. A task's ``action`` is 'new' if it has no
    cached reply, 'reused' if its model, system message and prompt match the cached reply, and
    'changed' otherwise. Only new and changed tasks are sent; ``calls`` counts their attempts.
    ``old_ids`` holds the previously stored context ids. A task that exhausts its retries gets an
    error without failing the job.

    ``context_recipe`` guards against an accidental, costly full rerun. It holds the settings that
    the contexts depend on. If it, the model or the prompt templates have changed since the first
    run, ``StaleReplies`` is raised and no requests are sent.
    """
    calls = VersionedTable(tasks.sparkSession, path, _CALLS_SCHEMA, TASK_KEY)
    journal = Journal(calls, [*TASK_KEY, "request_digest"], policy.journal_seconds)
    version = journal.recover(max(calls.versions(), default=-1) + 1)
    if context_recipe is not None:
        recipe = {
            "model": model.name,
            "wording": table_digest(variables.select(*PROMPT_TEMPLATE_COLUMNS)),
        }
        _claim(
            calls, recipe | dict(context_recipe), version == 0 or calls.rows().isEmpty()
        )

    contexts = contexts.select(*TOPIC_KEY, "ids", "context")
    is_reused = col("action") == "reused"
    if version == 0:
        planned = tasks.withColumns(
            {"action": lit("new"), "old_ids": lit(None).cast("string")}
        )
    else:
        contexts = materialize(contexts, "contexts")
        planned = _plan_task_actions(tasks, contexts, variables, model, calls)
        # A prompt that omits its context is still reused when the context changes, so update ids.
        id_updates = planned.where(is_reused & (col("ids") != col("old_ids")))
        if not id_updates.isEmpty():
            calls.commit(
                calls.current().drop("ids").join(id_updates, TASK_KEY), version
            )
            version += 1
    _run_pending_tasks(
        planned.where(~is_reused), contexts, variables, model, policy, journal, version
    )

    return (
        _answers(calls.current())
        .join(planned.drop("ids"), TASK_KEY)
        .join(broadcast_if_small(variables.select("variable", "tag")), "variable")
        .withColumn("calls", when(is_reused, 0).otherwise(col("attempts")))
        .select(
            *tasks.columns,
            "attempts",
            *replies.ANSWER_COLUMNS,
            "raw_value",
            "tag",
            "ids",
            "error",
            *COST_COLUMNS,
        )
    )


def refresh_by_model(
    contexts: DataFrame,
    variables: DataFrame,
    model: Model,
    path: str,
    policy: CallPolicy = CallPolicy(),
    years: Collection[int] | None = None,
) -> DataFrame:
    """Refresh and return the answer stored at ``path`` for each task in ``contexts``.

    Runs ``extract_by_model`` without the staleness check, so model or settings changes take effect.
    """
    contexts = materialize(contexts, "contexts")
    tasks = explode_obs_years(contexts, years).select(*TASK_KEY)
    answers = extract_by_model(tasks, contexts, variables, model, path, policy)
    return answers.select(*TASK_KEY, *COST_COLUMNS, "ids", *VALUE_COLUMNS, "error")


def _requests(tasks: DataFrame, variables: DataFrame, model: Model) -> DataFrame:
    digest = sha2(to_json(struct(lit(model.name), "system_msg", "prompt")), 256)
    return with_prompts(tasks, variables).withColumn("request_digest", digest)


def _plan_task_actions(
    tasks: DataFrame,
    contexts: DataFrame,
    variables: DataFrame,
    model: Model,
    calls: VersionedTable,
) -> DataFrame:
    """Add each task's ``ids``, ``action`` and ``old_ids``.

    Cached replies are joined first to avoid rendering prompts for tasks with no cached reply.
    """
    cached = (
        calls.current()
        .select(*TASK_KEY, "ids", "request_digest")
        .toDF(*TASK_KEY, "old_ids", "old")
    )
    action = when(isnull("old"), "new").when(
        col("old") == col("request_digest"), "reused"
    )
    requests = _requests(
        tasks.join(cached, TASK_KEY, "left").join(contexts, TOPIC_KEY), variables, model
    )
    planned = requests.withColumn("action", action.otherwise("changed")).drop("old")
    return materialize(
        planned.drop("system_msg", "prompt", "request_digest"), "planned-calls"
    )


def _run_pending_tasks(
    pending: DataFrame,
    contexts: DataFrame,
    variables: DataFrame,
    model: Model,
    policy: CallPolicy,
    journal: Journal,
    first_version: int,
) -> None:
    """Call the model for the ``pending`` tasks and commit the replies in batches."""
    pending = pending.select(*dict.fromkeys([*TASK_KEY, *model.task_key]))
    n_commits = math.ceil(pending.count() / policy.tasks_per_commit)
    if model.task_data is not None:
        pending = pending.join(model.task_data, list(model.task_key), "left")

    def iter_reply_batches() -> Iterator[DataFrame]:
        batches = zip(
            _split_into_batches(contexts, n_commits),
            _split_into_batches(pending, n_commits),
        )
        for version, batch_dfs in enumerate(batches, first_version):
            # Shuffle each context once, and expand it into its prompts only after the shuffle.
            context_batch, task_batch = (
                df.repartition(policy.max_in_flight, *TOPIC_KEY) for df in batch_dfs
            )
            requests = _requests(
                context_batch.join(task_batch.hint("merge"), TOPIC_KEY),
                variables,
                model,
            )
            with journal.lanes(version) as lanes:
                yield call_model(requests, model.connect, policy, lanes)

    journal.table.commit_each(iter_reply_batches(), first_version)


def _answers(calls: DataFrame) -> DataFrame:
    status = col("status")
    error = when(status == "failed", replies.RETRIES_EXHAUSTED).when(
        status != "ok", status
    )
    return replies.parse_replies(calls).withColumn("error", error)


def _claim(calls: VersionedTable, recipe: Mapping[str, str], is_empty: bool) -> None:
    """Store ``recipe`` if the reply table is empty; otherwise check it matches the stored one."""
    if is_empty:
        write_manifest(calls.spark, f"{calls.path}_recipe", recipe)
    stored_recipe = read_manifest(calls.spark, f"{calls.path}_recipe")
    changed_keys = sorted({name for name, _ in recipe.items() ^ stored_recipe.items()})
    if changed_keys:
        raise StaleReplies(
            f"{', '.join(changed_keys)} changed since the replies in {calls.path} were stored; "
            "use another output folder"
        )


def _split_into_batches(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split ``df`` into ``n_batches`` roughly equal batches that can be read independently."""
    if n_batches <= 1:
        yield from [df] * n_batches
        return
    spark = df.sparkSession
    path = f"{create_scratch_dir(df.sparkSession, 'instalments')}/rows"
    batched_df = df.withColumn("instalment", pmod(xxhash64(*TOPIC_KEY), lit(n_batches)))
    batched_df.hint("rebalance", "instalment").write.partitionBy("instalment").parquet(
        path
    )
    for batch_path in (
        f"{path}/instalment={batch_id}" for batch_id in range(n_batches)
    ):
        exists = Folder(spark, batch_path).exists()
        yield (
            spark.read.schema(df.schema).parquet(batch_path) if exists else df.limit(0)
        )


def call_model(
    prompts: DataFrame,
    connect: Callable[[], Client],
    policy: CallPolicy,
    lanes: Lanes = Lanes(),
) -> DataFrame:
    """Send each prompt, retrying until the reply is valid JSON or retries are exhausted.

    Callers should persist the result immediately. Each partition makes one call at a time, so the
    partition count bounds concurrency. If Spark recomputes a partition, replies already in its
    journal lane are not requested again.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CALLS_SCHEMA))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = _rate_limit_client(connect(), policy)
        output_columns = schema.names
        # int() rejects NaN and Infinity, which Python's parser accepts but are not valid JSON.
        decoder = json.JSONDecoder(parse_constant=int)

        def send_request(request: dict[str, Any]) -> dict[str, Any]:
            result = _call_with_retries(client, request, policy, decoder)
            return {name: request.get(name) for name in output_columns} | result

        with lanes.remembering(send_request) as get_reply:
            for batch in batches:
                for sub_batch in pa.table(batch).to_batches(_PROMPTS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        list(map(get_reply, _to_records(sub_batch))), schema
                    )

    limit_arrow_batch_size(prompts.sparkSession)
    return prompts.coalesce(policy.max_in_flight).mapInArrow(
        process_partition, _CALLS_SCHEMA
    )


def _to_records(batch: pa.RecordBatch) -> list[dict[str, Any]]:
    """Like ``batch.to_pylist()``, but avoids creating an Arrow scalar per string and number."""

    def column_to_list(column: pa.Array) -> list[Any]:
        if column.type == pa.list_(pa.string()):
            lists = column.to_numpy(zero_copy_only=False)
            return [None if items is None else items.tolist() for items in lists]
        if (
            column.type == pa.string()
            or pa.types.is_integer(column.type)
            and not column.null_count
        ):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    names = batch.schema.names
    return [dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns))]


def _call_with_retries(
    client: Client,
    request: dict[str, Any],
    policy: CallPolicy,
    decoder: json.JSONDecoder,
) -> dict[str, Any]:
    last_failure = None
    for attempt in range(1, policy.max_attempts + 1):
        content = None
        backoff_seconds = attempt * policy.wait_seconds
        try:
            content = _sanitize_reply(client(request | {"attempt": attempt}))
            _require_json(content, decoder)
            break
        except FatalModelError:
            raise
        except RateLimited as rate_limit:
            last_failure, backoff_seconds = "rate limited", max(
                backoff_seconds, rate_limit.seconds
            )
        except Exception as error:
            last_failure = f"{type(error).__name__}: {error}"
        if backoff_seconds and attempt < policy.max_attempts:
            time.sleep(backoff_seconds)
    return {"attempts": attempt, "content": content, "last_failure": last_failure}


def _sanitize_reply(reply: object) -> str:
    if not isinstance(reply, str):
        raise TypeError(f"the reply is {type(reply).__name__}, not text")
    # A reply truncated inside a surrogate pair cannot be stored as UTF-8.
    return reply.encode(errors="replace").decode()


def _require_json(content: str, decoder: json.JSONDecoder) -> None:
    """Raise for exactly the replies that ``replies.parse_replies`` marks as 'failed'."""
    _, fence, rest = content.partition(CODE_FENCE)
    text = rest.partition(CODE_FENCE)[0].removeprefix("json") if fence else content
    decoder.decode(text.strip())


def _rate_limit_client(client: Client, policy: CallPolicy) -> Client:
    """Throttle one partition's client to its share of the cluster-wide rate limit."""
    if policy.calls_per_minute is None:
        return client
    interval = 60 * policy.max_in_flight / policy.calls_per_minute
    next_call_time = time.monotonic()

    def throttled_call(request: Mapping[str, Any]) -> str | None:
        nonlocal next_call_time
        time.sleep(max(0.0, next_call_time - time.monotonic()))
        next_call_time = time.monotonic() + interval
        return client(request)

    return throttled_call
