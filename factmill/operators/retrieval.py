"""Retrieval for extraction: every variable's queries against every document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from factmill.functions.arrays import join_with_commas
from factmill.operators.documents import aggregate_reports
from factmill.operators.index import PassageIndex
from factmill.operators.passage_buckets import (
    SMALL_DOCUMENT_MAX_PASSAGES,
    is_partitioned_by_document,
    with_texts,
)
from factmill.operators.ranking import score_ordering, top_k
from factmill.operators.similarity import search_within_documents
from factmill.operators.sizing import (
    cross_join_config,
    get_hash_partitioning,
    partition_by,
    shuffle_partition_count,
)
from factmill.operators.terms import count_terms
from factmill.settings import HASH_BUCKETS, RetrievalSettings
from factmill.sources.schemas import VARIABLE_QUERY_KEY

# What retrieval is done for. All observation years of a document share the result.
TOPIC_KEY = ["doc_id", "variable"]
# A task ranks about this many scores at most, and looks through about this many passages' texts.
_SCORES_PER_TASK = 500_000
_TEXTS_PER_TASK = 50_000


def query_hits(
    index: PassageIndex,
    queries: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Each query's best passages in each document, by corpus-wide weights, with their ``rank``.

    If the session has too few partitions for the corpus, the hits come by ``TOPIC`` in as many as
    keep each task small. The steps that merge and read them keep that number.
    """

    def best(rows: DataFrame, *part: str) -> DataFrame:
        group = ["doc_id", *VARIABLE_QUERY_KEY, *part]
        return top_k(rows, group, score_ordering("chunk_id"), retrieval.top_k)

    scores = index.scores(queries, VARIABLE_QUERY_KEY).drop("n_shared")
    n_passages = index.model.n_passages
    n_tasks = max(
        n_passages * queries.count() // _SCORES_PER_TASK, n_passages // _TEXTS_PER_TASK
    )
    if n_tasks <= shuffle_partition_count(queries.sparkSession):
        return best(scores)
    if is_partitioned_by_document(scores):
        return best(scores).repartition(n_tasks, *TOPIC_KEY)
    if index.texts is None or _has_large_document(index.texts):
        # Salted parts are cut first, so that the scores of a document never all meet in one task.
        salted = scores.withColumn("salt", pmod(xxhash64("chunk_id"), lit(n_tasks)))
        scores = best(salted.repartition(n_tasks, *TOPIC_KEY, "salt"), "salt").drop(
            "salt", "rank"
        )
    return best(scores.repartition(n_tasks, *TOPIC_KEY))


def _has_large_document(passages: DataFrame) -> bool:
    return (
        not passages.groupBy("doc_id")
        .count()
        .filter(col("count") > SMALL_DOCUMENT_MAX_PASSAGES)
        .isEmpty()
    )


def _partition_by_topic(hits: DataFrame) -> DataFrame:
    """Hits partitioned by ``TOPIC``. Those that are so already stay where they lie."""
    return (
        hits
        if get_hash_partitioning(hits)[0] == TOPIC_KEY
        else partition_by(hits, *TOPIC_KEY)
    )


def query_hits_per_document(
    passages: DataFrame,
    queries: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
    buckets: int | None = HASH_BUCKETS,
) -> DataFrame:
    """Like ``query_hits``, but each document is its own corpus and no other affects its hits."""
    wanted = queries.withColumn("top_k", lit(retrieval.top_k))
    counted = count_terms(wanted, "query_text", buckets)
    hits = search_within_documents(
        passages, counted, VARIABLE_QUERY_KEY, buckets, retrieval.top_k
    )
    return hits.drop("top_k")


def with_merged_rank(hits: DataFrame) -> DataFrame:
    """Add ``merged_rank`` to query hits: their place in the variable's merged list.

    A passage found by several queries keeps the hit of the first of them, even if a later one
    scores higher: the queries are listed in order of trust. Its other hits get a null rank.
    """
    first_query = F.min("query_ord").over(Window.partitionBy(*TOPIC_KEY, "chunk_id"))
    merged_order = Window.partitionBy(*TOPIC_KEY).orderBy(
        col("is_first").desc(), *score_ordering("query_ord", "chunk_id")
    )
    # A topic has at most top_k hits per query, so one shuffle serves both windows without skew.
    return (
        _partition_by_topic(hits)
        .withColumn("is_first", col("query_ord") == first_query)
        .withColumn(
            "merged_rank", when(col("is_first"), row_number().over(merged_order))
        )
        .drop("is_first")
    )


def merge_hits(hits: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` merged hits of each document and variable."""
    merged = with_merged_rank(hits).filter(col("merged_rank") <= limit)
    return merged.select(*TOPIC_KEY, "merged_rank", "chunk_id", "query_ord", "score")


def summarize_hits(
    merged: DataFrame, passages: DataFrame, variables: DataFrame
) -> DataFrame:
    """``n_hits`` and ``top_score`` of every document and variable; zeros without hits."""
    found = merged.groupBy(*TOPIC_KEY).agg(
        count("*").cast("int").alias("n_hits"),
        min_by("score", "merged_rank").alias("top_score"),
    )
    everything = build_topics(passages, variables).select(*TOPIC_KEY)
    return everything.join(found, TOPIC_KEY, "left").fillna(0, ["n_hits", "top_score"])


def build_topics(passages: DataFrame, variables: DataFrame) -> DataFrame:
    """Every document, with its ``cik`` and ``doc_year``, for every row of ``variables``."""
    return cross_join_config(aggregate_reports(passages), variables)


def context_parts(
    hits: DataFrame,
    passages: DataFrame,
    variables: DataFrame,
    retrieval: RetrievalSettings,
    read: Callable[[DataFrame], DataFrame] = lambda parts: parts,
) -> DataFrame:
    """Every row of ``topics`` with the ``parts`` of its context, best first.

    A part has its ``merged_rank``, ``chunk_id`` and ``text``, and any columns that ``read`` adds
    while the part is still where its passage lies. If the passages are in buckets by document, no
    text leaves its task.
    """
    chosen = merge_hits(hits, retrieval.context_chunks).select(
        *TOPIC_KEY, "merged_rank", "chunk_id"
    )
    everything = cross_join_config(
        aggregate_reports(passages, F.min("chunk_id").alias("first_chunk")), variables
    )
    columns = everything.drop("first_chunk").columns
    # A topic without hits goes along with its first passage, so no join has to bring it back later.
    wanted = everything.join(chosen, TOPIC_KEY, "left").select(
        *columns, "merged_rank", coalesce("chunk_id", "first_chunk").alias("chunk_id")
    )
    is_hit = isnotnull("merged_rank")
    n_tasks = max(
        get_hash_partitioning(hits)[1], shuffle_partition_count(hits.sparkSession)
    )
    fetched = with_texts(wanted, passages, n_tasks)
    parts = read(fetched.withColumn("text", when(is_hit, col("text"))))
    part = struct("merged_rank", *parts.drop(*columns, "merged_rank").columns)
    gathered = (
        parts
        if is_partitioned_by_document(passages)
        else parts.repartition(n_tasks, *TOPIC_KEY)
    )
    in_order = sort_array(collect_list(when(is_hit, part)))
    return gathered.groupBy(*columns).agg(in_order.alias("parts"))


def context_text(parts: Column) -> Column:
    """Ranked parts as one text, each introduced by its chunk id; '' without parts."""
    lines = transform(
        parts,
        lambda part: concat(lit("Part "), part["chunk_id"], lit(": "), part["text"]),
    )
    return concat_ws("\n", lines)


def build_contexts(
    hits: DataFrame,
    passages: DataFrame,
    variables: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """The ``context``, its ``ids`` and ``n_parts`` for every row of ``topics``, hits or not."""
    found = context_parts(hits, passages, variables, retrieval)
    parts = col("parts")
    return found.select(
        *found.drop("parts").columns,
        context_text(parts).alias("context"),
        join_with_commas(parts["chunk_id"]).alias("ids"),
        size(parts).alias("n_parts"),
    )
