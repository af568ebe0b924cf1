"""Retrieval quality metrics, per-query contribution and merge rule comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from factmill.functions.arrays import join_with_commas, count_where
from factmill.functions.measures import to_fixed_point
from factmill.operators.retrieval import TOPIC_KEY, with_merged_rank
from factmill.settings import RetrievalSettings
from factmill.sources.schemas import VARIABLE_QUERY_KEY

# The damping constant of reciprocal rank fusion.
_RRF_RANK_CONSTANT = 60


def recall_at_k(
    merged_hits: DataFrame, citations: DataFrame, ks: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute hit rate, mean recall and MRR against the cited passages, per variable and ``k``."""
    relevant_ranks = (
        citations.join(merged_hits, [*TOPIC_KEY, "chunk_id"], "left")
        .groupBy(*TOPIC_KEY)
        .agg(count("*").alias("n_relevant"), collect_list("merged_rank").alias("ranks"))
    )
    n_relevant_at_k = count_where("ranks", lambda rank: rank <= col("k"))
    reciprocal_rank = when(n_relevant_at_k > 0, 1 / array_min("ranks")).otherwise(0.0)
    return (
        relevant_ranks.withColumn("k", explode(lit(list(ks))))
        .groupBy("variable", "k")
        .agg(
            count("*").alias("n_cases"),
            avg((n_relevant_at_k > 0).cast("int")).alias("hit_rate"),
            avg(n_relevant_at_k / col("n_relevant")).alias("mean_recall"),
            avg(reciprocal_rank).alias("mean_reciprocal_rank"),
        )
    )


def query_contribution(
    hits: DataFrame,
    queries: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Count each query's hits: returned, exclusive to it, kept by the merge and used in a context."""
    n_matching_queries = count("*").over(Window.partitionBy(*TOPIC_KEY, "chunk_id"))
    count_exprs = {
        "n_docs": count_if(col("rank") == 1),
        "n_returned": count("*"),
        "n_exclusive": count_if(col("finders") == 1),
        "n_kept": count_if(col("merged_rank") <= settings.merged_hits),
        "n_in_context": count_if(col("merged_rank") <= settings.context_chunks),
    }
    query_stats = (
        with_merged_rank(hits)
        .withColumn("finders", n_matching_queries)
        .groupBy(*VARIABLE_QUERY_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        queries.select(*VARIABLE_QUERY_KEY)
        .join(query_stats, VARIABLE_QUERY_KEY, "left")
        .fillna(0)
    )


def compare_merge_rules(
    hits: DataFrame, settings: RetrievalSettings = RetrievalSettings()
) -> DataFrame:
    """Compare the contexts selected by first-query score, maximum score and reciprocal rank fusion."""
    passages = (
        with_merged_rank(hits)
        .groupBy(*TOPIC_KEY, "chunk_id")
        .agg(
            F.min("merged_rank").alias("first"),
            (-F.max(to_fixed_point("score"))).alias("best"),
            (-to_fixed_point(F.sum(1 / (_RRF_RANK_CONSTANT + col("rank"))), 9)).alias(
                "fused"
            ),
        )
    )

    def collect_context_ids(rule: str) -> Column:
        sorted_ids = sort_array(collect_list(struct(rule, "chunk_id")))["chunk_id"]
        return F.slice(sorted_ids, 1, settings.context_chunks).alias(rule)

    rules = ["first", "best", "fused"]
    contexts = passages.groupBy(*TOPIC_KEY).agg(*map(collect_context_ids, rules))
    return contexts.select(
        *TOPIC_KEY,
        *(join_with_commas(rule).alias(f"{rule}_ids") for rule in rules),
        *(
            (sort_array(rule) != sort_array("first")).alias(f"{rule}_differs")
            for rule in rules[1:]
        ),
    )


def score_quantiles(
    scores: DataFrame, queries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute ``n_scores`` and approximate quantiles per query (mergeable sketch, 0.1% rank error)."""
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], 1000
    )
    score_stats = scores.groupBy(*VARIABLE_QUERY_KEY).agg(
        count("*").alias("n_scores"), quantiles.alias("quantiles")
    )
    return queries.join(score_stats, VARIABLE_QUERY_KEY, "left").select(
        *VARIABLE_QUERY_KEY,
        coalesce("n_scores", lit(0)).alias("n_scores"),
        *(
            col("quantiles")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
