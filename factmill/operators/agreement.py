"""Consensus values and model reliability inferred from answer agreement, without ground truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from factmill.functions.values import normalize_labels, expected_value_type
from factmill.operators.sizing import broadcast_if_small, estimate_size_bytes, union
from factmill.sources.schemas import TASK_KEY
from factmill.sources.storage import materialize

_ITERATIONS_PER_PLAN = 5


def consensus(answers: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each task's consensus value across all runs, with ``n_votes`` and ``n_agree``.

    Numeric tasks use the mode, with ties going to the smaller value. Labels need a strict majority.
    Identical votes are pre-aggregated, so a task's individual votes are never collected.
    """
    vote_counts = materialize(
        answers.join(broadcast_if_small(specs.select("variable", "kind")), "variable")
        .filter(col("value_type") == expected_value_type(col("kind")))
        .groupBy(
            *TASK_KEY, "value_num", normalize_labels("value_labels").alias("labels")
        )
        .agg(count("*").alias("votes")),
        "votes",
    )
    numeric = (
        vote_counts.filter(col("labels").isNull())
        .groupBy(*TASK_KEY)
        .agg(
            F.sum("votes").alias("n_votes"),
            F.max("votes").alias("n_agree"),
            min_by("value_num", struct(-col("votes"), "value_num")).alias("value_num"),
        )
    )

    label_votes = vote_counts.filter(col("labels").isNotNull())
    total_votes = label_votes.groupBy(*TASK_KEY).agg(F.sum("votes").alias("n_votes"))
    majority = (
        label_votes.withColumn("label", explode("labels"))
        .groupBy(*TASK_KEY, "label")
        .agg(F.sum("votes").alias("backers"))
        .join(total_votes, TASK_KEY)
        .filter(2 * col("backers") > col("n_votes"))
        .groupBy(*TASK_KEY)
        .agg(sort_array(collect_list("label")).alias("agreed"))
    )
    consensus_labels = coalesce("agreed", array())
    categorical = (
        label_votes.join(majority, TASK_KEY, "left")
        .groupBy(*TASK_KEY, consensus_labels.alias("value_labels"))
        .agg(
            F.sum("votes").alias("n_votes"),
            F.sum(
                when(col("labels") == consensus_labels, col("votes")).otherwise(0)
            ).alias("n_agree"),
        )
    )
    return union(numeric, categorical)


def model_reliability(answers: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``n_claims`` and an agreement-based ``reliability`` for each variable and model.

    A numeric claim's confidence is its share of the weighted votes, and each iteration sets a
    model's weight to the mean confidence of its claims. Only which models agree matters, not the
    values, so tasks are aggregated into their few distinct agreement patterns before iterating.
    """
    agreement_patterns = materialize(
        answers.filter(col("value_type") == "number")
        .groupBy(*TASK_KEY, "value_num")
        .agg(sort_array(collect_set("model")).alias("models"))
        .groupBy(*TASK_KEY, "models")
        .agg(count("*").alias("n_values"))
        .groupBy(*TASK_KEY)
        .agg(sort_array(collect_list(struct("models", "n_values"))).alias("camps"))
        .filter(size(array_distinct(flatten(col("camps")["models"]))) > 1)
        .groupBy("variable", "camps")
        .agg(count("*").alias("n_tasks")),
        "line-ups",
    )
    size_bytes = estimate_size_bytes(agreement_patterns)

    def sum_weights(models: Column) -> Column:
        def add_weight(acc: Column, model: Column) -> Column:
            return acc + coalesce(try_element_at("weights", model), lit(1.0))

        return aggregate(models, lit(0.0), add_weight)

    total_weight = aggregate(
        "camps",
        lit(0.0),
        lambda acc, group: acc + group["n_values"] * sum_weights(group["models"]),
    )
    confidence = sum_weights(col("models")) / col("all_backing")
    n_claims = col("n_tasks") * col("n_values")
    weight_map = map_from_entries(collect_list(struct("model", "reliability"))).alias(
        "weights"
    )

    def estimate_reliability(weighted_patterns: DataFrame) -> DataFrame:
        return (
            weighted_patterns.withColumn("all_backing", total_weight)
            .select("*", inline("camps"))
            .withColumn("belief", confidence)
            .withColumn("model", explode("models"))
            .groupBy("variable", "model")
            .agg(
                F.sum(n_claims).alias("n_claims"),
                (F.sum(n_claims * col("belief")) / F.sum(n_claims)).alias(
                    "reliability"
                ),
            )
        )

    estimates = estimate_reliability(
        agreement_patterns.withColumn("weights", lit(None).cast("map<string, double>"))
    )
    for iteration in range(1, iterations):
        weights = estimates.groupBy("variable").agg(weight_map)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            weights = materialize(weights, "model-weights")
        estimates = estimate_reliability(
            agreement_patterns.join(broadcast_if_small(weights, size_bytes), "variable")
        )
    return estimates
