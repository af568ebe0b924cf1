"""Error analysis for accuracy metrics. Every function takes the output of ``scoring.judge``."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    find_in_set,
    get,
    lag,
    least,
    lit,
    max_by,
    percentile,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from factmill.functions.measures import fits, safe_divide
from factmill.functions.values import expected_value_type
from factmill.operators.ranking import top_k
from factmill.operators.rules import anchor_sentences, year_pairs
from factmill.operators.scoring import accuracy_columns, is_compared
from factmill.operators.sizing import partition_by, shuffle_partition_count
from factmill.settings import MatchThresholds
from factmill.sources.schemas import PASSAGE_KEY, RUN_TASK_KEY, TASK_KEY
from factmill.sources.storage import materialize

# Conversion factors between dollars, thousands, millions and billions.
_SCALE_ERROR_FACTORS = (1e3, 1e6)
_NEAR_MISS_TOLERANCE = 0.1
# Bootstrap confidence intervals are unreliable with fewer documents than this.
MIN_BOOTSTRAP_DOCUMENTS = 20
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))


def classify_numeric_misses(
    scored: DataFrame,
    ground_truth: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Assign each wrong number a ``cause``: 'sign', 'scale', 'wrong_year', 'near' or 'other'."""
    extracted = col("value_num")
    expected = col("expected_num")

    def within_tolerance(candidate: Column, target: Column = expected) -> Column:
        return fits(candidate, target, thresholds.tolerance)

    rescaled = array(
        *(
            x
            for scale in _SCALE_ERROR_FACTORS
            for x in (extracted * scale, extracted / scale)
        )
    )
    cause = (
        when(within_tolerance(-extracted), "sign")
        .when(exists(rescaled, lambda value: within_tolerance(value)), "scale")
        .when(
            exists("all_years", lambda value: within_tolerance(extracted, value)),
            "wrong_year",
        )
        .when(col("relative_error") <= _NEAR_MISS_TOLERANCE, "near")
        .otherwise("other")
    )
    # A document's ground truth comes from a single file, which limits the size of this list.
    series = ground_truth.groupBy("doc_id", "variable").agg(
        collect_list("value_num").alias("all_years")
    )
    return (
        scored.filter(is_compared("numeric") & ~col("is_match"))
        .join(series, ["doc_id", "variable"])
        .withColumns({"extracted": extracted, "expected": expected, "cause": cause})
        .select(*RUN_TASK_KEY, "extracted", "expected", "cause")
    )


def classify_rule_misses(
    scored: DataFrame,
    passages: DataFrame,
    specs: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Classify each labelled number the rules missed, with a ``chunk_id`` containing it, if any.

    The ``cause`` is 'shadowed' if a qualifying sentence in the context contains the value but an
    earlier one took precedence, 'not_retrieved' if such a sentence is outside the context,
    'other_wording' if only a non-qualifying series contains it, and 'not_in_text' otherwise.
    """
    misses = scored.filter(
        (col("kind") == "numeric") & col("expected_num").isNotNull() & ~col("is_match")
    ).select(
        *TASK_KEY,
        col("value_num").alias("extracted"),
        col("expected_num").alias("expected"),
        "ids",
    )
    misses = materialize(misses, "misses")

    sentence_key = [*PASSAGE_KEY, "sentence_no", "variable"]
    qualifying = anchor_sentences(passages.select(*PASSAGE_KEY, "text"), specs)
    was_retrieved = find_in_set(col("chunk_id").cast("string"), "ids") > 0
    cause_no = (
        when(col("qualifies") & was_retrieved, 0).when(col("qualifies"), 1).otherwise(2)
    )
    best_matches = (
        year_pairs(passages)
        .join(misses, ["doc_id", "obs_year"])
        .filter(fits(col("millions"), col("expected"), thresholds.tolerance))
        .join(
            qualifying.select(*sentence_key, lit(True).alias("qualifies")),
            sentence_key,
            "left",
        )
        .groupBy(*TASK_KEY)
        .agg(F.min(struct(cause_no.alias("cause_no"), "chunk_id")).alias("best"))
    )
    cause = get(lit(["shadowed", "not_retrieved", "other_wording"]), "best.cause_no")
    return misses.join(best_matches, TASK_KEY, "left").select(
        *misses.drop("ids").columns,
        coalesce(cause, lit("not_in_text")).alias("cause"),
        "best.chunk_id",
    )


def label_overlap(scored: DataFrame) -> DataFrame:
    """Return the sorted ``common``, ``missing`` and ``extra`` labels for each compared list."""
    return scored.filter(is_compared("categorical")).select(
        *RUN_TASK_KEY,
        array_intersect("value_set", "expected_set").alias("common"),
        array_except("expected_set", "value_set").alias("missing"),
        array_except("value_set", "expected_set").alias("extra"),
    )


def label_precision_recall(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and their underlying counts per variable and label."""
    overlap_cols = ["common", "extra", "missing"]
    unpivoted = label_overlap(scored).unpivot(
        "variable", overlap_cols, "side", "labels"
    )
    true_pos, false_pos, false_neg = (
        count_if(col("side") == name) for name in overlap_cols
    )
    return (
        unpivoted.withColumn("label", explode("labels"))
        .groupBy("variable", "label")
        .agg(
            true_pos.alias("n_both"),
            false_pos.alias("n_extra"),
            false_neg.alias("n_missed"),
            try_divide(true_pos, true_pos + false_pos).alias("label_precision"),
            try_divide(true_pos, true_pos + false_neg).alias("label_recall"),
        )
    )


def count_regressions(scored: DataFrame, replies: DataFrame) -> DataFrame:
    """Count regressions and fixes per run, comparing each task with the last run that included it.

    A task included in every run has one row per run. To limit window partition size, runs are
    split into consecutive, equal-sized ranges (``era``). Each row is compared with the previous
    row in its range, and the first row of a range with the last result of the preceding range.
    """
    order_cols = ["started_at", "run_id"]
    n_ranges = shuffle_partition_count(scored.sparkSession)
    runs = (
        replies.groupBy("run_id")
        .agg(F.min("sent_at").alias("started_at"))
        .repartitionByRange(n_ranges, *order_cols)
        .withColumn("era", spark_partition_id())
    )
    results = materialize(
        scored.select(*RUN_TASK_KEY, "is_match").join(runs, "run_id"), "verdicts"
    )

    prior_range_result = lag("closing").over(
        Window.partitionBy(*TASK_KEY).orderBy("era")
    )
    boundary_results = (
        results.groupBy(*TASK_KEY, "era")
        .agg(max_by("is_match", struct(*order_cols)).alias("closing"))
        .select(*TASK_KEY, "era", prior_range_result.alias("inherited"))
    )
    prior_in_range = lag("is_match").over(
        Window.partitionBy(*TASK_KEY, "era").orderBy(*order_cols)
    )
    is_match = col("is_match")
    was_match = col("was_match")
    return (
        results.join(boundary_results, [*TASK_KEY, "era"])
        .withColumn("was_match", coalesce(prior_in_range, "inherited"))
        .groupBy("run_id", "started_at")
        .agg(
            count("*").alias("n_tasks"),
            count(was_match).alias("n_compared"),
            count_if(was_match & ~is_match).alias("n_broken"),
            count_if(is_match & ~was_match).alias("n_fixed"),
        )
    )


def compare_rules_to_models(
    model_results: DataFrame, rule_results: DataFrame
) -> DataFrame:
    """Compare rule and model correctness on shared labelled tasks, per variable and model."""
    labelled = rule_results.filter(
        col("expected_type") == expected_value_type(col("kind"))
    )
    rule_correct = col("rule_is_right")
    model_correct = col("is_match")
    return (
        model_results.join(
            labelled.select(*TASK_KEY, col("is_match").alias("rule_is_right")), TASK_KEY
        )
        .groupBy("variable", "model")
        .agg(
            count("*").alias("n_tasks"),
            count_if(rule_correct & model_correct).alias("both_right"),
            count_if(rule_correct & ~model_correct).alias("rule_only"),
            count_if(~rule_correct & model_correct).alias("model_only"),
            count_if(~rule_correct & ~model_correct).alias("neither_right"),
        )
    )


def bootstrap_accuracy(
    scored: DataFrame, n_replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute each model's accuracy with a 95% confidence interval by resampling whole documents.

    Uses the Poisson bootstrap. A document's weight in a replicate depends only on a seeded hash of
    the two, so all replicates are aggregated in one pass and task retries are deterministic.
    """
    doc_metrics = materialize(
        scored.groupBy("model", "doc_id").agg(*accuracy_columns()), "accuracy"
    )
    uniform = xxhash64("doc_id", "replicate", lit(seed)) / 2.0**64 + 0.5
    poisson_weight = sum(
        (uniform > threshold).cast("int") for threshold in _POISSON_CDF
    )
    weighted_matches, weighted_total = (
        F.sum(col("drawn") * col(c)) for c in ("matches", "total")
    )
    intervals = (
        partition_by(doc_metrics, "doc_id")
        .withColumn("replicate", explode(sequence(lit(1), lit(n_replicates))))
        .withColumn("drawn", poisson_weight)
        .groupBy("model", "replicate")
        .agg(try_divide(weighted_matches, weighted_total).alias("accuracy"))
        .groupBy("model")
        .agg(percentile("accuracy", [0.025, 0.975]).alias("interval"))
    )
    point_estimates = doc_metrics.groupBy("model").agg(
        count("*").alias("n_docs"),
        F.sum("total").alias("total"),
        safe_divide(F.sum("matches"), F.sum("total")).alias("accuracy"),
    )
    interval = when(col("n_docs") >= MIN_BOOTSTRAP_DOCUMENTS, col("interval"))
    return point_estimates.join(intervals, "model").select(
        *point_estimates.columns,
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )


def stratified_sample(
    scored: DataFrame, per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_group`` tasks per variable and outcome, with their sampling ``weight``."""
    strata_cols = ["variable", "outcome"]
    outcome = coalesce("error", when(col("is_match"), "match").otherwise("miss"))
    tasks = materialize(
        scored.select(*RUN_TASK_KEY, outcome.alias("outcome")), "outcomes"
    )
    sampled = top_k(
        tasks,
        strata_cols,
        [xxhash64(lit(seed), *RUN_TASK_KEY), *RUN_TASK_KEY],
        per_group,
    )
    group_sizes = tasks.groupBy(*strata_cols).agg(count("*").alias("group_size"))
    weight = col("group_size") / least("group_size", lit(per_group))
    weighted = sampled.join(group_sizes, strata_cols).withColumn("weight", weight)
    return weighted.select(*RUN_TASK_KEY, "outcome", "group_size", "weight")
