"""Confidence estimation: the probability that a model's answer is correct.

The confidence model is a lookup table of ground-truth match rates per combination of signals.
Rare combinations are smoothed towards the rate of their parent level, so the estimates are
calibrated by construction and fitting is a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

from factmill.functions.arrays import let
from factmill.functions.measures import fits
from factmill.functions.money import year_series
from factmill.functions.text import normalize
from factmill.operators.sizing import broadcast_if_small
from factmill.settings import MatchThresholds
from factmill.sources.schemas import RUN_TASK_KEY, TASK_KEY
from factmill.sources.storage import materialize

# Ordered from most to least informative. Level n of the model uses the first n signals.
SIGNALS = ["kind", "agreement", "quote", "model"]
N_FOLDS = 10
# Weight of the parent level's match rate, in pseudo-observations.
_PRIOR_STRENGTH = 10.0
_AUC_BINS = 1000


def extract_answer_signals(
    judged: DataFrame, thresholds: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return the ``SIGNALS``, ``fold`` and ``label`` of every well-formed answer.

    ``label`` is null when there is no ground truth. No signal depends on the ground truth.
    """
    answers = materialize(
        judged.filter(col("error").isNull() | (col("error") == "missing_truth")).select(
            *RUN_TASK_KEY,
            "kind",
            "model",
            xxhash64("value_num", "value_set").alias("claim"),
            _quote_support(thresholds).alias("quote"),
            when(col("error").isNull(), col("is_match")).alias("label"),
        ),
        "answers",
    )
    agreeing_counts = answers.groupBy(*TASK_KEY, "claim").agg(
        (count("*") - 1).alias("n_agreeing")
    )
    other_counts = answers.groupBy(*TASK_KEY).agg((count("*") - 1).alias("n_others"))
    n_agreeing = col("n_agreeing")
    n_others = col("n_others")
    agreement = (
        when(n_others == 0, "alone")
        .when(2 * n_agreeing >= n_others, "majority")
        .when(4 * n_agreeing >= n_others, "minority")
        .when(n_others <= 2, "disputed")
        .otherwise("outvoted")
    )
    return (
        answers.join(agreeing_counts, [*TASK_KEY, "claim"])
        .join(other_counts, TASK_KEY)
        .withColumn("agreement", agreement)
        .withColumn("fold", pmod(xxhash64("doc_id"), lit(N_FOLDS)).cast("int"))
        .select(*RUN_TASK_KEY, *SIGNALS, "fold", "label")
    )


def _quote_support(thresholds: MatchThresholds) -> Column:
    """Classify whether the quoted evidence 'supports' the value, 'contradicts' it, or is 'silent'."""

    def classify(checks: Column) -> Column:
        return when(array_min(checks), "supports").when(
            ~array_min(checks), "contradicts"
        )

    year_amounts = F.filter(
        year_series(col("source_text")),
        lambda pair: pair["obs_year"] == col("obs_year"),
    )
    amount_checks = transform(
        year_amounts,
        lambda pair: fits(col("value_num"), pair["millions"], thresholds.tolerance),
    )
    label_checks = let(
        normalize("source_text"),
        lambda quote: transform("value_set", lambda label: quote.contains(label)),
    )
    support = when(col("kind") == "numeric", let(amount_checks, classify)).otherwise(
        let(label_checks, lambda checks: when(array_max(checks), classify(checks)))
    )
    return coalesce(support, lit("silent"))


def _cell_key(level: int) -> Column:
    return concat_ws("/", lit(str(level)), *SIGNALS[:level])


def fit_confidence(signals: DataFrame) -> DataFrame:
    """Compute out-of-fold label counts (``total`` and ``matches``) per ``fold`` and ``cell``.

    Folds are assigned by document, so a document's ground truth never leaks into its predictions.
    """
    cells = explode(array(*map(_cell_key, range(len(SIGNALS) + 1))))
    other_folds = explode(array_remove(sequence(lit(0), lit(N_FOLDS - 1)), col("fold")))
    return (
        signals.dropna(subset="label")
        .groupBy("fold", *SIGNALS)
        .agg(count("*").alias("total"), count_if("label").alias("matches"))
        .withColumn("cell", cells)
        .withColumn("fold", other_folds)
        .groupBy("fold", "cell")
        .agg(F.sum("total").alias("total"), F.sum("matches").alias("matches"))
    )


def predict_confidence(signals: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_match``, starting from a prior of 0.5 and updating it at each level."""
    model = broadcast_if_small(model)
    predictions = signals.withColumn("p_match", lit(0.5))
    smoothed_rate = (col("matches") + _PRIOR_STRENGTH * col("p_match")) / (
        col("total") + _PRIOR_STRENGTH
    )
    for level in range(len(SIGNALS) + 1):
        predictions = (
            predictions.withColumn("cell", _cell_key(level))
            .join(model, ["fold", "cell"], "left")
            .select(
                *signals.columns, coalesce(smoothed_rate, "p_match").alias("p_match")
            )
        )
    return predictions


def confidence_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, calibration and ROC AUC of the labelled predictions."""
    label = col("label")
    bins = (
        predictions.dropna(subset="label")
        .groupBy(floor(col("p_match") * _AUC_BINS).alias("bin"))
        .agg(
            count_if(label).cast("double").alias("right"),
            count_if(~label).cast("double").alias("wrong"),
            F.sum("p_match").alias("expected"),
        )
        .withColumn(
            "outranked", F.sum("wrong").over(Window.orderBy("bin")) - col("wrong") / 2
        )
    )
    n_positive = F.sum("right")
    n_negative = F.sum("wrong")
    return bins.agg(
        coalesce((n_positive + n_negative).cast("long"), lit(0)).alias("n_labelled"),
        try_divide(n_positive, n_positive + n_negative).alias("match_rate"),
        try_divide(F.sum("expected"), n_positive + n_negative).alias("mean_p_match"),
        try_divide(
            F.sum(col("right") * col("outranked")), n_positive * n_negative
        ).alias("auc"),
    )
