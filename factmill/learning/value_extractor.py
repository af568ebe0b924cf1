"""Learn from labelled values which context words identify each variable in a report.

A series whose amounts match a variable's labels is a positive example, and one that does not is a
negative. A single logistic regression is fitted on feature crosses of variable and context words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from factmill.functions.measures import fits, to_fixed_point
from factmill.operators.series import series_sentences
from factmill.operators.sizing import cross_join_config
from factmill.operators.skew import look_up
from factmill.operators.tasks import planned_tasks
from factmill.settings import MODEL_BUCKETS, MatchThresholds
from factmill.sources.schemas import PASSAGE_KEY, TASK_KEY
from factmill.sources.storage import (
    materialize,
    read_manifest,
    write_manifest,
    write_table,
)


@dataclass(frozen=True)
class ValueExtractor:
    """The labelled ``variables`` and their ``regression`` model, None if no series matched."""

    variables: DataFrame
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        ground_truth: DataFrame,
        thresholds: MatchThresholds = MatchThresholds(),
        buckets: int = MODEL_BUCKETS,
    ) -> ValueExtractor:
        """Train on the ``value_num`` labels in ``ground_truth`` for these passages' documents."""
        doc_ids = passages.select("doc_id").distinct()
        labels = (
            ground_truth.select(*TASK_KEY, "value_num")
            .dropna()
            .join(doc_ids, "doc_id", "left_semi")
        )
        labels = materialize(labels, "labelled-numbers")
        pairs = series_sentences(passages).select(
            *PASSAGE_KEY, "wording", inline("pairs")
        )
        is_match = fits(col("millions"), col("value_num"), thresholds.tolerance)
        examples = (
            look_up(pairs, labels, ["doc_id", "obs_year"], ["chunk_id"])
            .groupBy("variable", "wording", is_match.cast("double").alias("label"))
            .count()
        )
        examples = materialize(examples, "examples")
        variables = labels.select("variable").distinct()
        if examples.filter(col("label") > 0).isEmpty():
            return cls(variables, None)
        # Weight the regularization at a tenth of one example, so rare contexts are still learnt.
        reg_param = 0.1 / examples.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, maxIter=60
        )
        return cls(variables, estimator.fit(_featurize(examples, buckets)))

    def save(self, path: str) -> None:
        write_table(self.variables, f"{path}/variables")
        if self.regression is not None:
            self.regression.write().overwrite().save(f"{path}/regression")
        write_manifest(
            self.variables.sparkSession, path, {"fitted": self.regression is not None}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ValueExtractor:
        is_fitted = read_manifest(spark, path).get("fitted")
        regression = (
            LogisticRegressionModel.load(f"{path}/regression") if is_fitted else None
        )
        return cls(spark.read.parquet(f"{path}/variables"), regression)

    def extract(self, passages: DataFrame, min_probability: float = 0.25) -> DataFrame:
        """Return each task's ``value_num`` and ``chunk_id`` from its top-scoring series, or nulls."""
        tasks = planned_tasks(passages, self.variables).select(*TASK_KEY)
        if self.regression is None:
            return tasks.selectExpr(
                "*", "double(null) AS value_num", "bigint(null) AS chunk_id"
            )

        series = series_sentences(passages)
        candidates = cross_join_config(
            series.select("wording").distinct(), self.variables
        )
        scored = self.regression.transform(
            _featurize(candidates, self.regression.numFeatures)
        )
        probability = vector_to_array(col("probability"))[1].alias("chance")
        accepted = scored.select("wording", "variable", probability).filter(
            col("chance") >= min_probability
        )

        pairs = series.select("*", posexplode("pairs").alias("pair_no", "pair"))
        value = struct(col("pair.millions").alias("value_num"), "chunk_id")
        sort_key = struct(
            -to_fixed_point("chance"), "chunk_id", "sentence_no", "pair_no"
        )
        best_values = (
            look_up(pairs, materialize(accepted, "wordings"), ["wording"], PASSAGE_KEY)
            .groupBy("doc_id", "pair.obs_year", "variable")
            .agg(min_by(value, sort_key).alias("value"))
        )
        return tasks.join(best_values, TASK_KEY, "left").select(*TASK_KEY, "value.*")


def _featurize(df: DataFrame, buckets: int) -> DataFrame:
    """Add hashed ``features`` crossing ``variable`` with each unigram and bigram of ``wording``."""
    unigrams = split("wording", " ")
    bigrams = regexp_extract_all("wording", lit(r"\b(?=(\w+ \w+))"), 1)
    terms = array_append(concat(unigrams, bigrams), "")
    crossed_terms = transform(terms, lambda term: concat_ws(":", "variable", term))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=buckets, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", crossed_terms))
