"""Classify text by report section without using its heading."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    get,
    instr,
    lit,
    size,
    substr,
)

from factmill.functions.text import tokens
from factmill.operators.documents import unpivot_sections
from factmill.operators.sizing import with_pushdown_barrier
from factmill.settings import MODEL_BUCKETS
from factmill.sources.storage import materialize, read_manifest, write_manifest

# Sections with fewer tokens than this are too short to train on or classify.
MIN_TERMS = 20


def featurize(df: DataFrame, n_buckets: int = MODEL_BUCKETS) -> DataFrame:
    """Replace ``text`` with its token count ``n_terms`` and hashed term vector ``features``."""
    tokenized = df.withColumn("tokens", tokens("text")).withColumn(
        "n_terms", size("tokens")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets, binary=True
    )
    return hashing_tf.transform(with_pushdown_barrier(tokenized.drop("text"))).drop(
        "tokens"
    )


def build_section_examples(
    filings: DataFrame, n_buckets: int = MODEL_BUCKETS
) -> DataFrame:
    """Build ``features`` for each sufficiently long ``section``, excluding its heading line.

    Terms are hashed into ``n_buckets`` buckets. Collisions between rare terms do little harm, but
    there should be several buckets per discriminative term.
    """
    text = col("text")
    body = substr(text, instr(text, "\n") + 1)
    sections = unpivot_sections(filings, "doc_id", "split").filter(text.contains("\n"))
    bodies = sections.withColumn("text", body)
    return (
        featurize(bodies, n_buckets).filter(col("n_terms") >= MIN_TERMS).drop("n_terms")
    )


class SectionClassifier:
    """Single-pass Naive Bayes classifier. ``names`` lists the sections seen in training."""

    def __init__(self, model: NaiveBayesModel | None, names: list[str]) -> None:
        self._bayes = model
        self.names = names

    @classmethod
    def fit(cls, examples: DataFrame) -> SectionClassifier:
        # Naive Bayes only needs per-class sums, so the examples are scanned once.
        class_stats = examples.groupBy("section").agg(
            Summarizer.mean(col("features")).alias("features"),
            count("*").alias("n_examples"),
        )
        class_stats = materialize(class_stats, "section-sums")
        names = sorted(class_stats.agg(collect_list("section")).first()[0])
        if not names:
            return cls(None, names)
        labelled = class_stats.withColumn(
            "label", array_position(lit(names), col("section")) - 1
        )
        return cls(
            NaiveBayes(smoothing=0.02, weightCol="n_examples").fit(labelled), names
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self._bayes is not None:
            self._bayes.write().overwrite().save(f"{path}/bayes")
        write_manifest(spark, path, {"sections": self.names})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SectionClassifier:
        names = read_manifest(spark, path).get("sections")
        if names is None:
            raise FileNotFoundError(f"no section classifier at {path}")
        return cls(NaiveBayesModel.load(f"{path}/bayes") if names else None, names)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted`` and ``confidence``, both null if untrained."""
        passthrough_columns = df.drop("features").columns
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")
        if self._bayes is not None:
            df = self._bayes.transform(df)
            predicted = get(lit(self.names), col("prediction").cast("int"))
            confidence = array_max(vector_to_array(col("probability")))
        return df.select(
            *passthrough_columns,
            predicted.alias("predicted"),
            confidence.alias("confidence"),
        )
