"""K-means clustering of reports by their term weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    signum,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from factmill.operators.document_vectors import fit_document_weights, unit_weights
from factmill.operators.ranking import top_k
from factmill.operators.sizing import (
    broadcast_if_small,
    cross_join_config,
    partition_by,
)
from factmill.operators.skew import look_up
from factmill.operators.terms import TermModel
from factmill.operators.vocabulary import document_term_counts
from factmill.settings import MODEL_BUCKETS
from factmill.sources.storage import materialize, create_scratch_dir, write_table


@dataclass(frozen=True)
class DocumentClusters:
    """Fitted clusters. ``means`` holds the centroids: a ``mean`` per ``cluster_no`` and ``term``."""

    model: TermModel
    means: DataFrame

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        path: str,
        k: int = 10,
        seed: int = 0,
        buckets: int = MODEL_BUCKETS,
    ) -> tuple[DocumentClusters, DataFrame]:
        """Fit the clusters and save them to ``path``.

        Returns the clusters along with each document's ``cluster_no`` and ``distance``.
        K-means runs on vectors hashed into ``buckets`` so that its centroids have a fixed size.
        Means and squared distances are then computed exactly, over the full vocabulary.
        """
        model, weights = fit_document_weights(passages, f"{path}/terms")
        assignments = materialize(
            _assign_kmeans_clusters(weights, k, seed, buckets), "members"
        )
        cluster_sizes = assignments.groupBy("cluster_no").count()
        means = (
            weights.join(assignments, "doc_id")
            .groupBy("cluster_no", "term")
            .agg(F.sum("weight").alias("total"))
            .join(broadcast_if_small(cluster_sizes), "cluster_no")
            .select("cluster_no", "term", (col("total") / col("count")).alias("mean"))
        )
        clusters = cls(model, write_table(means, f"{path}/means"))
        return clusters, _include_unassigned_docs(
            passages, clusters._distances(weights, assignments)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DocumentClusters:
        return cls(
            TermModel.load(spark, f"{path}/terms"), spark.read.parquet(f"{path}/means")
        )

    def assign(self, passages: DataFrame) -> DataFrame:
        """Assign each new document to its nearest cluster, or null if it has no term weights."""
        weights = materialize(
            unit_weights(document_term_counts(passages), self.model), "weights"
        )
        clusters = self.means.select("cluster_no").distinct()
        distances = self._distances(
            weights, cross_join_config(weights.select("doc_id").distinct(), clusters)
        )
        nearest = top_k(distances, ["doc_id"], ["distance", "cluster_no"], 1)
        return _include_unassigned_docs(passages, nearest.drop("rank"))

    def _distances(self, weights: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compute |x - m|^2 = 1 - 2 x.m + |m|^2 for the given (document, cluster) pairs."""
        mean = coalesce("mean", lit(0.0))
        squared_norms = self.means.groupBy("cluster_no").agg(
            F.sum(mean * mean).alias("square")
        )
        distance = greatest(1 - 2 * col("dot") + col("square"), lit(0.0))
        return (
            weights.join(pairs, "doc_id")
            .transform(look_up, self.means, ["cluster_no", "term"], ["doc_id"], "left")
            .groupBy("doc_id", "cluster_no")
            .agg(F.sum(col("weight") * mean).alias("dot"))
            .join(broadcast_if_small(squared_norms), "cluster_no")
            .select("doc_id", "cluster_no", distance.alias("distance"))
        )


def _hash_features(weights: DataFrame, buckets: int) -> DataFrame:
    """Build each document's ``features`` vector by summing its term weights into hash buckets.

    Each term gets a pseudo-random sign, so hash collisions cancel out on average. Distances are
    then accurate to about ``1 / sqrt(buckets)``, regardless of vocabulary size.
    """
    bucket = pmod(F.hash("term"), lit(buckets)).alias("term")
    signed_weight = col("weight") * signum(xxhash64("term"))
    bucket_weights = weights.groupBy("doc_id", bucket).agg(
        F.sum(signed_weight).alias("weight")
    )
    entries = collect_list(struct("term", "weight")).alias("terms")
    doc_entries = partition_by(bucket_weights, "doc_id").groupBy("doc_id").agg(entries)
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(buckets).alias("size"),
        col("terms.term").alias("indices"),
        col("terms.weight").alias("values"),
    )
    # Spark has no function that builds a sparse vector from columns, so write a struct with the
    # same Parquet layout and read it back as a vector.
    path = f"{create_scratch_dir(weights.sparkSession, 'points')}/rows"
    sorted_entries = doc_entries.withColumn("terms", sort_array("terms"))
    write_table(sorted_entries.select("doc_id", sparse_vector.alias("features")), path)
    schema = StructType().add("doc_id", "long").add("features", VectorUDT())
    return weights.sparkSession.read.schema(schema).parquet(path)


def _assign_kmeans_clusters(
    weights: DataFrame, k: int, seed: int, buckets: int
) -> DataFrame:
    features = _hash_features(weights, buckets)
    if k == 1 or features.isEmpty():
        return features.select("doc_id", lit(0).alias("cluster_no"))
    # The block solver fails when there are fewer distinct documents than clusters.
    model = KMeans(k=k, seed=seed, solver="row", predictionCol="cluster_no").fit(
        features
    )
    return model.transform(features).drop("features")


def _include_unassigned_docs(passages: DataFrame, assignments: DataFrame) -> DataFrame:
    return passages.select("doc_id").distinct().join(assignments, "doc_id", "left")
