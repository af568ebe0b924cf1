"""Write bucketed passage tables and look up passage text without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factmill.operators.sizing import get_hash_partitioning, shuffle_partition_count
from factmill.sources.bucketed import write_bucketed
from factmill.sources.schemas import PASSAGE_KEY

BUCKET_KEY = ["doc_id"]
# Documents with up to this many passages never count as skewed, however small the buckets are.
SMALL_DOCUMENT_MAX_PASSAGES = 20_000


def write_bucketed_passages(
    passages: DataFrame,
    path: str,
    n_buckets: int,
    small_document: int = SMALL_DOCUMENT_MAX_PASSAGES,
) -> DataFrame:
    """Write passages as a bucketed table, shuffling once so that later jobs do not have to.

    Bucketing by document keeps scoring, ranking and reading partition-local. If any document has
    more passages than both ``small_document`` and the average bucket, the table is bucketed by
    passage key instead to avoid skew, and later jobs shuffle only the selected passages.
    """
    doc_sizes = passages.groupBy("doc_id").count()
    max_doc_size, n_passages = doc_sizes.agg(F.max("count"), F.sum("count")).first()
    is_balanced = not n_passages or max_doc_size <= max(
        small_document, n_passages / n_buckets
    )
    key = BUCKET_KEY if is_balanced else PASSAGE_KEY
    return write_bucketed(passages.repartition(n_buckets, *key), path, key, n_buckets)


def is_partitioned_by_document(passages: DataFrame) -> bool:
    """Return whether each document's passages are known to be in a single partition."""
    return get_hash_partitioning(passages)[0] == BUCKET_KEY


def with_texts(
    df: DataFrame, passages: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Add each row's passage ``text``, repartitioning ``df`` to match the passage buckets.

    If the passages are not bucketed, both sides are shuffled into ``n_partitions`` partitions,
    which defaults to the session's shuffle partition count.
    """
    texts = passages.select(*PASSAGE_KEY, "text")
    key, n_buckets = get_hash_partitioning(texts)
    if key not in (BUCKET_KEY, PASSAGE_KEY):
        n_partitions = n_partitions or shuffle_partition_count(df.sparkSession)
        return df.repartition(n_partitions, *PASSAGE_KEY).join(texts, PASSAGE_KEY)
    repartitioned_df = df.repartition(n_buckets, *key).hint("shuffle_hash")
    if key == PASSAGE_KEY:
        return repartitioned_df.join(texts, PASSAGE_KEY)
    # Avoid equality: Spark shuffles both sides if the join key has more columns than the bucket key.
    is_same_chunk = col("text_of").between(col("chunk_id"), col("chunk_id"))
    joined_df = repartitioned_df.join(
        texts.withColumnRenamed("chunk_id", "text_of"), key
    )
    return joined_df.filter(is_same_chunk).drop("text_of")
