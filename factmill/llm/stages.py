"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a session, the remaining documents and the directory of the other input tables. All
but the last preserve their input columns, regardless of column names. Every stage processes texts
of any length without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size, struct, when

from factmill.functions.text import is_blank
from factmill.llm.corpus import read_corpus
from factmill.llm.decontamination import find_leaks
from factmill.llm.jaccard_join import drop_near_duplicates
from factmill.llm.line_dedup import remove_repeated_lines
from factmill.llm.packing import tokenize_into_pieces, pack_pieces
from factmill.llm.tokenizing import TokenizerFile
from factmill.llm.toxicity import ToxicityModel
from factmill.operators.sizing import with_pushdown_barrier

# Documents that score at or above this threshold are considered toxic.
TOXIC_SCORE = 0.7


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate classifiers."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled ``docs``, excluding the holdout set."""
    return ToxicityModel.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below ``TOXIC_SCORE``, including null and empty texts.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    scored = fit_toxicity(spark, docs, data_dir).score(_wrap_document(docs))
    return _unwrap_document(scored.filter(col("score") < TOXIC_SCORE))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update ``n_chars``.

    Documents that were already blank are unchanged. Rows with the same id and text count as one
    document, so they keep the same lines.
    """
    n_removed = col("n_exact") + col("n_near")
    deduplicated = with_pushdown_barrier(remove_repeated_lines(_wrap_document(docs)))
    remaining = deduplicated.filter((n_removed == 0) | ~is_blank(col("text")))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(n_removed > 0, text_length).otherwise(col("document.n_chars"))
        remaining = remaining.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return _unwrap_document(remaining)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (0.8 Jaccard similarity on five-word shingles).

    Documents with no words or no id never match other documents. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a ``benchmark`` item. Null and empty texts are kept.

    Matching depends only on the text, so duplicate rows are all kept or all dropped.
    """
    annotated = find_leaks(
        _wrap_document(docs), read_corpus(spark, data_dir, "benchmark")
    )
    return _unwrap_document(annotated.filter(size("leaks") == 0))


def pack(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Return the packing plan: every piece of every row, with its token id checksum and placement.

    Every row is packed, including duplicates and rows with no id. A null or empty text is encoded
    as just ``end_id``.
    """
    pieces = tokenize_into_pieces(docs, TokenizerFile.read(tokenizer), capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so that operators cannot overwrite its columns."""
    metadata = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", metadata.alias("document"))


def _unwrap_document(wrapped_docs: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("text"))
    return wrapped_docs.select(document.alias("document")).select("document.*")
