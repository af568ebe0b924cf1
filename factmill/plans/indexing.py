"""Jobs that build and maintain the search index and profile its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factmill.operators import vocabulary
from factmill.operators.index import PassageIndex
from factmill.operators.live_index import LiveIndex
from factmill.operators.terms import TermModel, count_terms, term_statistics
from factmill.plans.inputs import JobInputs
from factmill.settings import HASH_BUCKETS
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import resolve_output_root


def fit_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the ``term_model`` on all passages, save it and return each term's counts and IDF."""
    statistics = term_statistics(count_terms(JobInputs(spark, data_dir).passages()))
    model = TermModel.store(
        statistics, f"{resolve_output_root(spark, output_dir)}/term_model"
    )
    return model.vocabulary.withColumn("idf", model.idf())


def vectorize_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize each question with the passage TF-IDF model, including out-of-vocabulary terms."""
    inputs = JobInputs(spark, data_dir)
    questions = (
        inputs.table("doc_questions").select("question_id", "query_text").distinct()
    )
    term_weights = TermModel.fit(inputs.passages()).vectorize(
        questions, ["question_id"], "query_text"
    )
    return term_weights.select(
        "question_id", "term", col("tf").cast("long"), "df", "weight", "norm"
    )


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the TF-IDF ``index`` of all passages and return its postings."""
    path = f"{resolve_output_root(spark, output_dir)}/index"
    postings = PassageIndex.build(JobInputs(spark, data_dir).passages(), path).postings
    return postings.select(
        *PASSAGE_KEY, "term", "year", col("tf").cast("long"), "weight", "norm"
    )


def build_hashed_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Write a ``hashed_index`` whose term model has at most ``buckets`` rows."""
    path = f"{resolve_output_root(spark, output_dir)}/hashed_index"
    postings = PassageIndex.build(
        JobInputs(spark, data_dir).passages(), path, buckets
    ).postings
    return postings.select(
        *PASSAGE_KEY,
        col("term").alias("bucket"),
        col("tf").cast("long"),
        "weight",
        "norm",
    )


def update_index_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver_from_year: int = 0,
    keep_from_year: int = 0,
) -> DataFrame:
    """Update the ``live_index`` and return the term count and norm of each indexed passage.

    Upserts passages from ``deliver_from_year`` onwards and deletes those before
    ``keep_from_year``. By default, all passages are upserted and none are deleted.
    """
    passages = JobInputs(spark, data_dir).passages()
    year = col("year")
    index = LiveIndex(spark, f"{resolve_output_root(spark, output_dir)}/live_index")
    index.deliver(
        passages.filter(year >= deliver_from_year) if deliver_from_year else passages
    )
    if keep_from_year:
        index.withdraw(index.keys().filter(year < keep_from_year))
    index.refresh()
    return index.norms()


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's 10 most distinctive terms, as a summary and as candidate query terms."""
    return vocabulary.top_terms(JobInputs(spark, data_dir).passages())


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus and query term hash collisions at several bucket counts, to help choose one."""
    inputs = JobInputs(spark, data_dir)
    return vocabulary.hash_collisions(inputs.passages(), inputs.queries())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size and growth per year, to size the index and the hash space."""
    return vocabulary.vocabulary_growth(JobInputs(spark, data_dir).passages())


def approx_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur in at least 5% of passages. They slow searches and have low IDF."""
    return vocabulary.common_terms(JobInputs(spark, data_dir).passages())
