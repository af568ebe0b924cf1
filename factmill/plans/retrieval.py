"""Jobs that retrieve evidence for each variable and evaluate retrieval quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.operators import retrieval, retrieval_quality
from factmill.operators.index import PassageIndex
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.truth import cited_passages
from factmill.plans.ingest import bucket_passages
from factmill.plans.inputs import JobInputs
from factmill.plans.search import cosine_scores
from factmill.settings import RunSettings
from factmill.sources.schemas import VARIABLE_QUERY_KEY


def top_k_per_query(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Return the top-k passages per query and document, before hits are merged by variable."""
    hits = JobInputs(spark, data_dir, settings).hits()
    return hits.select("doc_id", *VARIABLE_QUERY_KEY, "rank", "chunk_id", "score")


def retrieve_variable_hits(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Run all queries and merge their hits into one ranked list per document and variable."""
    hits = JobInputs(spark, data_dir, settings).hits()
    return retrieval.merge_hits(hits, settings.retrieval.merged_hits)


def assemble_contexts(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Build the context text for each document and variable from its top hits."""
    inputs = JobInputs(spark, data_dir, settings)
    variables = inputs.queries().select("variable").distinct()
    passages = inputs.table("passages")
    contexts = retrieval.build_contexts(
        inputs.hits(), passages, variables, settings.retrieval
    )
    return contexts.drop("cik", "doc_year")


def assemble_bucketed_contexts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the passages bucketed by document and build the contexts within each bucket.

    The result matches ``assemble_contexts``, which runs the same way on the bucketed table.
    """
    queries = JobInputs(spark, data_dir).queries()
    passages = bucket_passages(spark, data_dir, output_dir)
    hits = retrieval.query_hits(PassageIndex.fit(passages), queries, settings.retrieval)
    variables = queries.select("variable").distinct()
    return retrieval.build_contexts(hits, passages, variables, settings.retrieval).drop(
        "cik", "doc_year"
    )


def retrieval_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Report the hit count and the top hit's score for each document and variable."""
    inputs = JobInputs(spark, data_dir)
    return retrieval.summarize_hits(
        retrieve_variable_hits(spark, data_dir, settings),
        inputs.table("passages"),
        inputs.queries().select("variable").distinct(),
    )


def retrieval_recall(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compute recall@k against the passages that annotators cited as evidence."""
    inputs = JobInputs(spark, data_dir)
    citations = cited_passages(inputs.truth(), inputs.table("passages"))
    return retrieval_quality.recall_at_k(
        retrieve_variable_hits(spark, data_dir, settings),
        citations.join(broadcast_if_small(inputs.queries()), "variable", "left_semi"),
    )


def query_contribution(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Measure each query's contribution to its variable's hits, to identify queries to drop."""
    inputs = JobInputs(spark, data_dir, settings)
    return retrieval_quality.query_contribution(
        inputs.hits(), inputs.queries(), settings.retrieval
    )


def compare_merge_rules(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Report which contexts would change if hits were merged by maximum score or rank fusion."""
    hits = JobInputs(spark, data_dir, settings).hits()
    return retrieval_quality.compare_merge_rules(hits, settings.retrieval)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's score quantiles over the corpus, to help choose a minimum score."""
    queries = JobInputs(spark, data_dir).queries()
    return retrieval_quality.score_quantiles(cosine_scores(spark, data_dir), queries)
