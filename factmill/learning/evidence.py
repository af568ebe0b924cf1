"""Evidence ranking with per-variable term weights learnt from cited passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    struct,
)

from factmill.functions.measures import to_fixed_point, safe_divide
from factmill.functions.text import tokens
from factmill.operators.ranking import score_ordering, top_k
from factmill.operators.retrieval import TOPIC_KEY
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.skew import look_up
from factmill.operators.terms import distinct_terms_with_sentinel
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import materialize


def build_evidence_examples(passages: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each passage's ``terms`` and ``is_cited`` per document and variable with a citation."""
    # A document's citations come from a single file, which bounds the size of this list.
    cases = citations.groupBy(*TOPIC_KEY).agg(
        collect_set("chunk_id").alias("cited_ids")
    )
    cases_by_doc = cases.groupBy("doc_id").agg(
        collect_list(struct("variable", "cited_ids")).alias("cases")
    )
    is_cited = array_contains("cited_ids", col("chunk_id"))
    return (
        passages.join(cases_by_doc, "doc_id")
        .select(
            "chunk_id", "cases", distinct_terms_with_sentinel("text").alias("terms")
        )
        .select("chunk_id", "terms", inline("cases"))
        .select("variable", "terms", is_cited.alias("is_cited"))
    )


def select_top_terms(examples: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms per variable by Robertson's selection value.

    The ``score`` is the fraction of cited passages that contain the term, multiplied by the log
    odds ratio of the term occurring in cited versus uncited passages.
    """
    counts = materialize(
        examples.select("variable", "is_cited", explode_outer("terms").alias("term"))
        .groupBy("variable", "term")
        .agg(
            count_if("is_cited").alias("n_cited"),
            count_if(~col("is_cited")).alias("n_other"),
        ),
        "evidence-terms",
    )
    totals = (
        counts.filter(col("term").isNull())
        .drop("term")
        .toDF("variable", "cited", "others")
    )

    def odds(count_col: str, total_col: str) -> Column:
        return (col(count_col) + 0.5) / (col(total_col) - col(count_col) + 0.5)

    score = safe_divide("n_cited", "cited") * log(
        odds("n_cited", "cited") / odds("n_other", "others")
    )
    scored = (
        counts.dropna()
        .join(broadcast_if_small(totals), "variable")
        .withColumn("score", score)
    )
    top_terms = top_k(
        scored.filter(to_fixed_point("score") > 0),
        ["variable"],
        score_ordering("term"),
        k,
    )
    return top_terms.select("variable", "rank", "term", "n_cited", "n_other", "score")


def fit_ranker(
    passages: DataFrame, citations: DataFrame, queries: DataFrame, n_terms: int = 30
) -> DataFrame:
    """Fit a linear ranker with one ``weight`` per ``term`` for each variable with citations.

    Hand-written queries count as extra cited passages, which stabilises variables with few
    citations. Each variable also gets an intercept term, '', which matches every passage.
    """
    variables = citations.select("variable").distinct()
    query_examples = queries.join(variables, "variable", "left_semi").select(
        "variable", distinct_terms_with_sentinel("query_text"), lit(True)
    )
    top_terms = select_top_terms(
        build_evidence_examples(passages, citations).union(query_examples), n_terms
    )
    intercepts = variables.select("variable", lit(""), lit(0.0))
    return top_terms.select("variable", "term", col("score").alias("weight")).union(
        intercepts
    )


def rank_passages(passages: DataFrame, ranker: DataFrame, k: int = 2) -> DataFrame:
    """Return the top ``k`` passages per document and ranker variable, by total term weight."""
    term = explode(array_append(array_distinct(tokens("text")), "")).alias("term")
    scores = (
        look_up(passages.select(*PASSAGE_KEY, term), ranker, ["term"], PASSAGE_KEY)
        .groupBy(*PASSAGE_KEY, "variable")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    return top_k(scores, TOPIC_KEY, score_ordering("chunk_id"), k).select(
        *TOPIC_KEY, "rank", "chunk_id", "score"
    )


def hit_rate(ranked: DataFrame, citations: DataFrame) -> DataFrame:
    """Return one row: ``n_cases`` with a citation and the fraction with a cited passage ranked."""
    cases = (
        citations.join(ranked, [*TOPIC_KEY, "chunk_id"], "left")
        .groupBy(*TOPIC_KEY)
        .agg((count("rank") > 0).alias("is_hit"))
    )
    rate = avg(col("is_hit").cast("int"))
    return cases.agg(count("*").alias("n_cases"), rate.alias("hit_rate"))
