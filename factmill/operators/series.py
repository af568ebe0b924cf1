"""Extract year series from reports, regardless of variable, and locate ground truth evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    forall,
    isnotnull,
    isnull,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from factmill.functions.measures import fits
from factmill.functions.money import (
    contains_series_word,
    extract_context_words,
    year_series,
)
from factmill.functions.text import sentences
from factmill.functions.values import normalize_labels
from factmill.operators.rules import anchor_sentences, year_pairs
from factmill.operators.sizing import with_pushdown_barrier
from factmill.operators.skew import look_up
from factmill.settings import MatchThresholds
from factmill.sources.schemas import PASSAGE_KEY, TASK_KEY
from factmill.sources.storage import materialize

SENTENCE_KEY = [*PASSAGE_KEY, "sentence_no"]


def series_sentences(passages: DataFrame) -> DataFrame:
    """Return every ``sentence`` that contains (year, amount) ``pairs``, with its ``wording``."""
    exploded_sentences = posexplode(
        when(contains_series_word("text"), sentences("text"))
    )
    parsed_sentences = (
        passages.select(
            *PASSAGE_KEY, "cik", exploded_sentences.alias("sentence_no", "sentence")
        )
        .filter(contains_series_word("sentence"))
        .withColumn("pairs", year_series(col("sentence")))
    )
    series = with_pushdown_barrier(parsed_sentences).filter(size("pairs") > 0)
    return materialize(
        series.withColumn("wording", extract_context_words("sentence")), "series"
    )


def uncovered_wordings(passages: DataFrame, specs: DataFrame) -> DataFrame:
    """Summarize series that match no variable by ``wording``, with counts, year range and an example."""
    series = series_sentences(passages)
    texts = series.select(
        struct(*SENTENCE_KEY).alias("place"), col("sentence").alias("text")
    )
    matched_keys = anchor_sentences(texts, specs).select("place.*")
    wording_stats = (
        series.join(matched_keys, SENTENCE_KEY, "left_anti")
        .groupBy("wording")
        .agg(
            count("*").alias("n_sentences"),
            count_distinct("doc_id").alias("n_docs"),
            count_distinct("cik").alias("n_companies"),
            F.min(array_min("pairs.obs_year")).alias("first_year"),
            F.max(array_max("pairs.obs_year")).alias("last_year"),
            F.min(struct(*SENTENCE_KEY, col("sentence").alias("example"))).alias(
                "first"
            ),
        )
    )
    return wording_stats.select(
        *wording_stats.columns[:-1], "first.example", "first.doc_id", "first.chunk_id"
    )


def locate_evidence(
    ground_truth: DataFrame,
    chunks: DataFrame,
    bounds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add ``found_ids``, the chunks that support each value, and a ``verdict`` on its citations.

    A chunk supports a number if one of its series pairs it with the observation year, and a label
    list if it contains every label. Other values and documents without chunks are filtered out.
    """
    labels = array_remove(normalize_labels("value_labels"), "")
    truth_values = (
        ground_truth.join(chunks.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("labels", labels)
        .filter(isnotnull("value_num") | (size("labels") > 0))
    )
    truth_values = materialize(truth_values, "labelled-values")

    numeric_values = truth_values.select(*TASK_KEY, "value_num").dropna()
    numeric_matches = look_up(
        year_pairs(chunks), numeric_values, ["doc_id", "obs_year"], ["chunk_id"]
    ).filter(fits(col("millions"), col("value_num"), bounds.tolerance))
    # A label list usually repeats for every year of a document, so deduplicate to search for it once.
    label_lists = truth_values.select("doc_id", "labels").dropna().distinct()
    label_matches = (
        look_up(
            chunks.withColumn("text", lower("text")),
            label_lists,
            ["doc_id"],
            ["chunk_id"],
        )
        .filter(forall("labels", lambda label: col("text").contains(label)))
        .join(truth_values, ["doc_id", "labels"])
    )
    evidence = (
        numeric_matches.select(*TASK_KEY, "chunk_id")
        .union(label_matches.select(*TASK_KEY, "chunk_id"))
        .groupBy(*TASK_KEY)
        .agg(sort_array(collect_set("chunk_id")).alias("found_ids"))
    )
    verdict = (
        when(isnull("found_ids"), "unsupported")
        .when(size("source_chunk_ids") == 0, "filled")
        .when(arrays_overlap("source_chunk_ids", "found_ids"), "confirmed")
        .otherwise("miscited")
    )
    return (
        truth_values.drop("labels")
        .join(evidence, TASK_KEY, "left")
        .withColumn("verdict", verdict)
    )
