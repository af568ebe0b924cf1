"""Rule-based extraction of anchor sentences, monetary amounts, year series and known labels."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from factmill.functions.arrays import join_with_commas, let
from factmill.functions.money import (
    extract_amounts,
    contains_series_word,
    millions,
    year_series,
)
from factmill.functions.text import sentences
from factmill.functions.values import expected_value_type
from factmill.operators.labels import labels_for_variable, with_mentions
from factmill.operators.retrieval import TOPIC_KEY, context_parts, context_text
from factmill.operators.sizing import broadcast_if_small, with_config_arrays
from factmill.operators.tasks import explode_obs_years
from factmill.settings import RetrievalSettings
from factmill.sources.schemas import PASSAGE_KEY, TASK_KEY


def anchor_rules(specs: DataFrame) -> DataFrame:
    """Return the lowercased ``anchors`` and ``excludes`` of numeric variables that have an anchor."""

    def normalize_phrases(col_name: str) -> Column:
        non_empty = F.filter(coalesce(col_name, array()), lambda phrase: phrase != "")
        return transform(non_empty, lower).alias(col_name)

    numeric_specs = specs.filter(col("kind") == "numeric")
    rules = numeric_specs.select(
        "variable", normalize_phrases("anchors"), normalize_phrases("excludes")
    )
    return rules.filter(size("anchors") > 0)


def _has_anchors(lower_text: Column, rule: Column) -> Column:
    return forall(rule["anchors"], lambda phrase: lower_text.contains(phrase))


def _matches_rule(lower_text: Column, rule: Column) -> Column:
    is_excluded = exists(rule["excludes"], lambda phrase: lower_text.contains(phrase))
    return _has_anchors(lower_text, rule) & ~is_excluded


def anchor_sentences(texts: DataFrame, specs: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``sentence`` and numeric ``variable`` whose rule it matches.

    A sentence matches if it contains all of the variable's anchors and none of its excludes.
    Only texts containing all anchors of at least one variable are split into sentences. Supports
    streaming DataFrames.
    """
    passthrough_cols = texts.drop("text").columns
    candidate_rules = let(
        lower("text"),
        lambda text: F.filter("pack", lambda rule: _has_anchors(text, rule)),
    )
    sentence_array = when(size("rules") > 0, sentences("text"))
    matched_variables = F.filter(
        "rules", lambda rule: _matches_rule(col("lowered"), rule)
    )["variable"]
    return (
        with_config_arrays(texts, "pack", anchor_rules(specs))
        .withColumn("rules", candidate_rules)
        .select(
            *passthrough_cols,
            "rules",
            posexplode(sentence_array).alias("sentence_no", "sentence"),
        )
        .withColumn("lowered", lower("sentence"))
        .select(
            *passthrough_cols,
            "sentence_no",
            explode(matched_variables).alias("variable"),
            "sentence",
        )
    )


def money_amounts(passages: DataFrame) -> DataFrame:
    """Return one row per monetary amount in each passage, as raw text and in ``millions``."""
    amounts = posexplode(extract_amounts("text")).alias("amount_no", "amount_text")
    return passages.select(*PASSAGE_KEY, amounts).withColumn(
        "millions", millions(col("amount_text"))
    )


def explode_year_pairs(df: DataFrame) -> DataFrame:
    """Explode ``sentence`` into one row per (``obs_year``, ``millions``) pair in its year series."""
    passthrough_cols = df.drop("sentence").columns
    pairs = posexplode(year_series(col("sentence"))).alias("pair_no", "pair")
    candidates = df.filter(contains_series_word("sentence"))
    return candidates.select(*passthrough_cols, pairs).select(
        *passthrough_cols, "pair_no", "pair.*"
    )


def year_pairs(passages: DataFrame) -> DataFrame:
    """Extract (year, amount) pairs from every "respectively" sentence, regardless of variable."""
    sentence_array = when(contains_series_word("text"), sentences("text"))
    return explode_year_pairs(
        passages.select(
            *PASSAGE_KEY, posexplode(sentence_array).alias("sentence_no", "sentence")
        )
    )


def _extract_matching_series(text: Column, rule: Column) -> Column:
    """Return the sentences of ``text`` that match ``rule``, each with its (year, amount) ``pairs``."""
    sentence_array = when(
        let(lower(text), lambda lower_text: _has_anchors(lower_text, rule)),
        sentences(text),
    )
    series = transform(
        F.filter(sentence_array, lambda sentence: _matches_rule(lower(sentence), rule)),
        lambda sentence: struct(
            sentence.alias("sentence"), year_series(sentence).alias("pairs")
        ),
    )
    return coalesce(series, array())


def extract_by_rule(
    hits: DataFrame,
    passages: DataFrame,
    variables: DataFrame,
    vocabulary: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
    years: Collection[int] | None = None,
) -> DataFrame:
    """Return one row per task with its value, ``source_text``, ``tag``, context ``ids`` and ``error``.

    Numeric values come from the first matching sentence in the context that pairs the task's year
    with an amount. Categorical values are the vocabulary labels mentioned in the context. Each
    context is parsed once for all its years, and numeric contexts are reduced to their matching
    series before the shuffle.
    """
    is_categorical = col("kind") == "categorical"
    label_text = when(is_categorical, col("text"))
    rules = anchor_rules(variables).select("variable", struct("*").alias("rule"))

    def apply_rules(parts: DataFrame) -> DataFrame:
        extracted_cols = {
            "series": _extract_matching_series(col("text"), col("rule")),
            "text": label_text,
        }
        parts_with_rules = parts.join(broadcast_if_small(rules), "variable", "left")
        return parts_with_rules.withColumns(extracted_cols).drop("rule")

    variable_metadata = variables.select("variable", "kind", "tag")
    parts = col("parts")
    contexts = context_parts(hits, passages, variable_metadata, settings, apply_rules)
    context = when(is_categorical, context_text(parts))
    extractions = with_mentions(contexts, TOPIC_KEY, context, vocabulary).select(
        *contexts.drop("parts").columns,
        join_with_commas(parts["chunk_id"]).alias("ids"),
        flatten(parts["series"]).alias("series"),
        labels_for_variable("mentions", col("variable")).alias("labels"),
    )

    def get_year_amount(series: Column) -> Column:
        matching_pairs = F.filter(
            series["pairs"], lambda pair: pair["obs_year"] == col("obs_year")
        )
        return get(matching_pairs, 0)["millions"]

    evidence = get(
        F.filter("series", lambda series: get_year_amount(series).isNotNull()), 0
    )
    has_labels = size("labels") > 0
    value_type = (
        when(col("evidence").isNotNull(), "number")
        .when(has_labels, "labels")
        .otherwise("none")
    )
    error = when(expected_value_type(col("kind")).isNull(), "unknown_kind").when(
        value_type == "none", "not_found"
    )
    return (
        explode_obs_years(extractions, years)
        .withColumn("evidence", evidence)
        .select(
            *TASK_KEY,
            "cik",
            "doc_year",
            value_type.alias("value_type"),
            get_year_amount(col("evidence")).alias("value_num"),
            when(has_labels, col("labels")).alias("value_labels"),
            col("evidence.sentence").alias("source_text"),
            "tag",
            "ids",
            error.alias("error"),
        )
    )
