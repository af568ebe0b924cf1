"""Extract labels, such as division names, from text with or without a vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    nullif,
    position,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from factmill.functions.name_lists import extract_listed_names, subject_pattern
from factmill.functions.text import sentences, strip, tokens
from factmill.functions.values import normalize_labels
from factmill.operators.sizing import as_literal_array
from factmill.sources.schemas import PASSAGE_KEY

# Up to this many labels are matched against every text; more are prefiltered with a join.
MAX_INLINE_LABELS = 1000
# Maximum length of the label prefix used as that join's key.
_LABEL_PREFIX_LENGTH = 8
_TRUNCATION_MARKER = "\N{HORIZONTAL ELLIPSIS}"


def clean_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Lowercase, strip and deduplicate each variable's labels, dropping empty ones."""
    labels = vocabulary.select("variable", strip(lower("label")).alias("label"))
    return labels.filter(col("label") != "").distinct()


def with_mentions(
    df: DataFrame,
    key: Sequence[str],
    text: Column | str,
    vocabulary: DataFrame,
    max_inline: int = MAX_INLINE_LABELS,
) -> DataFrame:
    """Add ``mentions``: the ``(variable, label)`` pairs whose label is a substring of ``text``.

    Matching is case-insensitive. Mentions are ordered by first occurrence, then by label length.
    """
    labels = clean_vocabulary(vocabulary)
    lowercased_df = df.withColumn("lowered", lower(text))
    candidates = as_literal_array(labels, max_inline)
    if candidates is None:
        lowercased_df = lowercased_df.join(
            _candidate_labels(lowercased_df, key, labels), list(key), "left"
        )
        candidates = coalesce("likely", array())

    def with_sort_key(entry: Column) -> Column:
        label = entry["label"]
        return struct(position(label, "lowered"), length(label), entry.alias("entry"))

    matches = F.filter(
        candidates, lambda entry: col("lowered").contains(entry["label"])
    )
    mentions = when(
        isnotnull("lowered"), sort_array(transform(matches, with_sort_key))["entry"]
    )
    return lowercased_df.select(*df.columns, mentions.alias("mentions"))


def _candidate_labels(
    lowercased_df: DataFrame, key: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Return, for each row, the labels whose prefix occurs in its text."""
    prefixes = labels.select(
        left("label", lit(_LABEL_PREFIX_LENGTH)).alias("opening"), "variable", "label"
    )
    prefix_lengths = prefixes.agg(collect_set(length("opening"))).first()[0]
    ngrams = [
        regexp_extract_all("lowered", lit(f"(?s)(?=(.{{{n}}}))."))
        for n in prefix_lengths
    ]
    return (
        lowercased_df.select(
            *key, explode(array_distinct(concat(*ngrams))).alias("opening")
        )
        .join(prefixes, "opening")
        .groupBy(*key)
        .agg(collect_list(struct("variable", "label")).alias("likely"))
    )


def labels_for_variable(mentions: Column | str, variable: Column) -> Column:
    """Return the labels in ``mentions`` that belong to ``variable``, preserving order."""
    return F.filter(mentions, lambda entry: entry["variable"] == variable)["label"]


def label_lists(
    passages: DataFrame, vocabulary: DataFrame, max_inline: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Return the matched ``labels`` for each passage and variable with a vocabulary match."""
    texts = passages.select(*PASSAGE_KEY, "text")
    labels_by_variable = transform(
        array_distinct(col("mentions")["variable"]),
        lambda name: struct(
            name.alias("variable"),
            labels_for_variable("mentions", name).alias("labels"),
        ),
    )
    mentions_df = with_mentions(texts, PASSAGE_KEY, "text", vocabulary, max_inline)
    return mentions_df.select(*PASSAGE_KEY, inline(labels_by_variable))


def open_label_lists(contexts: DataFrame) -> DataFrame:
    """Add ``labels`` and their ``source_text`` to contexts, without a vocabulary or training data.

    Only capitalised names in plain sentences are extracted. If labelled lists are available for
    training, ``ListTagger`` has much higher recall.

    The subject is identified by the variable's ``display_name`` (e.g. "divisions") and its search
    ``phrases``. The labels are the deduplicated names from all ``context`` sentences that list the
    subject, and the source text is those sentences. Both are null if no sentence matches.
    """

    def parse_sentence(sentence: Column) -> Column:
        names = extract_listed_names(sentence, col("subject"))
        return struct(names.alias("names"), sentence.alias("sentence"))

    def is_first_occurrence(name: Column, index: Column) -> Column:
        return array_position(transform("names", lower), lower(name)) == index + 1

    def extract_complete_sentences(part: Column) -> Column:
        # Drop an unfinished last sentence: a chunk may end mid-list, and a partial list is wrong.
        marked_sentences = sentences(concat(strip(part), lit(f" {_TRUNCATION_MARKER}")))
        return F.filter(
            marked_sentences, lambda sentence: ~sentence.endswith(_TRUNCATION_MARKER)
        )

    parts = split("context", r"(?m)^Part [0-9]+: ")
    complete_sentences = array_distinct(
        flatten(transform(parts, extract_complete_sentences))
    )
    listings = F.filter(
        transform(complete_sentences, parse_sentence),
        lambda parsed: size(parsed["names"]) > 0,
    )
    has_listings = size("listings") > 0
    return (
        contexts.withColumn(
            "subject", subject_pattern(col("display_name"), col("phrases"))
        )
        .withColumn("listings", listings)
        .withColumn("names", flatten("listings.names"))
        .select(
            *contexts.columns,
            when(has_listings, F.filter("names", is_first_occurrence)).alias("labels"),
            when(has_listings, array_join("listings.sentence", " ")).alias(
                "source_text"
            ),
        )
    )


def with_phrases(variables: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``phrases``: each variable's queries, tokenized and joined with single spaces."""
    phrase = nullif(array_join(tokens("query_text"), " "), lit(""))
    phrases = queries.groupBy("variable").agg(collect_set(phrase).alias("phrases"))
    return variables.join(phrases, "variable")


def unknown_labels(extracted_lists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary labels in open label lists, with a document count for each."""
    return (
        extracted_lists.select(
            "doc_id", "variable", explode(normalize_labels("labels")).alias("label")
        )
        .groupBy("variable", "label")
        .agg(count("*").alias("n_docs"), F.min("doc_id").alias("example_doc_id"))
        .join(clean_vocabulary(vocabulary), ["variable", "label"], "left_anti")
    )
