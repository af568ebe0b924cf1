"""Jobs for open-vocabulary extraction of name lists, such as business divisions, from reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, col, count, count_if, lit

from factmill.functions.measures import jaccard
from factmill.functions.values import format_labels, normalize_labels
from factmill.learning.list_tagger import (
    ListTagger,
    get_labelled_lists,
    collect_subject_cues,
)
from factmill.operators import labels
from factmill.operators.documents import aggregate_reports
from factmill.operators.index import PassageIndex
from factmill.operators.membership import filter_by_ids
from factmill.operators.retrieval import (
    TOPIC_KEY,
    build_contexts,
    query_hits,
    build_topics,
)
from factmill.operators.sizing import inline_if_small, union
from factmill.operators.truth import ground_truth
from factmill.plans.inputs import JobInputs
from factmill.settings import RunSettings
from factmill.sources.reports import write_json
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import materialize, resolve_output_root

_LOG = logging.getLogger(__name__)


def extract_open_label_lists(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    tagger_dir: str | None = None,
) -> DataFrame:
    """Extract each document's top-level names, such as its divisions, without a fixed vocabulary.

    Returns one row per document and categorical variable, including the source text. Loads the
    tagger from ``tagger_dir`` if given, and otherwise trains one on the ground truth. If there are
    too few labelled lists to train on, falls back to pattern matching on plain sentences and
    leaves ``confidence`` null.
    """
    return _format_label_lists(
        _extract_open_lists(
            JobInputs(spark, data_dir, settings), "passages", tagger_dir
        )
    )


def extract_freeform_label_lists(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    tagger_dir: str | None = None,
) -> DataFrame:
    """Extract names from prose, bulleted lists and numbered lists in ``freeform_passages``.

    See ``extract_open_label_lists`` for details.
    """
    return _format_label_lists(
        _extract_open_lists(
            JobInputs(spark, data_dir, settings), "freeform_passages", tagger_dir
        )
    )


def suggest_new_labels(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = RunSettings(),
    tagger_dir: str | None = None,
) -> DataFrame:
    """List out-of-vocabulary names found in reports, which rule-based extraction misses."""
    inputs = JobInputs(spark, data_dir, settings)
    label_lists = _extract_open_lists(inputs, "passages", tagger_dir)
    return labels.unknown_labels(label_lists, inputs.table("label_vocab"))


def learn_list_tagger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2008,
) -> DataFrame:
    """Train a list tagger on older reports and evaluate it on the labelled lists of newer ones.

    Returns each test list with its ``jaccard`` score against the ground truth (0 if the tagger
    abstains). Saves the model to ``list_tagger`` and per-corpus means to ``list_tagger_quality``.
    """
    root = resolve_output_root(spark, output_dir)
    inputs = JobInputs(spark, data_dir)
    subject_cues, (passages, labelled_lists) = collect_subject_cues(
        _categorical_variables(inputs)
    ), _load_training_examples(inputs)
    doc_metadata = aggregate_reports(passages, F.min("corpus").alias("corpus"))
    labelled_lists = labelled_lists.filter(
        col("variable").isin(list(subject_cues))
    ).join(doc_metadata, "doc_id")
    labelled_lists = materialize(labelled_lists, "labelled")
    is_test = col("doc_year") > last_training_year
    tagger = (
        ListTagger.fit(passages, labelled_lists.filter(~is_test), subject_cues)
        or ListTagger.blank()
    )
    tagger.save(spark, f"{root}/list_tagger")

    test_lists = labelled_lists.filter(is_test)
    predictions = tagger.read_lists(filter_by_ids(passages, test_lists), subject_cues)
    jaccard_score = coalesce(jaccard(normalize_labels("labels"), "expected"), lit(0.0))
    scored_lists = test_lists.join(predictions, TOPIC_KEY, "left").select(
        *TOPIC_KEY,
        "corpus",
        *(format_labels(name).alias(name) for name in ("labels", "expected")),
        "confidence",
        jaccard_score.alias("jaccard"),
    )
    scored_lists = materialize(scored_lists, "scored-lists")
    metrics = scored_lists.groupBy("corpus", "variable").agg(
        count("*").alias("n_lists"),
        count("labels").alias("n_answered"),
        count_if(col("jaccard") == 1).alias("n_exact"),
        avg("jaccard").alias("mean_jaccard"),
    )
    write_json(metrics, f"{root}/list_tagger_quality")
    return scored_lists


def _categorical_variables(inputs: JobInputs) -> DataFrame:
    variables = inputs.variables().filter(col("kind") == "categorical")
    return inline_if_small(
        labels.with_phrases(
            variables.select("variable", "display_name"), inputs.queries()
        )
    )


def _load_training_examples(inputs: JobInputs) -> tuple[DataFrame, DataFrame]:
    """Return the passages and labelled lists of every ``corpus`` that has ground truth."""
    passages = inputs.passages().withColumn("corpus", lit("passages"))
    annotation_files = inputs.annotations()
    if inputs.has("freeform_passages") and inputs.has("freeform_annotations"):
        freeform = inputs.table("freeform_passages", PASSAGE_KEY)
        passages = union(
            passages, freeform.withColumn("corpus", lit("freeform_passages"))
        )
        annotation_files = union(
            annotation_files, inputs.table("freeform_annotations", ["file_id"])
        )
    return passages, get_labelled_lists(ground_truth(annotation_files))


def _extract_open_lists(
    inputs: JobInputs, corpus: str, tagger_dir: str | None
) -> DataFrame:
    passages = inputs.table(corpus, PASSAGE_KEY)
    variables = _categorical_variables(inputs)
    subject_cues = collect_subject_cues(variables)
    if tagger_dir is not None:
        tagger = ListTagger.load(inputs.spark, tagger_dir)
    else:
        tagger = ListTagger.fit(*_load_training_examples(inputs), subject_cues)
    if tagger is not None:
        topics = build_topics(inputs.table(corpus), variables.select("variable"))
        return topics.join(tagger.read_lists(passages, subject_cues), TOPIC_KEY, "left")

    _LOG.warning("too few labelled lists to learn from; only plain sentences are read")
    queries = inline_if_small(inputs.queries().join(variables, "variable", "left_semi"))
    hits = query_hits(PassageIndex.fit(passages), queries, inputs.settings.retrieval)
    contexts = build_contexts(
        hits, inputs.table(corpus), variables, inputs.settings.retrieval
    )
    return labels.open_label_lists(contexts).withColumn(
        "confidence", lit(None).cast("double")
    )


def _format_label_lists(label_lists: DataFrame) -> DataFrame:
    return label_lists.select(
        *TOPIC_KEY,
        format_labels("labels").alias("labels"),
        coalesce(array_size("labels"), lit(0)).alias("n_labels"),
        "source_text",
        coalesce("ids", lit("")).alias("ids"),
        "confidence",
    )
