"""Jobs that train, save and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from factmill.learning import confidence, evidence
from factmill.learning.clusters import DocumentClusters
from factmill.learning.embeddings import Embeddings, explode_sentences
from factmill.learning.sections import SectionClassifier, build_section_examples
from factmill.learning.value_extractor import ValueExtractor
from factmill.operators.documents import aggregate_reports
from factmill.operators.scoring import accuracy_columns
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.truth import cited_passages
from factmill.plans.inputs import JobInputs
from factmill.settings import MODEL_BUCKETS, RunSettings
from factmill.sources.reports import write_json
from factmill.sources.schemas import RUN_TASK_KEY
from factmill.sources.storage import materialize, resolve_output_root, write_table


def learn_query_terms(
    spark: SparkSession, data_dir: str, n_terms: int = 10
) -> DataFrame:
    """Learn query terms for each variable from cited evidence, to replace hand-written queries."""
    inputs = JobInputs(spark, data_dir)
    citations = cited_passages(inputs.truth(), inputs.table("passages"))
    return evidence.select_top_terms(
        evidence.build_evidence_examples(inputs.passages(), citations), n_terms
    )


def learn_evidence_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2008,
) -> DataFrame:
    """Train a per-variable passage ranker on older reports and apply it to newer ones.

    Saves the model to ``evidence_ranker`` and its hit rate on the held-out reports to
    ``evidence_ranker_quality``.
    """
    root = resolve_output_root(spark, output_dir)
    inputs = JobInputs(spark, data_dir)
    passages = inputs.passages()
    queries = inputs.queries()
    test_docs = aggregate_reports(inputs.table("passages")).filter(
        col("doc_year") > last_training_year
    )
    citations = cited_passages(inputs.truth(), inputs.table("passages"))
    query_variables = broadcast_if_small(queries.select("variable"))
    citations = materialize(
        citations.join(query_variables, "variable", "left_semi"), "citations"
    )

    ranker = evidence.fit_ranker(
        passages, citations.join(test_docs, "doc_id", "left_anti"), queries
    )
    ranker = write_table(ranker, f"{root}/evidence_ranker")
    ranked_passages = evidence.rank_passages(
        passages.join(test_docs, "doc_id", "left_semi"), ranker
    )
    ranked_passages = materialize(ranked_passages, "ranked-passages")
    trained_variables = broadcast_if_small(ranker.select("variable"))
    test_citations = citations.join(test_docs, "doc_id", "left_semi").join(
        trained_variables, "variable", "left_semi"
    )
    write_json(
        evidence.hit_rate(ranked_passages, test_citations),
        f"{root}/evidence_ranker_quality",
    )
    return ranked_passages


def learn_value_extractor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2008,
    buckets: int = MODEL_BUCKETS,
) -> DataFrame:
    """Train a numeric value extractor on older labelled reports and apply it to newer reports.

    Requires no anchors, queries or LLM. Saves the model to ``value_extractor``.
    """
    inputs = JobInputs(spark, data_dir)
    numeric_variables = (
        inputs.table("variable_specs")
        .filter(col("kind") == "numeric")
        .select("variable")
    )
    truth = inputs.truth().join(
        broadcast_if_small(numeric_variables), "variable", "left_semi"
    )
    test_docs = aggregate_reports(inputs.table("passages")).filter(
        col("doc_year") > last_training_year
    )
    passages = inputs.passages()
    test_docs = broadcast_if_small(test_docs.select("doc_id"))
    train_passages = passages.join(test_docs, "doc_id", "left_anti")
    extractor = ValueExtractor.fit(train_passages, truth, buckets=buckets)
    extractor.save(f"{resolve_output_root(spark, output_dir)}/value_extractor")
    return extractor.extract(passages.join(test_docs, "doc_id", "left_semi"))


def learn_answer_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Predict the probability that each answer is correct, to identify reliable unlabelled ones.

    Saves the model to ``confidence_model`` and its metrics on held-out documents to
    ``confidence_quality``.
    """
    root = resolve_output_root(spark, output_dir)
    scored_runs = JobInputs(spark, data_dir, settings).judged_runs()
    features = materialize(
        confidence.extract_answer_signals(scored_runs, settings.bounds), "signals"
    )
    model = write_table(confidence.fit_confidence(features), f"{root}/confidence_model")
    predictions = confidence.predict_confidence(features, model)
    write_json(confidence.confidence_quality(predictions), f"{root}/confidence_quality")
    return predictions.select(
        *RUN_TASK_KEY, col("label").isNotNull().alias("is_labelled"), "p_match"
    )


def learn_section_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = MODEL_BUCKETS,
) -> DataFrame:
    """Fit a section classifier on the train split and apply it to the other splits.

    Saves the model to ``section_classifier`` and its accuracy to ``section_classifier_quality``.
    """
    root = resolve_output_root(spark, output_dir)
    filings = JobInputs(spark, data_dir).filings()
    is_training = col("split") == "train"
    classifier = SectionClassifier.fit(
        build_section_examples(filings.filter(is_training), buckets)
    )
    classifier.save(spark, f"{root}/section_classifier")
    predictions = classifier.predict(
        build_section_examples(filings.filter(~is_training), buckets)
    )
    predictions = materialize(predictions, "predicted-sections")
    metrics = predictions.groupBy("split").agg(
        *accuracy_columns(expr("predicted = section"))
    )
    write_json(metrics, f"{root}/section_classifier_quality")
    return predictions.drop("split")


def cluster_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    buckets: int = MODEL_BUCKETS,
) -> DataFrame:
    """Group reports into 10 ``clusters`` by vocabulary, as a proxy for line of business."""
    path = f"{resolve_output_root(spark, output_dir)}/clusters"
    passages = JobInputs(spark, data_dir).passages()
    _, assignments = DocumentClusters.fit(passages, path, seed=seed, buckets=buckets)
    return assignments


def search_learned_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    buckets: int = MODEL_BUCKETS,
) -> DataFrame:
    """Train and save ``embeddings``; use them to retrieve 2 passages per document and variable."""
    inputs = JobInputs(spark, data_dir)
    sentences = materialize(explode_sentences(inputs.passages()), "sentences")
    embeddings = Embeddings.fit(sentences, buckets=buckets, seed=seed)
    embeddings.save(spark, f"{resolve_output_root(spark, output_dir)}/embeddings")
    return embeddings.retrieve(sentences, inputs.queries())
