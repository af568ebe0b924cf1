"""Extract lists of names, such as a firm's divisions, with a tagger trained on the ground truth.

Annotators provide the names for a document but not their positions. The statement that contains all
of them is used as the positive example, and the document's other statements as negatives. A single
tagger serves all variables. It is conditioned on the *subject*: the target variable and the cue
words from its title and queries. This lets it extract lists for variables that have no labels yet.

Every statement of every passage is tagged in place, so recall does not depend on retrieval and no
line is filtered out by format. The tagger scores its confidence and abstains when it is too low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    flatten,
    length,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    position,
    right,
    size,
    sort_array,
    split_part,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factmill.functions.arrays import join_with_commas, count_where, literal_array
from factmill.functions.name_lists import AMBIGUOUS_AND, is_off_topic
from factmill.functions.text import normalize, strip
from factmill.functions.values import normalize_labels
from factmill.learning.list_features import NOUN, build_cue_words
from factmill.learning.list_model import (
    SubjectCues,
    init_weights,
    gradients,
    predict_candidates,
)
from factmill.learning.mixing import fit_by_parameter_mixing
from factmill.operators.membership import filter_by_ids
from factmill.operators.ranking import top_k
from factmill.operators.retrieval import TOPIC_KEY
from factmill.operators.sizing import broadcast_if_small, union
from factmill.operators.skew import look_up
from factmill.sources.schemas import PASSAGE_KEY
from factmill.sources.storage import materialize, write_table

# Split into sentences, except after an abbreviation or between the items of a list.
_STATEMENT_END = (
    r"(?s)[ \r\n](?<=[.!?].)(?:(?<= )(?<!\b(?:\p{Lu}\p{L}{0,2}|Corp|[0-9]{1,2})\. )"
    r" *+(?=\p{Lu})|[ \r\n]*+(?<=\n)(?![\t•*–—-]|\(?\w{1,2}[.)] ))"
)
_NAMES_IN_A_ROW = r"\p{Lu}\p{L}*(?:,| and) \p{Lu}"
# Number of negative statements sampled per labelled list.
_NEGATIVES_PER_LIST = 20
_LISTS_PER_SHARD = 250
# Length of the passage suffix used to locate the overlap with the next passage.
_OVERLAP_CHARS = 30
_BLOCK_BYTES = 1 << 19
_PREDICTION_SCHEMA = (
    "variable string, labels array<string>, source_text string, confidence double"
)


@dataclass(frozen=True)
class TaggerSettings:
    """Training set size limits and confidence thresholds for the tagger."""

    max_lists: int = 5000
    min_lists: int = 10
    min_confidence: float = 0.5
    # Threshold for ambiguous lists like "Ports and Oil and Gas", which can be split several ways.
    min_doubtful_confidence: float = 0.95


def collect_subject_cues(variables: DataFrame) -> SubjectCues:
    """Collect the cue words for each ``variable`` from its ``display_name`` and ``phrases``."""
    rows = variables.select("variable", "display_name", "phrases").toLocalIterator()
    return {name: build_cue_words(title, phrases) for name, title, phrases in rows}


def get_labelled_lists(ground_truth: DataFrame) -> DataFrame:
    """Return the latest labelled list (``expected``, ``cited`` chunks) per document and variable."""
    lists = ground_truth.withColumn(
        "expected", array_remove(normalize_labels("value_labels"), "")
    )
    latest = max_by(
        struct("expected", col("source_chunk_ids").alias("cited")), "obs_year"
    )
    lists = (
        lists.where(size("expected") > 0)
        .groupBy(*TOPIC_KEY)
        .agg(latest.alias("latest"))
    )
    return lists.select(*TOPIC_KEY, "latest.*")


def build_training_examples(
    passages: DataFrame, labelled_lists: DataFrame, subjects: SubjectCues
) -> DataFrame:
    """Build training statements per ``variable``, with their ``labels`` and an ``is_own`` flag.

    If several statements contain all labels, prefer a cited one as the positive, then the longest.
    Documents whose list is not found are skipped, as are partial matches that may be truncated
    lists. Lists of other variables are always included, with ``is_own`` false. Negative sampling
    favours statements that mention a subject noun or contain consecutive names.
    """
    labelled_passages = passages.join(
        broadcast_if_small(labelled_lists.select("doc_id")), "doc_id", "left_semi"
    )
    n_matched = count_where("expected", lambda label: col("plain").contains(label))
    statements = materialize(
        look_up(
            explode_statements(labelled_passages),
            labelled_lists,
            ["doc_id"],
            PASSAGE_KEY,
        )
        .withColumn("plain", normalize("statement"))
        .select(
            *TOPIC_KEY,
            "statement",
            when(n_matched == size("expected"), col("expected")).alias("labels"),
            array_contains("cited", col("chunk_id")).alias("is_cited"),
            (n_matched <= ((col("at") > 0) & ~col("is_last")).cast("int")).alias(
                "is_other"
            ),
        ),
        "statements",
    )
    priority = struct("is_cited", length("statement"), "statement", "labels")
    lists = (
        statements.dropna(subset="labels")
        .groupBy(*TOPIC_KEY)
        .agg(F.max(priority).alias("best"))
    )
    lists = materialize(
        lists.select(*TOPIC_KEY, "best.statement", "best.labels"), "lists"
    )
    lists_by_doc = lists.groupBy("doc_id").agg(collect_list(struct("*")).alias("lists"))

    text = col("statement")
    doc_lists = col("lists")
    nouns = literal_array(_subject_nouns(subjects), "string")
    has_noun = exists(nouns, lambda noun: lower(text).contains(noun))
    weight = 1 + 3 * has_noun.cast("int") + 6 * text.rlike(_NAMES_IN_A_ROW).cast("int")
    negatives = (
        look_up(statements.where("is_other"), lists_by_doc, ["doc_id"], ["statement"])
        .where(array_contains(doc_lists["variable"], col("variable")))
        .where(~array_contains(doc_lists["statement"], text))
        .select(*TOPIC_KEY, text, array().cast("array<string>").alias("labels"))
    )
    sample_key = pmod(xxhash64(*TOPIC_KEY, text), lit(2**32)) / weight
    negatives = top_k(
        negatives, TOPIC_KEY, [sample_key, text], _NEGATIVES_PER_LIST
    ).drop("rank")
    list_examples = lists.select(*TOPIC_KEY).join(
        lists.withColumnRenamed("variable", "listed"), "doc_id"
    )
    list_examples = list_examples.withColumn(
        "is_own", col("listed") == col("variable")
    ).drop("listed")
    return union(list_examples, negatives.withColumn("is_own", lit(False)))


def explode_statements(passages: DataFrame) -> DataFrame:
    """Explode passages to one row per ``statement``, with position ``at`` and flag ``is_last``."""
    split = passages.select(
        *PASSAGE_KEY, F.split(strip("text"), _STATEMENT_END).alias("all")
    )
    exploded = split.select("*", posexplode("all").alias("at", "statement"))
    return exploded.withColumn("is_last", col("at") == size("all") - 1).drop("all")


@dataclass(frozen=True)
class ListTagger:
    """Tags lists of names using the ``weights`` of a ``list_model``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        labelled_lists: DataFrame,
        subjects: SubjectCues,
        settings: TaggerSettings = TaggerSettings(),
    ) -> ListTagger | None:
        """Train on a sample from ``get_labelled_lists``; return None if too few match a passage."""
        eligible = labelled_lists.where(col("variable").isin(list(subjects)))
        eligible = eligible.join(
            passages.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sample = materialize(
            eligible.orderBy(xxhash64(*TOPIC_KEY)).limit(settings.max_lists), "lists"
        )
        examples = materialize(
            build_training_examples(passages, sample, subjects), "list-examples"
        )
        n_lists = examples.where("is_own").count()
        if n_lists < settings.min_lists:
            return None
        n_shards = 1 + n_lists // _LISTS_PER_SHARD
        return cls(
            fit_by_parameter_mixing(
                examples, partial(gradients, subjects), init_weights(), n_shards
            )
        )

    @classmethod
    def blank(cls) -> ListTagger:
        """Return an untrained tagger, which makes no confident predictions."""
        return cls(init_weights())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ListTagger:
        tagger = cls.blank()
        saved_weights = spark.read.parquet(path).toArrow()
        tagger.weights[saved_weights["place"].to_numpy()] = saved_weights[
            "weight"
        ].to_numpy()
        return tagger

    def save(self, spark: SparkSession, path: str) -> None:
        indices = np.flatnonzero(self.weights)
        weights = pa.table({"place": indices, "weight": self.weights[indices]})
        write_table(spark.createDataFrame(weights), path)

    def read_lists(
        self,
        passages: DataFrame,
        subjects: SubjectCues,
        settings: TaggerSettings = TaggerSettings(),
    ) -> DataFrame:
        """Extract ``labels`` for each document and variable that has a confidently predicted list.

        Names from all such lists are deduplicated in document order, keeping the first spelling.
        ``source_text`` quotes the lists, ``ids`` identifies their passages, and ``confidence`` is
        their minimum probability. A list that crosses into the next passage is extracted in full.
        Lists whose lead-in refers to subsidiaries or marks them as outdated are excluded.
        """
        tagged = materialize(self.tag(explode_statements(passages), subjects), "tagged")
        last_statements = (
            tagged.where("is_last")
            .select(*PASSAGE_KEY, "at", "is_last", "statement")
            .distinct()
        )
        extended = materialize(
            _extend_across_passages(last_statements, passages), "seams"
        )
        # Drop text repeated from the previous passage, since the overlap may start mid-name.
        overlaps = extended.select("doc_id", col("chunk_id") + 1, "statement").toDF(
            *PASSAGE_KEY, "whole"
        )
        is_duplicate = coalesce(col("whole").contains(col("statement")), lit(False))
        interior = (
            tagged.where(~col("is_last"))
            .join(overlaps, PASSAGE_KEY, "left")
            .where(~is_duplicate)
        )
        lists = union(interior.drop("whole"), self.tag(extended, subjects))
        lead_in = split_part("source_text", col("labels")[0], lit(1))
        is_relevant = ~is_off_topic(
            lead_in, lit("|".join(map(re.escape, _subject_nouns(subjects))))
        )
        is_ambiguous = col("source_text").rlike(AMBIGUOUS_AND)
        threshold = when(is_ambiguous, settings.min_doubtful_confidence)
        is_confident = col("confidence") >= threshold.otherwise(settings.min_confidence)
        return _merge_lists(lists.where(is_relevant & is_confident))

    def tag(self, df: DataFrame, subjects: SubjectCues) -> DataFrame:
        """Tag each ``statement``, returning one row per candidate list and variable."""
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)
        prediction_schema = to_arrow_schema(StructType.fromDDL(_PREDICTION_SCHEMA))
        output_columns = df.columns + prediction_schema.names

        def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                if candidates := list(
                    predict_candidates(
                        broadcast_weights.value,
                        block["statement"].to_pylist(),
                        subjects,
                    )
                ):
                    row_indices, *columns = map(list, zip(*candidates))
                    inputs = block.take(row_indices)
                    predictions = pa.record_batch(columns, schema=prediction_schema)
                    yield pa.record_batch(
                        inputs.columns + predictions.columns, output_columns
                    )

        return df.mapInArrow(tag_batches, f"{df.schema.toDDL()}, {_PREDICTION_SCHEMA}")


def _subject_nouns(subjects: SubjectCues) -> list[str]:
    return sorted(
        {word for cues in subjects.values() for word in cues if cues[word] == NOUN}
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch["statement"]).to_numpy()) // _BLOCK_BYTES
        )
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def _extend_across_passages(
    last_statements: DataFrame, passages: DataFrame
) -> DataFrame:
    """Extend the last ``statement`` of each passage with its continuation in the next passage."""
    next_passages = passages.select(
        "doc_id", (col("chunk_id") - 1).alias("chunk_id"), "text"
    )
    keyed = (
        df.withColumn("key", xxhash64(*PASSAGE_KEY))
        for df in (next_passages, last_statements)
    )
    suffix = right("statement", lit(_OVERLAP_CHARS))
    suffix_pos = position(suffix, "text")
    continuation = when(
        suffix_pos > 0, substr("text", suffix_pos + length(suffix))
    ).otherwise(concat(lit("\n"), "text"))
    full_statement = F.split(
        concat_ws("", "statement", continuation), _STATEMENT_END, 2
    )[0]
    joined = last_statements.join(filter_by_ids(*keyed, "key"), PASSAGE_KEY, "left")
    return joined.withColumn("statement", strip(full_statement)).select(
        *last_statements.columns
    )


def _merge_lists(lists: DataFrame) -> DataFrame:
    def is_first_occurrence(name: Column, index: Column) -> Column:
        return array_position(transform("names", lower), lower(name)) == index + 1

    # Deduplicate first so that a repeated list is collected only once.
    earliest = F.min(
        struct("chunk_id", "at", "labels", "source_text", "confidence")
    ).alias("list")
    deduplicated = lists.groupBy(*TOPIC_KEY, normalize_labels("labels")).agg(earliest)
    return (
        deduplicated.groupBy(*TOPIC_KEY)
        .agg(sort_array(collect_list("list")).alias("lists"))
        .withColumn("names", flatten("lists.labels"))
        .select(
            *TOPIC_KEY,
            F.filter("names", is_first_occurrence).alias("labels"),
            array_join("lists.source_text", " ").alias("source_text"),
            join_with_commas(array_distinct("lists.chunk_id")).alias("ids"),
            array_min("lists.confidence").alias("confidence"),
        )
    )
