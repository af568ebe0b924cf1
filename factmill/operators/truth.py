"""Parse hand-labelled ground truth from nested JSON files into one expected value per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    isnull,
    lit,
    map_entries,
    max_by,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from factmill.functions import values
from factmill.functions.arrays import let
from factmill.operators.sizing import broadcast_if_small, with_pushdown_barrier
from factmill.operators.strict_json import with_json
from factmill.sources.schemas import PASSAGE_KEY, TASK_KEY
from factmill.sources.storage import materialize
from factmill.sources.versioned import deduplicate_by_key

# Deduplication order for a document's usable files: the file that sorts highest is kept.
FILE_PRECEDENCE = ["saved_at", "file_id"]

ENTRIES_TYPE = (
    "array<struct<obs_year: int, facts: array<struct<variable: string, value_type: string, "
    "value_num: double, value_labels: array<string>, source_chunk_ids: array<long>>>>>"
)


def _parse_fact(variable: Column, annotation: Column) -> Column:
    value = values.json_field(annotation, "value")
    raw_ids = coalesce(
        values.json_field(annotation, "source_chunk_ids", "array<variant>"), array()
    )
    valid_ids = array_compact(transform(raw_ids, values.json_integer))
    source_chunk_ids = sort_array(array_distinct(valid_ids))

    def parse_value(schema: Column) -> Column:
        number = values.json_number(value, schema)
        labels = values.json_labels(value, schema)
        return struct(
            schema.alias("shape"), number.alias("number"), labels.alias("labels")
        )

    def build_fact(parsed: Column) -> Column:
        return struct(
            variable.alias("variable"),
            values.value_type(
                parsed["shape"], parsed["number"], parsed["labels"]
            ).alias("value_type"),
            parsed["number"].alias("value_num"),
            parsed["labels"].alias("value_labels"),
            source_chunk_ids.alias("source_chunk_ids"),
        )

    return let(let(schema_of_variant(value), parse_value), build_fact)


def _parse_entry(entry: Column) -> Column:
    members = map_entries(values.json_field(entry, "variables", "map<string, variant>"))
    facts = transform(
        members, lambda member: _parse_fact(member["key"], member["value"])
    )
    return struct(
        values.json_integer(values.json_field(entry, "year"))
        .try_cast("int")
        .alias("obs_year"),
        coalesce(facts, array()).alias("facts"),
    )


def parse_files(annotations: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into ``entries``, recording any failure reason in ``problem``."""
    raw_entries = values.json_field("json", "ground_truth", "array<variant>")
    parse_error = (
        when(col("body").isNull(), "no_body")
        .when(col("json").isNull(), "not_json")
        .when(col("entries").isNull(), "no_ground_truth_list")
    )
    entries = transform(raw_entries, _parse_entry)
    parsed_df = with_json(annotations, col("body")).withColumn("entries", entries)
    return with_pushdown_barrier(
        parsed_df.select(
            "file_id", "doc_id", "saved_at", "entries", parse_error.alias("problem")
        )
    )


def usable_files(files: DataFrame) -> DataFrame:
    """Return the files that parsed into a list of entries."""
    return files.filter(col("problem").isNull()).drop("problem")


def unusable_files(files: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the reason in ``problem``."""
    return files.filter(col("problem").isNotNull()).drop("entries")


def flatten_files(files: DataFrame) -> DataFrame:
    """Flatten to one row per file, year and variable, using only the last entry for each year."""

    def is_last_for_year(entry: Column, index: Column) -> Column:
        later_years = F.slice("years", index + 2, size("years"))
        is_superseded = array_position(later_years, entry["obs_year"]) > 0
        return entry["obs_year"].isNotNull() & ~is_superseded

    return (
        files.withColumn("years", col("entries")["obs_year"])
        .select("doc_id", "file_id", inline(F.filter("entries", is_last_for_year)))
        .select("doc_id", "file_id", "obs_year", inline("facts"))
        .select(*TASK_KEY, "file_id", *values.VALUE_COLUMNS, "source_chunk_ids")
    )


def current_truth(files: DataFrame) -> DataFrame:
    """Return each task's expected value from the latest usable parsed file for its document."""
    return flatten_files(
        deduplicate_by_key(usable_files(files), ["doc_id"], FILE_PRECEDENCE)
    )


def ground_truth(annotations: DataFrame) -> DataFrame:
    """Parse the raw annotation files and return each task's expected value."""
    return current_truth(parse_files(annotations))


def cited_passages(truth: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the distinct existing passages that labellers cited as evidence per ``variable``."""
    citations = truth.select(
        "doc_id", "variable", explode("source_chunk_ids").alias("chunk_id")
    )
    return citations.distinct().join(passages.select(*PASSAGE_KEY), PASSAGE_KEY)


def audit_files(
    files: DataFrame, specs: DataFrame, known_documents: DataFrame
) -> DataFrame:
    """Report each parsed file's ``status`` and its count of each type of labelling error."""
    expected_types = specs.select(
        "variable", values.expected_value_type(col("kind")).alias("needed")
    )
    years = array_compact(col("entries")["obs_year"])
    facts = flatten(col("entries")["facts"])
    counts = {
        "n_entries": size("entries"),
        "n_no_year": size("entries") - size(years),
        "n_repeated_years": size(years) - size(array_distinct(years)),
        "n_values": size(facts),
    }
    is_usable = col("problem").isNull()
    file_stats = files.withColumns(
        {name: when(is_usable, count) for name, count in counts.items()}
    )
    fact_types = transform(
        facts,
        lambda fact: fact.dropFields(*values.VALUE_COLUMNS[1:], "source_chunk_ids"),
    )
    file_stats = materialize(
        file_stats.withColumn("facts", fact_types).drop("entries"), "truth-audit"
    )

    error_checks = {
        "n_unregistered": col("variable").isNotNull() & isnull("is_registered"),
        "n_wrong_type": col("needed") != col("value_type"),
    }
    registered_variables = broadcast_if_small(
        expected_types.withColumn("is_registered", lit(True))
    )
    error_counts = (
        file_stats.filter(is_usable)
        .select("file_id", inline_outer("facts"))
        .join(registered_variables, "variable", "left")
        .groupBy("file_id")
        .agg(
            *(
                count_if(check).cast("int").alias(name)
                for name, check in error_checks.items()
            )
        )
    )

    latest_file_id = max_by("file_id", when(is_usable, struct(*FILE_PRECEDENCE)))
    known_doc_ids = known_documents.select(
        "doc_id", lit(True).alias("doc_known")
    ).distinct()
    documents = (
        file_stats.groupBy("doc_id")
        .agg(latest_file_id.alias("current_file"))
        .join(known_doc_ids, "doc_id", "left")
        .fillna({"doc_known": False})
    )
    status = (
        when(~is_usable, "unusable")
        .when(col("file_id") == col("current_file"), "current")
        .otherwise("superseded")
    )
    audit_df = file_stats.join(documents, "doc_id").join(
        error_counts, "file_id", "left"
    )
    return audit_df.select(
        "file_id", "doc_id", status.alias("status"), "doc_known", *counts, *error_checks
    )
