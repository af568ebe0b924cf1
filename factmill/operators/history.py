"""Track each company's latest figures and the changes between its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline_outer,
    lag,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sqrt,
    when,
)

from factmill.functions.arrays import sum_by
from factmill.functions.measures import fits
from factmill.operators.documents import (
    annual_reports,
    consecutive_reports,
    deduplicate_filings,
    with_filing_keys,
    unpivot_sections,
)
from factmill.operators.labels import with_mentions
from factmill.operators.sizing import partition_by
from factmill.operators.terms import count_terms
from factmill.settings import MatchThresholds
from factmill.sources.schemas import COMPANY_YEAR_KEY, PASSAGE_KEY
from factmill.sources.versioned import VersionedTable

_FACT_KEY = ["cik", "variable", "obs_year"]


class FactTable:
    """Table of the most recently reported value for each company, variable and year."""

    _SCHEMA = "cik string, variable string, obs_year int, value_num double, doc_id long, doc_year int"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA, _FACT_KEY)
        self.columns = self._table.columns

    def merge(self, extractions: DataFrame) -> None:
        """Upsert a batch of extractions, ignoring stale, duplicate and failed ones."""
        self._table.merge(
            extractions.dropna(subset=["cik", "value_num"]), ["doc_year", "doc_id"]
        )

    def figures(self) -> DataFrame:
        return self._table.current()


def restatements(
    extractions: DataFrame,
    passages: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return figures that differ from the value the company last reported for them."""
    # Window partitions stay small because only a few reports cover each observation year.
    report_window = Window.partitionBy(*_FACT_KEY).orderBy("doc_year")
    value = col("value_num")
    prior_value = col("prior_value")
    return (
        extractions.dropna(subset="value_num")
        .join(annual_reports(passages).select("doc_id"), "doc_id", "left_semi")
        .select(
            *_FACT_KEY,
            "doc_year",
            "value_num",
            lag("doc_year").over(report_window).alias("prior_year"),
            lag(value).over(report_window).alias("prior_value"),
        )
        .filter(value != prior_value)
        .withColumn("difference", value - prior_value)
        .withColumn("is_material", ~fits(value, prior_value, thresholds.tolerance))
    )


def label_changes(passages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the labels added or dropped between a company's consecutive annual reports."""
    mentions = (
        with_mentions(
            passages.select(*PASSAGE_KEY, "text"), PASSAGE_KEY, "text", vocabulary
        )
        .select(col("doc_id").alias("named_in"), inline_outer("mentions"))
        .dropna()
        .distinct()
    )
    report_ids = explode(array("doc_id", "prior_doc_id"))
    direction = when(col("named_in") == col("doc_id"), "added").otherwise("dropped")
    return (
        consecutive_reports(passages)
        .withColumn("named_in", report_ids)
        .join(mentions, "named_in")
        .withColumnRenamed("doc_year", "year")
        .groupBy("cik", "year", "variable", "label", "doc_id", "prior_doc_id")
        .agg(F.count("*").alias("n_reports"), F.max("named_in").alias("named_in"))
        .filter(col("n_reports") == 1)
        .withColumn("direction", direction)
        .select(
            "cik", "year", "variable", "label", "direction", "doc_id", "prior_doc_id"
        )
    )


def section_drift(filings: DataFrame) -> DataFrame:
    """Compute year-over-year cosine similarity and term changes per company and section."""
    keyed_filings = with_filing_keys(deduplicate_filings(filings)).filter(
        col("entity") != ""
    )
    sections = unpivot_sections(keyed_filings, *COMPANY_YEAR_KEY).filter(
        col("text") != ""
    )
    term_vectors = count_terms(partition_by(sections, "entity", "section")).select(
        *COMPANY_YEAR_KEY,
        "section",
        map_from_entries("terms").alias("counts"),
        sum_by("terms", lambda entry: entry["tf"].cast("long") * entry["tf"]).alias(
            "square"
        ),
    )

    def lag_column(name: str) -> Column:
        year_window = Window.partitionBy("entity", "section").orderBy("doc_year")
        return lag(name).over(year_window).alias(f"prior_{name}")

    def multiply_counts(_: Column, count: Column, prior_count: Column) -> Column:
        return coalesce(count.cast("long") * prior_count, lit(0))

    norm_product = sqrt(col("square").cast("double") * col("prior_square"))
    return (
        term_vectors.select(
            "*", lag_column("doc_year"), lag_column("counts"), lag_column("square")
        )
        .filter((col("prior_doc_year") + 1 == col("doc_year")) & (norm_product > 0))
        .withColumn(
            "products",
            map_values(map_zip_with("counts", "prior_counts", multiply_counts)),
        )
        .select(
            *COMPANY_YEAR_KEY,
            "section",
            (sum_by("products", lambda value: value) / norm_product).alias(
                "similarity"
            ),
            (size("products") - size("prior_counts")).alias("n_new_terms"),
            (size("products") - size("counts")).alias("n_dropped_terms"),
        )
    )
