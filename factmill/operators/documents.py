"""Build documents from raw filings: derive keys, assemble text and deduplicate."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from factmill.functions import filings as filing
from factmill.functions.text import heading_pieces, is_blank
from factmill.operators.membership import filter_by_ids
from factmill.sources.schemas import COMPANY_YEAR_KEY, SECTIONS
from factmill.sources.storage import Folder
from factmill.sources.versioned import VersionedTable


class DocumentIdCollision(ValueError):
    """Raised when two documents would share an id, which could mix up their results."""


def with_filing_keys(filings: DataFrame) -> DataFrame:
    """Add ``entity``, ``doc_year`` (null if invalid) and ``split_ord`` without reading sections."""
    return filings.withColumns(
        {
            "entity": filing.entity(),
            "doc_year": filing.report_year(),
            "split_ord": filing.split_order(col("split")),
        }
    )


def assemble_filings(filings: DataFrame) -> DataFrame:
    """Add filing keys, concatenate sections into ``text`` and flag any validation ``problem``."""
    problem = when(col("doc_year").isNull(), "bad_year").when(
        F.size(filing.non_empty_sections()) == 0, "empty_document"
    )
    assembled = with_filing_keys(filings).withColumns(
        {"text": filing.document_text(), "problem": problem}
    )
    return assembled.drop(*SECTIONS)


def first_in_reading_order(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the first filing, ordered by ``split_ord`` and ``doc_id``."""
    return min_by(value, struct("split_ord", "doc_id"))


def build_filing_registry(filings: DataFrame) -> DataFrame:
    """Return the first filing's ``doc_id`` and the ``n_candidates`` count per company and year."""
    return (
        with_filing_keys(filings)
        .filter(col("doc_year").isNotNull())
        .groupBy(*COMPANY_YEAR_KEY)
        .agg(
            first_in_reading_order("doc_id").alias("doc_id"),
            count("*").alias("n_candidates"),
        )
    )


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Keep the first filing for each company and year.

    Ids are selected using only the key columns, so a frequent filer's text is never concentrated
    in one task. The full rows are then filtered by id without a shuffle.
    """
    return filter_by_ids(filings, build_filing_registry(filings))


def first_documents(filings: DataFrame) -> DataFrame:
    """Assemble the first filing per company and year. Empty ones are dropped with no fallback."""
    return (
        assemble_filings(deduplicate_filings(filings))
        .filter(col("problem").isNull())
        .drop("problem")
    )


def unusable_filings(filings: DataFrame) -> DataFrame:
    """Return the filings that fail validation, with the reason in ``problem``."""
    invalid = assemble_filings(filings).filter(col("problem").isNotNull())
    return invalid.select("doc_id", "cik", "year", "file_name", "problem")


def split_on_headings(documents: DataFrame) -> DataFrame:
    """Split documents into one row per heading and per text segment between headings."""
    segments = documents.select(
        "doc_id", posexplode(heading_pieces("text")).alias("piece_no", "p")
    )
    return segments.select("doc_id", "piece_no", "p.*")


def unpivot_sections(filings: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per filing and ``section``, including rows with null ``text``."""
    return filings.unpivot(list(id_cols), SECTIONS, "section", "text")


def section_coverage(filings: DataFrame) -> DataFrame:
    """Count null, empty, blank and populated values per year (-1 if invalid) and section."""
    with_year = filings.withColumn("doc_year", coalesce(filing.report_year(), lit(-1)))
    text = col("text")
    filled_chars = when(~is_blank(text), length(text)).otherwise(0).cast("long")
    sections = unpivot_sections(with_year, "doc_year").withColumn(
        "filled_chars", filled_chars
    )
    return sections.groupBy("doc_year", "section").agg(
        count("*").alias("n_filings"),
        count_if(text.isNull()).alias("n_null"),
        count_if(text == "").alias("n_empty"),
        count_if((text != "") & (col("filled_chars") == 0)).alias("n_blank"),
        count_if(col("filled_chars") > 0).alias("n_filled"),
        F.sum("filled_chars").alias("total_chars"),
        F.max("filled_chars").alias("max_chars"),
    )


def matches_companies(ciks: Collection[str] | None, cik_col: str = "cik") -> Column:
    """Build a predicate matching ``ciks``, ignoring leading zeros. None matches every row."""
    return (
        lit(True)
        if ciks is None
        else filing.entity(cik_col).isin({c.lstrip("0") for c in ciks})
    )


def filter_by_companies(passages: DataFrame, ciks: Collection[str] | None) -> DataFrame:
    """Filter passages to the given companies, or return all passages if ``ciks`` is None.

    Raises ``LookupError`` if a company has no passages, since its id is most likely mistyped.
    """
    if ciks is None:
        return passages
    filtered = passages.filter(matches_companies(ciks))
    found = filtered.agg(collect_set(filing.entity())).first()[0]
    missing = {cik.lstrip("0") for cik in ciks}.difference(found)
    if missing:
        raise LookupError(f"no usable filing of {', '.join(sorted(missing))}")
    return filtered


def aggregate_reports(passages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first passage's ``cik`` and ``doc_year`` per document, plus ``extra_aggs``."""
    cik, doc_year = (min_by(name, "chunk_id") for name in ("cik", "year"))
    return passages.groupBy("doc_id").agg(
        cik.alias("cik"), doc_year.alias("doc_year"), *extra_aggs
    )


def annual_reports(passages: DataFrame) -> DataFrame:
    """Return the report with the smallest ``doc_id`` for each non-null ``cik`` and year."""
    reports = aggregate_reports(passages).filter(col("cik").isNotNull())
    return reports.groupBy("cik", "doc_year").agg(F.min("doc_id").alias("doc_id"))


def consecutive_reports(passages: DataFrame) -> DataFrame:
    """Return annual reports whose company also has a prior-year report, with ``prior_doc_id``."""
    year_window = Window.partitionBy("cik").orderBy("doc_year")
    is_consecutive = lag("doc_year").over(year_window) + 1 == col("doc_year")
    prior_doc_id = when(is_consecutive, lag("doc_id").over(year_window))
    return (
        annual_reports(passages)
        .withColumn("prior_doc_id", prior_doc_id)
        .dropna(subset="prior_doc_id")
    )


class DocumentStore:
    """Table of assembled documents, one per company and year, each with a unique id.

    The table is append-only: stored documents are never overwritten.
    """

    _SCHEMA = (
        "entity string, doc_year int, doc_id long, company string, file_name string, text string, "
        "load_no int"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, self._SCHEMA, partition_by=["doc_year"]
        )

    def load(
        self,
        filings: DataFrame,
        load_no: int | None = None,
        company_years: DataFrame | None = None,
    ) -> None:
        """Incrementally load new documents without reassembling those already stored.

        ``load_no`` defaults to the highest stored load number plus one. ``company_years`` can
        restrict the load to specific companies and years. If renumbered filings give a new
        document the id of a stored one, this raises ``DocumentIdCollision`` and commits nothing.
        """
        existing = self._table.rows()
        if load_no is None:
            load_no = 1 + (existing.agg(F.max("load_no")).first()[0] or 0)
        missing = build_filing_registry(filings).join(
            existing, COMPANY_YEAR_KEY, "left_anti"
        )
        if company_years is not None:
            missing = missing.join(company_years, COMPANY_YEAR_KEY, "left_semi")
        new_documents = assemble_filings(filter_by_ids(filings, missing)).filter(
            col("problem").isNull()
        )
        self._add(new_documents.withColumn("load_no", lit(load_no)))

    def documents(self) -> DataFrame:
        """Return the stored documents, each with the 1-based ``load_no`` that added it."""
        return self._table.rows()

    def size(self) -> int:
        """Return the size of the store in bytes. Requires a previous load."""
        return Folder(self._table.spark, self._table.path).size()

    def _add(self, documents: DataFrame) -> None:
        self._table.commit(documents, audit=self._require_own_ids)

    def _require_own_ids(self, new_documents: DataFrame) -> None:
        ids = new_documents.select("doc_id").union(self.documents().select("doc_id"))
        duplicate = ids.groupBy("doc_id").count().filter(col("count") > 1).first()
        if duplicate is not None:
            raise DocumentIdCollision(
                f"{self._table.path} would hold two documents as {duplicate.doc_id}"
            )
