"""Column expressions for the identifiers and text of a raw filing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    ltrim,
    regexp_extract,
    when,
)

from factmill.functions.text import strip
from factmill.settings import DEFAULT_YEAR
from factmill.sources.schemas import SECTIONS, SPLITS


def entity(cik: Column | str = "cik") -> Column:
    """Return the company ID without leading zeros, or '' if it is null or all zeros."""
    return coalesce(ltrim(cik, lit("0")), lit(""))


def report_year(year: Column | str = "year") -> Column:
    """Parse the filing year, returning ``DEFAULT_YEAR`` if it is null and null if malformed."""
    digits = regexp_extract(year, r"\A *([0-9]{4}) *\z", 1)
    return when(isnull(year), DEFAULT_YEAR).otherwise(digits.try_cast("int"))


def split_order(split: Column) -> Column:
    """Return the index of a dataset split in read order. Unknown splits sort last."""
    position = array_position(lit(list(SPLITS)), split)
    return when(position > 0, position - 1).otherwise(len(SPLITS)).cast("int")


def document_text() -> Column:
    """Concatenate the non-empty sections in report order, each headed by its uppercase name."""
    titled_sections = [
        when(col(name) != "", concat(lit(f"{name.upper()}\n"), name))
        for name in SECTIONS
    ]
    return strip(concat_ws("\n\n", *titled_sections))


def non_empty_sections() -> Column:
    """Return an array of the sections that are neither null nor empty."""
    return array_remove(array_compact(array(*SECTIONS)), "")
