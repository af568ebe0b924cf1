"""Extract monetary amounts from sentences and pair them with years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    trim,
    when,
    zip_with,
)

from factmill.functions.arrays import let
from factmill.functions.text import SPACE

# Keyword that links a list of years to a list of amounts.
SERIES_WORD = "respectively"

NUMBER = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
# Matches amounts such as "$355 million" or "$(1.82) billion".
_AMOUNT = rf"\$(?:{NUMBER}|\({NUMBER}\)){SPACE}++(?i:million|billion)"
_YEAR = r"(?<!\w)((?:19|20)[0-9]{2})(?!\w)"


def extract_amounts(text: Column | str) -> Column:
    """Extract dollar amounts as raw strings, in order of appearance."""
    return regexp_extract_all(text, lit(_AMOUNT), 0)


def millions(amount: Column) -> Column:
    """Parse an amount string into millions. Parentheses denote a negative value."""
    # Scale with scientific notation to avoid floating-point error, as in 2.01 * 1000.
    exponent = when(lower(amount).endswith("billion"), "e3").otherwise("")
    magnitude = concat(regexp_replace(amount, "[^0-9.]", ""), exponent).cast("double")
    return when(amount.startswith("$("), 0.0 - magnitude).otherwise(magnitude)


def years(text: Column) -> Column:
    """Extract years from 1900 to 2099, ignoring digits inside dollar amounts."""
    # Matching a whole amount consumes its digits and leaves the year capture group empty.
    matches = regexp_extract_all(text, lit(f"{_AMOUNT}|{_YEAR}"), 1)
    return array_remove(matches, "").cast("array<int>")


def extract_context_words(sentence: Column | str) -> Column:
    """Return a sentence's lowercased a-z words as one string, excluding amounts and years."""
    without_amounts = lower(regexp_replace(sentence, _AMOUNT, " "))
    return trim(regexp_replace(without_amounts, "[^a-z]+", " "))


def contains_series_word(text: Column | str) -> Column:
    """Check whether the text contains ``SERIES_WORD``, ignoring case."""
    return lower(text).contains(SERIES_WORD)


def year_series(sentence: Column) -> Column:
    """Extract ``(obs_year, millions)`` pairs from a "respectively" sentence, preserving order.

    If the year and amount counts differ, return an empty array rather than guess the pairing.
    """

    def to_observation(year: Column, amount: Column) -> Column:
        return struct(year.alias("obs_year"), millions(amount).alias("millions"))

    def zip_years_and_amounts(arrays: Column) -> Column:
        sizes_match = size(arrays["years"]) == size(arrays["amounts"])
        return when(
            sizes_match, zip_with(arrays["years"], arrays["amounts"], to_observation)
        )

    arrays = struct(
        years(sentence).alias("years"), extract_amounts(sentence).alias("amounts")
    )
    return coalesce(
        when(contains_series_word(sentence), let(arrays, zip_years_and_amounts)),
        array(),
    )
