import re
import sys

from pyspark.sql.functions import col, transform

from factmill.functions import filings, money, text
from tests.support import frame

ALL_WHITESPACE = "".join(
    char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
)


def evaluate(spark, function, cases: dict) -> dict:
    df = frame(spark, "given string", [(value,) for value in cases])
    return dict(df.select("given", function(col("given"))).collect())


def test_whitespace_constant_and_regex_cover_all_unicode_whitespace():
    all_chars = "".join(map(chr, range(0xD800)))
    assert (
        text.WHITE_SPACE == "".join(re.findall(text.SPACE, all_chars)) == ALL_WHITESPACE
    )


def test_strip_and_normalize(spark):
    padded = f"{ALL_WHITESPACE}É b  c d{ALL_WHITESPACE}é\n\nf{ALL_WHITESPACE}"
    stripped = {padded: padded.strip(), ALL_WHITESPACE: "", "": "", None: None}
    assert evaluate(spark, text.strip, stripped) == stripped
    normalized = {padded: "é b c d é f", "a é": "a é", ALL_WHITESPACE: ""}
    assert evaluate(spark, text.normalize, normalized) == normalized


def test_tokens(spark):
    cases = {
        "$(1.82) Café snake_case": ["1", "82", "caf", "snake_case"],
        "年度": [],
        None: [],
    }
    assert evaluate(spark, text.tokens, cases) == cases


def test_sentences(spark):
    cases = {
        "Up 1.5 now. Why?  Yes!\r\n\nNo.Really": [
            "Up 1.5 now.",
            "Why?",
            "Yes!",
            "No.Really",
        ]
    }
    assert evaluate(spark, text.sentences, cases) == cases


def test_entity_and_year(spark):
    entities = {"0005270": "5270", "000": "", None: "", " 01": " 01"}
    assert evaluate(spark, filings.entity, entities) == entities
    years = {
        " 2005 ": 2005,
        None: 2006,
        "": None,
        "FY2005": None,
        "2005\n": None,
        "２００５": None,
    }
    assert evaluate(spark, filings.report_year, years) == years


def test_amounts_are_scaled_exactly(spark):
    cases = {
        "$(3.5) billion, $1,204 million and $(7) million": [-3500, 1204, -7],
        "$2.01 Billions, $(4.07)\nbillion": [2010, -4070],
        "$ 40 million, $(18 million), €3 million, $5, $1,20 million": [],
        f"${'9' * 50} million": [float("9" * 50)],
    }
    assert (
        evaluate(
            spark, lambda c: transform(money.extract_amounts(c), money.millions), cases
        )
        == cases
    )


def test_year_series_skips_ambiguous_input(spark):
    cases = {
        "In 2005 and 2006, $1 million and $(2) million, respectively": [
            (2005, 1),
            (2006, -2),
        ],
        "$2005 million in 2006, respectively": [(2006, 2005)],
        "In 2004, 2005 and 2006, $1 million and $2 million, respectively": [],
        "In 2005, $1 million": [],
        None: [],
    }
    assert evaluate(spark, money.year_series, cases) == cases
