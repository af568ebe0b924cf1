"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba ke li mo nu pa re si to vu".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size line words n block node place at tie rank no removed fold leaks".split()


def prose(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


LONG_TEXT = prose(0, 150_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, LONG_TEXT),
    (5, prose(5, 40)),
    (5, prose(5, 40)),
    (6, prose(6, 40)),
    (6, prose(7, 40)),
    (None, prose(8, 40)),
    (None, None),
    (
        -7,
        "Ünï cödé\u00a0 ▁ 漢字かな 🙂  two  spaces\u3000 <s> <|endoftext|> it's\x00 end ",
    ),
    (2**63 - 1, "x" * 5000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))


def preserves_conflicting_columns(result: DataFrame, *replaced: str) -> bool:
    columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    return {
        value for row in result.select(*columns).distinct().collect() for value in row
    } == {"mine"}


def run_duckdb_query(data_dir: str, tables: str, query: str) -> pa.Table:
    connection = duckdb.connect(config={"threads": 2})
    for table in tables.split():
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
