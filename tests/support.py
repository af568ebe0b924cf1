"""Helpers shared by the tests."""

from __future__ import annotations

import inspect
import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factmill import definitions
from factmill.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(schema: str, records: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling omitted columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), records)
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write every input table to ``data_dir`` as Parquet; those not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_named_query(data_dir: str, name: str) -> pa.Table:
    """Run the library's SQL statement ``name`` in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(definitions.sql(name)).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a query of filtered scans and sum a metric, such as ``numFiles``, over its scan nodes."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    metrics_per_scan = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(
        metrics.apply(metric).value()
        for metrics in metrics_per_scan
        if metrics.contains(metric)
    )


def read_json_lines(directory: Path) -> list[dict]:
    """Read all records from a directory of JSON Lines files."""
    lines = (
        line
        for file in directory.glob("*.json")
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    table = (
        data if isinstance(data, pa.Table) else data.select(*columns or "*").toArrow()
    )
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    values = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        (type(value).__name__, value if value is not None else 0) for value in values
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert_close(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def assert_close(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {str(actual_row)[:300]}, expected {str(expected_row)[:300]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
