import csv
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from factmill.operators.documents import filter_by_companies
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import frame

RUN_TIME = datetime(2025, 4, 1, 12, tzinfo=UTC)
EXTRACTION_COLUMNS = [
    "doc_id",
    "obs_year",
    "variable",
    "ids",
    "value_num",
    "value_labels",
]


def read_csv_records(directory: Path) -> list[dict]:
    return [
        row
        for file in directory.glob("*.csv")
        for row in csv.DictReader(file.open(newline=""))
    ]


def test_unknown_company_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="of 404$"):
        filter_by_companies(
            frame(spark, "passages", EDGE_CASE_TABLES["passages"]), ["07", "404"]
        )
