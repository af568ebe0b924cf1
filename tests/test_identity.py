"""All lines, truth files, models and replies in this file are made up for the tests."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from factmill.operators.documents import DocumentStore, DocumentIdCollision
from tests.support import frame, collect_sorted_tuples

RUN_TIME = datetime(2025, 4, 1, 12, tzinfo=UTC)


def write_filings_file(path: Path, *ciks: int, text: str = "As before.") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(json.dumps({"cik": str(cik), "section_1": text}) for cik in ciks)
    )


def test_document_store_rejects_id_collision(spark, tmp_path):
    def make_filings(*ids_and_ciks):
        rows = [
            {"doc_id": i, "cik": cik, "section_1": "Text."} for i, cik in ids_and_ciks
        ]
        return frame(spark, "filings", rows)

    store = DocumentStore(spark, str(tmp_path))
    store.load(make_filings((0, "7")))
    with pytest.raises(DocumentIdCollision, match="two documents as 0"):
        store.load(make_filings((0, "9"), (1, "7"), (2, "8")))
    store.load(make_filings((0, "7"), (1, "9")))
    assert collect_sorted_tuples(store.documents(), "entity", "doc_id", "load_no") == [
        ("7", 0, 1),
        ("9", 1, 2),
    ]
