from pathlib import Path

import pytest

from factmill.catalog import JOBS
from factmill.cli import main
from tests.support import collect_sorted_tuples


def test_writes_output_to_directory_named_after_job(spark, odd_dir, tmp_path):
    main(["first_filing", "--data", odd_dir, "--output", str(tmp_path)])
    assert ("7", 2006, 2, 2) in collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/first_filing")
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []
