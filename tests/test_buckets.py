import pytest

from factmill.operators.passage_buckets import write_bucketed_passages
from factmill.operators.sizing import get_hash_partitioning
from factmill.plans.ingest import bucket_passages
from factmill.plans.inputs import JobInputs
from factmill.plans.retrieval import assemble_contexts
from factmill.sources.bucketed import compute_bucket_count
from factmill.sources.schemas import PASSAGE_KEY
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    shuffled_columns,
    run_named_query,
    write_tables,
)


@pytest.fixture
def without_passages(tmp_path) -> str:
    data_dir = tmp_path / "it's here"
    write_tables(data_dir, EDGE_CASE_TABLES)
    (data_dir / "passages.parquet").unlink()
    return str(data_dir)


@pytest.fixture
def session(spark):
    """Create a session with auto-broadcast joins disabled and more shuffle partitions than buckets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_text_shuffles(df) -> list[set[str]]:
    return [
        columns
        for columns in shuffled_columns(df)
        if columns & {"text", "buf", "parts"}
    ]


def test_bucketing_avoids_shuffling_text(spark, session, odd_dir, without_passages):
    bucket_passages(spark, odd_dir, without_passages)
    contexts_df = assemble_contexts(session, without_passages)
    extractions_df = JobInputs(session, without_passages).rule_extractions()
    assert get_text_shuffles(contexts_df) == get_text_shuffles(extractions_df) == []
    assert {*PASSAGE_KEY, "text"} in get_text_shuffles(
        assemble_contexts(session, odd_dir)
    )
    assert_same_rows(contexts_df, run_named_query(odd_dir, "assemble_contexts"))
    assert extractions_df.filter("error IS NULL").count() > 0


def test_oversized_document_is_distributed_across_buckets(
    session, odd_dir, without_passages
):
    passages_df = JobInputs(session, odd_dir).table("passages")
    bucketed_df = write_bucketed_passages(
        passages_df, f"{without_passages}/passages.parquet", 5, small_document=2
    )
    assert get_hash_partitioning(bucketed_df) == (PASSAGE_KEY, 5)
    contexts_df = assemble_contexts(session, without_passages)
    assert ["merged_rank" in columns for columns in get_text_shuffles(contexts_df)] == [
        True
    ]
    assert_same_rows(contexts_df, run_named_query(odd_dir, "assemble_contexts"))


def test_does_not_overwrite_existing_table(spark, odd_dir):
    with pytest.raises(FileExistsError):
        bucket_passages(spark, odd_dir, odd_dir)


@pytest.mark.parametrize("megabytes", [0, 200, 1500])
def test_bucket_size_fits_single_scoring_task(spark, megabytes):
    assert megabytes / compute_bucket_count(spark, megabytes << 20) <= 8
