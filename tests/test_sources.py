import json
from types import SimpleNamespace

import pytest

from factmill.concurrency import run_concurrently
from factmill.plans.evaluation import load_ground_truth
from factmill.plans.ingest import (
    assemble_documents,
    build_chunk_table,
    ingest_filings,
    ingest_truth_files,
    materialize_documents,
)
from factmill.sources.storage import (
    Folder,
    create_scratch_dir,
    scratch_scope,
    get_shared_root,
)
from factmill.sources.versioned import VersionedTable
from tests.odd_tables import at
from tests.support import frame, collect_sorted_tuples

SCHEMA = "name string, age int"


def test_ingests_jsonl_into_filings_table(spark, tmp_path):
    record = {
        "doc_id": 1,
        "cik": "007",
        "year": 2005,
        "company": "",
        "section_1A": "é\n",
        "extra": 1,
    }
    # The malformed lines are synthetic test data.
    malformed = ['{"doc_id": 3, "cik": "cut', "{'doc_id': 4}", "not JSON"]
    (tmp_path / "train.jsonl").write_text("\n".join([json.dumps(record), *malformed]))
    (tmp_path / "more.jsonl").write_text(
        '{"section_2": "b", "section_10": "c", "section_1": ""}\n'
    )
    splits = {"train": f"{tmp_path}/train.jsonl", "more": f"{tmp_path}/more.jsonl"}

    ingested_df = ingest_filings(spark, splits, f"{tmp_path}/tables")
    assert collect_sorted_tuples(ingested_df.drop("doc_id")) == [
        ("more", 3, None, None, None, None, 2, 2),
        ("train", 0, "007", "2005", "", None, 1, 2),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/tables/broken_lines")
    assert collect_sorted_tuples(quarantined_df, "split", "broken_line") == [
        ("train", line) for line in sorted(malformed)
    ]
    documents = assemble_documents(spark, f"{tmp_path}/tables")
    assert collect_sorted_tuples(documents, "entity", "doc_year", "text") == [
        ("", 2006, "SECTION_2\nb\n\nSECTION_10\nc"),
        ("7", 2005, "SECTION_1A\né"),
    ]


def test_ingests_truth_files_into_annotations_table(spark, tmp_path):
    variables = {
        "gap": {"value": -91, "source_chunk_ids": [5, 2]},
        "names": {"value": ["É", "b"]},
    }
    body = json.dumps(
        {"ground_truth": [{"year": 2002, "variables": variables}]}, indent=2
    )
    (tmp_path / "truth").mkdir()
    (tmp_path / "truth" / "12-first.json").write_text(body)
    (tmp_path / "truth" / "notes.json").write_text("{}")
    (tmp_path / "truth" / "by hand.txt").write_text(body.replace("-91", "8"))
    ingest_truth_files(
        spark, f"{tmp_path}/truth", f"{tmp_path}/tables", {"by hand.txt": 13}
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/tables/unmatched_truth_files")
    ) == [(f"file:{tmp_path}/truth/notes.json", "no_doc_id")]
    assert collect_sorted_tuples(
        load_ground_truth(spark, f"{tmp_path}/tables").drop("file_id")
    ) == [
        (12, 2002, "gap", "number", -91.0, None, "2,5"),
        (12, 2002, "names", "labels", None, "É|b", ""),
        (13, 2002, "gap", "number", 8.0, None, "2,5"),
        (13, 2002, "names", "labels", None, "É|b", ""),
    ]


def test_missing_doc_ids_are_assigned_in_read_order(spark, tmp_path):
    def write_jsonl(name: str, texts: list[str], **fields) -> None:
        lines = (
            json.dumps({"cik": "7", "year": "2006", "section_1": t, **fields})
            for t in texts
        )
        (tmp_path / name).write_text("\n".join(lines))

    texts = ["first", "first", *(f"text {n}" for n in range(300))]
    (tmp_path / "train").mkdir()
    write_jsonl("train/a.jsonl", texts[:5])
    write_jsonl("train/b.jsonl", texts[5:290])
    write_jsonl("test.jsonl", texts[290:])
    write_jsonl("more.jsonl", ["numbered"], doc_id=40)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    splits = {name: f"{tmp_path}/{name}.jsonl" for name in ("test", "more")}
    ingest_filings(
        session, splits | {"train": f"{tmp_path}/train"}, f"{tmp_path}/tables"
    )

    stored_df = spark.read.parquet(f"{tmp_path}/tables/filings.parquet")
    assert collect_sorted_tuples(stored_df, "doc_id", "section_1") == list(
        enumerate(["numbered", *texts], 40)
    )
    chunks = build_chunk_table(spark, f"{tmp_path}/tables")
    assert collect_sorted_tuples(chunks, "doc_id", "text") == [(41, "SECTION_1\nfirst")]


def test_incremental_loads_are_resumable_and_idempotent(spark, odd_dir, tmp_path):
    cutoffs = [at(14), None]
    materialize_documents(spark, odd_dir, str(tmp_path), cutoffs[:1])
    for _ in range(2):
        stored_df = materialize_documents(spark, odd_dir, str(tmp_path), cutoffs)
        expected = [(1, 1), (3, 1), (7, 1), (11, 1), (12, 1), (14, 2)]
        assert collect_sorted_tuples(stored_df, "doc_id", "load_no") == expected


def test_commits_are_visible_without_success_markers(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    assert materialize_documents(session, odd_dir, str(tmp_path)).count() == 6
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    assert collect_sorted_tuples(table.current()) == []
    frame(spark, SCHEMA, [("lost", 0)]).write.parquet(
        f"{tmp_path}/version=0/attempt=000000"
    )
    assert table.versions() == []

    table.commit(frame(spark, SCHEMA, [("a", 1), ("b", 1)]))
    table.commit(frame(spark, SCHEMA, [("repeat", 9)]), version=0)
    table.commit(frame(spark, SCHEMA, [("a", 2)]))
    assert table.versions() == [0, 1]
    assert collect_sorted_tuples(table.rows()) == [("a", 1), ("a", 2), ("b", 1)]
    assert collect_sorted_tuples(table.current()) == [("a", 2), ("b", 1)]


def test_merge_writes_only_inserted_and_updated_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.merge(frame(spark, SCHEMA, [("a", 5), ("a", 4), ("b", 5), ("c", 5)]), ["age"])
    table.merge(frame(spark, SCHEMA, [("a", 3), ("b", 5), ("c", 6), ("d", 1)]), ["age"])
    assert collect_sorted_tuples(table.rows([1])) == [("c", 6), ("d", 1)]
    assert collect_sorted_tuples(table.current()) == [
        ("a", 5),
        ("b", 5),
        ("c", 6),
        ("d", 1),
    ]


def test_reads_snapshot_instead_of_older_commits(spark, tmp_path):
    table = VersionedTable(
        spark, f"{tmp_path}/ages", SCHEMA, ["name"], versions_per_snapshot=2
    )
    for rows in ([("a", 1), ("b", 5)], [("a", 2)], [("c", 1)], [("b", 4), ("c", 3)]):
        table.merge(frame(spark, SCHEMA, rows), ["age"])
    assert collect_sorted_tuples(table.current()) == [("a", 2), ("b", 5), ("c", 3)]
    assert not any("version=0" in file for file in table.current().inputFiles())


@pytest.mark.parametrize("key", [[], ["name"]])
def test_batches_are_compacted_once_even_after_failure(spark, tmp_path, key):
    def generate_batches(names: str):
        for name in names:
            if name == "!":
                raise ConnectionError("made up for the test")
            yield frame(spark, SCHEMA, [(name, 1)])

    table = VersionedTable(
        spark, f"{tmp_path}/ages", SCHEMA, key, versions_per_snapshot=2
    )
    with pytest.raises(ConnectionError):
        table.commit_each(generate_batches("abc!"), 0)
    table.commit_each(generate_batches("de"), 3)
    table.commit_each(generate_batches("f"), 5)

    stored_df = table.current() if key else table.rows()
    assert collect_sorted_tuples(stored_df) == [(name, 1) for name in "abcdef"]
    assert [path.name for path in (tmp_path / "ages_snapshots").iterdir()] == [
        "version=4"
    ]
    assert all(
        "_snapshots/" in file or "/version=5/" in file
        for file in stored_df.inputFiles()
    )
    assert collect_sorted_tuples(table.rows([1])) == [("b", 1)]


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    existing_dir = create_scratch_dir(spark, "test")
    with scratch_scope(spark):
        scoped_dirs = [
            create_scratch_dir(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_dir(spark, "test")),
        ]
    paths = [existing_dir, *scoped_dirs, create_scratch_dir(spark, "test")]
    assert [Folder(spark, path).exists() for path in paths] == [
        True,
        False,
        False,
        True,
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
