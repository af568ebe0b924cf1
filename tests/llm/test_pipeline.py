import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, prose
from tests.llm.test_toxicity import make_toxic_text
from tests.support import make_arrow_table, collect_sorted_tuples

EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "score", "passages", "n_lines", "document"]
DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(
    f"`{n}` int" for n in EXTRA_COLUMNS
)


def run(spark, data_dir, rows, labels=(), benchmark_items=()):
    documents = [
        (i, text, text and len(text) or 0, *[1] * len(EXTRA_COLUMNS))
        for i, text in rows
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n, 90)) for n in range(100, 400)
    ]
    rows += [
        (500, make_toxic_text(500)),
        (501, prose(101, 90)),
        (502, f"{prose(502, 30)}\n{prose(102, 90)} too"),
        (503, f"{prose(103, 90)} and two"),
        (504, f"{prose(504, 50)} {prose(1000, 30)} {prose(505, 50)}"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return run(spark, data_dir, EDGE_CASE_DOCS + rows, labels, [(1, prose(1000, 30))])


def test_each_stage_removes_only_expected_documents(stored):
    remaining_ids = {doc_id for doc_id, _ in EDGE_CASE_DOCS} | {
        *range(100, 400),
        *range(500, 505),
    }
    removed_by_stage = [{*range(100, 400, 5), 500}, {501}, {503}, {504}, set()]
    for table, removed_ids in zip(stored.values(), removed_by_stage, strict=True):
        remaining_ids -= removed_ids
        assert set(table["doc_id"].to_pylist()) == remaining_ids


def test_stages_preserve_columns_and_update_char_counts(stored):
    for table in list(stored.values())[:-1]:
        assert table.column_names == ["doc_id", "text", "n_chars", *EXTRA_COLUMNS]
        assert set(collect_sorted_tuples(table, *EXTRA_COLUMNS)) == {
            (1,) * len(EXTRA_COLUMNS)
        }
    remaining_rows = collect_sorted_tuples(
        stored["decontamination"], "doc_id", "text", "n_chars"
    )
    assert (502, prose(502, 30), len(prose(502, 30))) in remaining_rows
    assert [row[:2] for row in remaining_rows].count((5, prose(5, 40))) == 1
    assert {row[:2] for row in remaining_rows} >= set(EDGE_CASE_DOCS)


def test_empty_input(spark, tmp_path):
    assert [len(table) for table in run(spark, tmp_path, []).values()] == [0] * 5


def test_failed_run_resumes_only_with_same_input(spark, tmp_path, monkeypatch):
    calls = []

    def flaky_stage(spark, docs, data_dir):
        calls.append(len(calls))
        return (
            docs.filter("raise_error('stopped') IS NULL") if len(calls) == 2 else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        run(spark, tmp_path, [(1, "text")])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 1
    assert len(calls) == 3
    with pytest.raises(FileExistsError, match="other input"):
        run(spark, tmp_path, [(1, "a longer text")])
