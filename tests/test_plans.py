"""Check the physical plan properties that jobs rely on to scale."""

import re

import pytest

from factmill.catalog import JOBS
from factmill.operators.documents import build_filing_registry, first_documents
from factmill.operators.index import PassageIndex
from factmill.operators.search import cosine_search
from factmill.operators.sizing import broadcast_if_small
from factmill.operators.terms import TermModel
from factmill.plans.inputs import JobInputs
from factmill.sources import tables
from factmill.sources.schemas import PASSAGE_KEY


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "compare_rules_with_models",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, odd_dir, plan_of, job):
    plan = plan_of(JOBS[job](spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


def test_hits_are_limited_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(JobInputs(spark, odd_dir).hits())
    )


def test_postings_of_common_terms_are_never_shuffled(cramped_spark, odd_dir, plan_of):
    plan = plan_of(
        PassageIndex.fit(JobInputs(cramped_spark, odd_dir).passages()).postings
    )
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any(
        "tf#" in columns or "weight#" in columns for columns in shuffled
    )


def test_replies_and_truth_files_are_each_parsed_once(spark, odd_dir, plan_of):
    assert plan_of(JOBS["label_set_overlap"](spark, odd_dir)).count("parseJson") == 2


def test_filing_registry_prunes_text_columns(spark, odd_dir, plan_of):
    assert "section_" not in plan_of(
        build_filing_registry(JobInputs(spark, odd_dir).filings())
    )


def test_query_term_filter_is_pushed_down_to_index_scan(
    spark, odd_dir, plan_of, tmp_path
):
    inputs = JobInputs(spark, odd_dir)
    index = PassageIndex.build(inputs.passages(), str(tmp_path))
    plan = plan_of(cosine_search(index, inputs.table("saved_searches")))
    assert re.search(r"PushedFilters: \[.*In\(term, ", plan)


def test_only_small_tables_are_broadcast(cramped_spark, plan_of):
    df, small_df, large_df = (cramped_spark.range(n) for n in (10**6, 10, 20_001))
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(small_df), "id"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(large_df), "id"))


@pytest.fixture
def unaided_spark(spark, monkeypatch):
    """Return a session with auto-broadcast disabled and every table treated as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(tables, "_SMALL_TABLE_BYTES", 0)
    return session


def parse_shuffles(plan: str) -> list[tuple[str, str]]:
    """Return the input columns and partitioning arguments of each shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)


@pytest.mark.parametrize(
    ("job", "allowed"),
    [("retrieve_variable_hits", 0), ("compare_rules_with_models", 1)],
)
def test_corpus_is_shuffled_at_most_once(unaided_spark, odd_dir, plan_of, job, allowed):
    shuffles = parse_shuffles(plan_of(JOBS[job](unaided_spark, odd_dir)))
    assert (
        sum("text#" in cols and "variable#" not in cols for cols, _ in shuffles)
        == allowed
    )


@pytest.mark.parametrize("buckets", [None, 64])
def test_term_weighting_avoids_shuffle_and_sort(
    unaided_spark, odd_dir, plan_of, buckets
):
    passages = JobInputs(unaided_spark, odd_dir).passages()
    weighted_df = TermModel.fit(passages, buckets).weigh_in_place(
        passages, PASSAGE_KEY, buckets
    )
    assert not re.search(r"\) (Exchange|Sort|Window)\b", plan_of(weighted_df))


def test_first_filings_are_assembled_without_shuffle(unaided_spark, odd_dir, plan_of):
    assert (
        parse_shuffles(
            plan_of(first_documents(JobInputs(unaided_spark, odd_dir).filings()))
        )
        == []
    )


@pytest.mark.parametrize("job", ["compare_rules_with_models", "accuracy_summary"])
def test_variable_is_never_the_only_shuffle_key(unaided_spark, odd_dir, plan_of, job):
    shuffles = parse_shuffles(plan_of(JOBS[job](unaided_spark, odd_dir)))
    assert shuffles and not any(
        re.match(r"\w+\(variable#\d+, \d+\)", keys) for _, keys in shuffles
    )
