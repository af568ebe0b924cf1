import pytest

from factmill.operators.ranking import top_k
from factmill.operators.retrieval import merge_hits
from tests.brute_force import TfidfCorpus, dot, l2_normalize
from tests.support import frame, read_records, collect_sorted_tuples, write_tables


class BruteForceSearcher:
    def __init__(self, data_dir: str) -> None:
        passages = read_records(data_dir, "passages")
        self.corpus = TfidfCorpus.of_passages(passages)
        self.years = {(row["doc_id"], row["chunk_id"]): row["year"] for row in passages}
        self.searches = [
            search
            | {"top_k": max(5 if search["top_k"] is None else search["top_k"], 0)}
            for search in read_records(data_dir, "saved_searches")
        ]

    def hits(self, query: dict, year: int | None) -> list[tuple]:
        query = l2_normalize(query)
        scores = [
            (key, dot(query, vector)) for key, vector in self.corpus.vectors.items()
        ]
        matches = [
            (key, s) for key, s in scores if s > 0 and year in (None, self.years[key])
        ]
        return sorted(matches, key=lambda hit: (-round(hit[1], 6), hit[0]))


@pytest.fixture
def repetitive_dir(spark, tmp_path) -> str:
    """Write a corpus with long, repetitive passages whose length overstates their relevance."""
    texts = (
        ["harbor dues and other fees " * 50] * 3 + ["harbor"] * 3 + ["nothing else"] * 6
    )
    passages = [(1, chunk_id, None, 2006, text) for chunk_id, text in enumerate(texts)]
    searches = [(1, "harbor", None, 3)]
    return write_tables(tmp_path, {"passages": passages, "saved_searches": searches})


@pytest.fixture
def boilerplate_dir(spark, tmp_path) -> str:
    """Write a corpus where long passages rank first because their boilerplate has near-zero IDF."""
    boilerplate = " ".join(f"w{n}" for n in range(30))
    texts = [boilerplate] * 200 + [f"harbor {boilerplate}"] * 5
    texts += [f"harbor a{n} b{n}" for n in range(5)]
    passages = [(1, chunk_id, None, 2006, text) for chunk_id, text in enumerate(texts)]
    searches = [
        (1, "harbor", None, 5),
        (2, "a1 w1", None, 4),
        (3, "harbor w1", None, 2),
    ]
    return write_tables(tmp_path, {"passages": passages, "saved_searches": searches})


def test_merge_hits_keeps_first_score_per_passage(spark):
    hits = [
        (0, 1, 0.4),
        (0, 2, 0.3),
        (1, 2, 0.9),
        (1, 3, 0.5),
        (2, 0, 0.4),
        (2, 5, 0.1),
    ]
    schema = "doc_id long, variable string, query_ord long, chunk_id long, score double"
    merged_df = merge_hits(
        frame(spark, schema, [(1, "v", *hit) for hit in hits]), limit=4
    )
    assert collect_sorted_tuples(merged_df, "merged_rank", "chunk_id", "score") == [
        (1, 3, 0.5),
        (2, 1, 0.4),
        (3, 0, 0.4),
        (4, 2, 0.3),
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_skewed_groups(spark, k):
    df = spark.range(400_000).selectExpr("id", "if(id < 2, 'cold', 'hot') AS name")
    expected = [
        ("cold", 1, 0),
        ("cold", 2, 1),
        *(("hot", n + 1, n + 2) for n in range(k)),
    ]
    assert (
        collect_sorted_tuples(top_k(df, ["name"], ["id"], k), "name", "rank", "id")
        == expected
    )
