import math
from collections import defaultdict

import pytest

from factmill.plans.indexing import approx_common_terms, approx_vocabulary_size
from factmill.plans.retrieval import approx_score_quantiles
from tests.brute_force import TfidfCorpus, words
from tests.support import read_records

pytestmark = pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def test_vocabulary_size(spark, data_dir):
    passages_by_year = defaultdict(list)
    seen_terms = set()
    for passage in read_records(data_dir, "passages"):
        passages_by_year[passage["year"]].append(words(passage["text"]))
    rows = sorted(approx_vocabulary_size(spark, data_dir).collect())
    assert [row.year for row in rows] == sorted(passages_by_year)
    for row in rows:
        occurrences = [
            word for passage in passages_by_year[row.year] for word in passage
        ]
        seen_terms.update(occurrences)
        assert (row.n_passages, row.n_occurrences) == (
            len(passages_by_year[row.year]),
            len(occurrences),
        )
        assert row.est_terms == pytest.approx(len(set(occurrences)), rel=0.03)
        assert row.est_terms_so_far == pytest.approx(len(seen_terms), rel=0.03)


def test_common_terms(spark, data_dir):
    corpus = TfidfCorpus.of_passages(read_records(data_dir, "passages"))
    rows = approx_common_terms(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, doc_freq in corpus.df.items() if doc_freq >= 0.05 * corpus.n
    }
    for row in rows:
        assert row.n_passages == corpus.n
        assert corpus.df[row.term] >= 0.045 * corpus.n
        assert 0 <= corpus.df[row.term] - row.est_df <= 0.005 * corpus.n
