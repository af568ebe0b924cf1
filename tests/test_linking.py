import random

from factmill.operators.linking import link_companies
from tests.support import frame, collect_sorted_tuples


def test_links_long_chain_and_skewed_name_across_batches(cramped_spark):
    chain_ciks = [f"c{n:02d}" for n in range(40)]
    random.Random(3).shuffle(chain_ciks)
    same_name_ciks = [f"d{n:02d}" for n in range(60)]
    names = [
        (cik, f"name {n + offset}")
        for n, cik in enumerate(chain_ciks)
        for offset in (0, 1)
    ]
    names += [(cik, "Trust") for cik in same_name_ciks] + [
        ("lone", None),
        ("lone", " "),
        ("other", ""),
    ]

    linked = link_companies(frame(cramped_spark, "cik string, company string", names))
    assert collect_sorted_tuples(linked) == [
        *((cik, "c00", 40, 80) for cik in sorted(chain_ciks)),
        *((cik, "d00", 60, 60) for cik in same_name_ciks),
        ("lone", "lone", 1, 2),
        ("other", "other", 1, 1),
    ]
