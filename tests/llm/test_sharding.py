import random
import zlib
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from factmill.llm import jobs
from factmill.llm.sharding import compute_file_ranges, hilbert_index, write_shards
from tests.llm.corpora import EDGE_CASE_DOCS, documents, preserves_conflicting_columns
from tests.support import frame, read_records, collect_sorted_tuples


def assert_contiguous_slots(shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(shards, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices((2**bits,) * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_each_clustering_column_prunes_files_and_hot_key_is_split(spark, tmp_path):
    rng = random.Random(1)
    days = [date(2024, month, day) for month in range(1, 13) for day in (1, 15)]
    rows = [
        (n, "abc", f"s{rng.randrange(30):02}", rng.choice(days)) for n in range(4000)
    ]
    rows += [(n, "abc", "s00", days[0]) for n in range(4000, 6400)]
    docs = frame(spark, "doc_id long, text string, source string, day date", rows)
    shards = write_shards(
        docs, f"{tmp_path}/shards", ["source", "day"], n_shards=8, file_bytes=400
    )

    assert collect_sorted_tuples(shards.groupBy("shard").count()) == [
        (shard, 800) for shard in range(8)
    ]
    assert_contiguous_slots(shards)
    file_stats = compute_file_ranges(shards, ["source", "day"]).collect()
    assert len(file_stats) == len(shards.inputFiles()) == 64
    for column, value in [("source", "s17"), ("day", days[13])]:
        assert (
            sum(
                stats[column]["min"] <= value <= stats[column]["max"]
                for stats in file_stats
            )
            <= 20
        )


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCS).withColumns(
        {"shard": lit("old"), "chars": length("text"), "lang": lit(None).cast("string")}
    )
    shards = write_shards(
        docs, str(tmp_path / "odd"), ["chars", "lang", "size"], n_shards=3
    )
    assert collect_sorted_tuples(shards, "doc_id", "text") == collect_sorted_tuples(
        docs, "doc_id", "text"
    )
    assert preserves_conflicting_columns(shards)
    assert_contiguous_slots(shards)
    assert (
        write_shards(docs.limit(0), str(tmp_path / "empty"), ["chars"], 3).count() == 0
    )


def test_job_balances_bytes_across_shards(spark, sample_dir):
    manifest = jobs.shard_documents(spark, sample_dir).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(manifest, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    assert_contiguous_slots(manifest)
    sizes = np.bincount(manifest["shard"].to_numpy(), manifest["size"].to_numpy())
    assert len(sizes) == 16
    assert np.abs(sizes - sizes.mean()).max() <= max(map(len, texts.values())) + 1


def test_shards_and_slots_match_reference_hilbert_sort(spark, tmp_path):
    rng = random.Random(4)
    schema = "doc_id long, text string, x int, y int"
    texts = [f"{n % 250} " + "t" * (n % 250 % 47) for n in range(300)] + [
        "a heavy group"
    ] * 100
    rows = [
        (n, text, rng.randrange(9), rng.randrange(70)) for n, text in enumerate(texts)
    ]
    docs = frame(spark, schema, rows)
    tiebreakers = dict(
        collect_sorted_tuples(docs.select("doc_id", xxhash64("doc_id", "text")))
    )

    def bucket_by_rank(values: list[int]) -> list[int]:
        midranks = (
            sum(v < value for v in values) + values.count(value) / 2 for value in values
        )
        return [int(256 * midrank / len(values)) for midrank in midranks]

    _, texts, *axes = map(list, zip(*rows))
    hilbert_keys = hilbert_index(np.array([*map(bucket_by_rank, axes)]), 8)
    sizes = [len(t) + 1 for t in texts]
    groups = defaultdict(list)
    max_group_size = max(*sizes, sum(sizes) / 4 / 50)
    for n in sorted(
        tiebreakers, key=lambda n: (hilbert_keys[n], tiebreakers[n] % 2**64)
    ):
        groups[
            texts[n] if texts.count(texts[n]) * sizes[n] <= max_group_size else n
        ].append(n)
    ids_by_shard, offset = defaultdict(list), 0
    for group in groups.values():
        group_size = len(group) * sizes[group[0]]
        ids_by_shard[int(4 * (offset + group_size / 2) / sum(sizes))] += group
        offset += group_size
    expected = [
        (n, shard, slot)
        for shard, ids in ids_by_shard.items()
        for slot, n in enumerate(ids)
    ]
    assert (
        len(groups) < len(rows)
        and len({shard for n, shard, _ in expected if n >= 300}) == 4
    )
    shards = write_shards(docs, f"{tmp_path}/shards", ["x", "y"], 4, file_bytes=500)
    assert collect_sorted_tuples(shards, "doc_id", "shard", "slot") == sorted(expected)
