import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factmill.llm import jobs
from factmill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from factmill.llm.packing_plan import plan_sequences
from factmill.llm.tokenizing import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTES, library
from tests.support import frame, read_records, collect_sorted_tuples


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that sequences have no gaps or overflow, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**10), max_size=25),
    st.integers(1, 30),
)
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    planned_counts = Counter()
    for batch in plan_sequences(counts, 60, n_groups):
        assert batch.count > 0 and 0 < batch.used <= 60
        for length, n_pieces in batch.contents:
            planned_counts[length] += batch.count * n_pieces
    assert planned_counts == counts


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9))
def test_plan_is_within_one_sequence_of_optimal(lengths):
    def min_bins(remaining: list[int], loads: list[int]) -> int:
        if not remaining:
            return len(loads)
        first, *rest = remaining
        options = (
            [*loads[:i], load + first, *loads[i + 1 :]] for i, load in enumerate(loads)
        )
        return min(
            min_bins(rest, option)
            for option in [*options, [*loads, first]]
            if max(option) <= 60
        )

    n_planned = sum(batch.count for batch in plan_sequences(Counter(lengths), 60))
    assert 0 <= n_planned - min_bins(lengths, []) <= 1


def test_configuration_packing_outperforms_best_fit():
    # Best-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert sum(batch.count for batch in plan_sequences(counts, 1000)) <= 9000 * 1.01


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces = tokenize_into_pieces(
        documents(spark, EDGE_CASE_DOCS), TokenizerFile.read(BYTES), 64, end_id=2
    )
    packed = pack_pieces(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed, 64)

    actual = []
    for row in packed.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    expected = []
    for doc_id, text in EDGE_CASE_DOCS:
        ids = [*library(BYTES)(text or ""), 2]
        ends = range(len(ids), 0, -64)[::-1]
        starts = [0, *ends]
        expected += [
            (doc_id, i, starts[i], ids[starts[i] : end]) for i, end in enumerate(ends)
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_skewed_lengths_duplicate_rows_and_conflicting_columns(spark):
    pieces = frame(
        spark, "length long", [(3,)] * 3000 + [(7,)] * 500 + [(10,)] * 5 + [(1,)] * 800
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 10)
    assert validate_and_count_sequences(packed, 10) <= 1345
    assert preserves_conflicting_columns(packed)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokenize_into_pieces(
        documents(spark, []), TokenizerFile.read(BYTES), 8, end_id=2
    )
    assert pack_pieces(empty_df, 8).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(frame(spark, "length long", [(9,), (None,), (8,)]), 8)


def test_job_sequence_count_is_near_lower_bound(spark, sample_dir):
    manifest = jobs.pack_documents(spark, sample_dir).toArrow()
    records = read_records(sample_dir, "documents")
    ids = {
        row["doc_id"]: np.array([*library(BYTES)(row["text"]), 2], "<u4")
        for row in records
    }
    for doc_id, start, length, checksum in collect_sorted_tuples(
        manifest, "doc_id", "start", "length", "ids_crc32"
    ):
        assert zlib.crc32(ids[doc_id][start : start + length]) == checksum
    total_tokens = sum(map(len, ids.values()))
    assert manifest["length"].to_numpy().sum() == total_tokens
    assert validate_and_count_sequences(manifest, 1024) <= 1.02 * total_tokens / 1024
