import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from factmill.llm import jobs
from factmill.llm.token_alignment import (
    align_tokens,
    coalesce_intervals,
    count_linked_pairs,
)
from factmill.llm.tokenizing import TokenizerFile
from tests.llm.corpora import EDGE_CASE_DOCS, documents, physical_plan
from tests.support import read_records, collect_sorted_tuples

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE_BYTES)
}


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], A)
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], B)
    )


def piece_to_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@cache
def aligned_byte_by_byte(text: str | None) -> dict:
    """Encode the full text with both reference tokenizers and link tokens that share a byte."""
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    b_ids = tokenizer_b.encode(text or "")
    a_tokens = [
        bytes(CHAR_TO_BYTE[character] for character in token)
        for token in encoded.tokens
    ]
    b_tokens = [piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids]
    if not text or not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
        return {"a_ids": [], "b_ids": [], "links": [], "groups": ""}

    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_tokens, b_tokens)
    )
    shared_ends = set(accumulate(map(len, a_tokens))) & set(
        accumulate(map(len, b_tokens))
    )

    def format_groups(ids, tokens):
        ends = accumulate(map(len, tokens))
        return "".join(
            f"{i}{';' if end in shared_ends else ','}" for i, end in zip(ids, ends)
        )[:-1]

    groups = zip(
        format_groups(a_ids, a_tokens).split(";"),
        format_groups(b_ids, b_tokens).split(";"),
        strict=True,
    )
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "links": [{"a": i, "b": j} for i, j in sorted(set(zip(*byte_to_token)))],
        "groups": ";".join(map("|".join, groups)),
    }


def brute_force_alignment(rows: list[tuple]) -> tuple[list[dict], list[tuple]]:
    aligned = [aligned_byte_by_byte(text) | {"doc_id": doc_id} for doc_id, text in rows]
    pairs_by_doc = [
        [(r["a_ids"][link["a"]], r["b_ids"][link["b"]]) for link in r["links"]]
        for r in aligned
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), n_docs in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_docs)
    for row, pairs in zip(aligned, pairs_by_doc):
        sizes = (
            len(row["a_ids"]),
            len(row["b_ids"]),
            row["groups"].count("|"),
            len(pairs),
        )
        support = sum(counts[p] == max_counts[p[0]] for p in pairs), sum(
            counts[p] for p in pairs
        )
        row.update(zip(METRIC_COLUMNS, sizes + support))
    return aligned, sorted(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    )


def make_edge_case_docs() -> list[tuple]:
    parts = [*" " * 9, *"\n\t\r\xa0\u3000aAzéßЖ²’—.,1漢🙂\ufffd\x00", "    "]
    parts += [
        "'s",
        "the",
        "tion",
        "2024",
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "<0x0A>",
    ]
    rng = random.Random(3)
    random_docs = [
        (100 + i, "".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(300)
    ]
    return [
        *EDGE_CASE_DOCS,
        *random_docs,
        (50, "the sign ▁ comes back as a space"),
        (51, "the sign"),
    ]


def sort_alignments(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (str(row["doc_id"]), row["groups"]))


def test_intervals_coalesce_between_shared_boundaries():
    group_starts, links = coalesce_intervals(
        np.array([0, 2, 3, 7, 9]), np.array([0, 3, 4, 8, 9])
    )
    assert group_starts.T.tolist() == [[0, 0], [2, 1]]
    assert links.T.tolist() == [[0, 0], [1, 0], [2, 1], [2, 2], [3, 2], [3, 3]]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_edge_case_alignment_matches_brute_force_regardless_of_broadcast(
    request, session
):
    docs = documents(request.getfixturevalue(session), make_edge_case_docs())
    aligned = align_tokens(docs, TokenizerFile.read(A), TokenizerFile.read(B))
    assert sort_alignments(aligned.toArrow().to_pylist()) == sort_alignments(
        brute_force_alignment(make_edge_case_docs())[0]
    )
    assert ("LeftAnti" in physical_plan(aligned)) == (session == "cramped_spark")


def test_counts_documents_per_pair_and_flags_all_ties_as_best(spark):
    docs = documents(spark, make_edge_case_docs())
    pair_counts = collect_sorted_tuples(
        count_linked_pairs(docs, TokenizerFile.read(A), TokenizerFile.read(B))
    )
    assert pair_counts == brute_force_alignment(make_edge_case_docs())[1]
    assert (
        max(Counter(a_id for a_id, _, _, is_best in pair_counts if is_best).values())
        > 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, "▁")]])
def test_input_without_alignable_tokens(spark, rows):
    aligned = align_tokens(
        documents(spark, rows), TokenizerFile.read(A), TokenizerFile.read(B)
    )
    assert collect_sorted_tuples(aligned) == [
        (1, [], [], [], "", 0, 0, 0, 0, 0, 0)
    ] * len(rows)


def test_job_matches_reference_tokenizers(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (
            *map(row.get, ["doc_id", *METRIC_COLUMNS]),
            hashlib.sha256(row["groups"].encode()).hexdigest(),
        )
        for row in brute_force_alignment(rows)[0]
    ]
    assert collect_sorted_tuples(jobs.align_tokenizers(spark, sample_dir)) == sorted(
        expected
    )
