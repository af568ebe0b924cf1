import os
import random
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from factmill.llm import jobs
from factmill.llm.token_counts import count_tokens
from factmill.llm.tokenizing import TokenizerFile
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import read_records, collect_sorted_tuples

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"


@cache
def library(name: str):
    """Return a reference encoder that passes the full text to the tokenizer's own library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECES, BYTES, WORD_ENDS])
def test_pretokenized_ids_match_full_text_encoding(name):
    parts = [
        *" " * 12,
        *"\n\n\t\r\x0b\x1c\x7f\x85\xa0\xad\u180e\u2003\u2028\u3000▁\x00",
    ]
    parts += [
        *"aAzéßñЖλ²’—.,!'1漢🙂",
        "e\u0301",
        "'s",
        "'ll",
        "the",
        "tion",
        "2024",
        "...",
        "    ",
    ]
    parts += ["<s>", "</s>", "<unk>", "<|endoftext|>", "<|startoftext|>", "<0x0A>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    texts += [f"a a{c}b 1{c}2 !{c}? {c}{c} {c}'s" for c in map(chr, range(0x2100))]

    ids, offsets = TokenizerFile.read(name).load().ids(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library(name)(text), repr(text)


def test_short_space_and_newline_combinations_match_reference():
    texts = ["".join(characters) for characters in product("a.\n ", repeat=7)]
    ids, offsets = TokenizerFile.read(BYTES).loaded.ids(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library(BYTES)(text), repr(text)


@pytest.mark.parametrize(
    "name, n_common", [(PIECES, 0), (PIECES, 600), (BYTES, 10_000)]
)
def test_edge_case_token_counts_match_reference_regardless_of_broadcast(
    spark, name, n_common
):
    token_counts = count_tokens(
        documents(spark, EDGE_CASE_DOCS), TokenizerFile.read(name), n_common
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]
    assert sorted(collect_sorted_tuples(token_counts), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    token_counts = count_tokens(documents(spark, rows), TokenizerFile.read(PIECES))
    assert collect_sorted_tuples(token_counts) == [(1, 0, 0)] * len(rows)


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected = []
    for row in read_records(sample_dir, "documents"):
        n_tokens = len(library(PIECES)(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert collect_sorted_tuples(
        jobs.count_document_tokens(spark, sample_dir)
    ) == sorted(expected)
