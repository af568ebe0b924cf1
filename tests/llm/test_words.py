import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from factmill.llm import words as module
from factmill.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.text("aB1 \t\n\x0b\x1c.é“Ж漢か🙂\u00a0", max_size=20), max_size=6
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS_STRATEGY)
def test_tokenizes_on_whitespace(texts):
    tokenized = TokenizedTexts.between_spaces(pa.array(["skipped", *texts])[1:])
    assert decode_words(tokenized) == [
        re.findall(r"[^ \t-\r]+", text.replace("B", "b")) for text in texts
    ]


@given(TEXTS_STRATEGY)
def test_alphanumeric_tokens_and_spans_match_regex(texts):
    tokenized = TokenizedTexts.of_letters(pa.array(texts, pa.string()))
    matches_per_text = [
        list(regex.finditer(r"[漢か]|[aB1éЖ]+", text)) for text in texts
    ]
    assert decode_words(tokenized) == [
        [match[0].lower() for match in matches] for matches in matches_per_text
    ]
    indices = np.arange(len(tokenized.codes))
    assert list(zip(*tokenized.spans(indices, indices))) == [
        match.span() for matches in matches_per_text for match in matches
    ]


def test_blocks_cover_each_text_exactly_once(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 5)
    texts = pa.array(["abc", "de", "f", "longer than a block", "", "g"])
    assert list(module.blocks(texts)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
