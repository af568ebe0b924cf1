"""Tokenizers that encode distinct pre-tokens instead of full texts.

Texts are split before every space that follows a visible character. In the supported tokenizers,
no token spans such a boundary or depends on the text beyond it. Encoding a text is therefore
equivalent to concatenating its encoded pre-tokens, and repeated pre-tokens are encoded only once.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from factmill.llm.words import (
    TokenizedTexts,
    concat_by_offsets,
    matches,
    ranges,
    utf8_buffers,
)

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Non-ASCII characters that at least one tokenizer treats as whitespace.
_MULTIBYTE_SPACES = [
    char.encode()
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char in ("\u180e", _SPACE_MARK)
]
# Pre-tokenization regex for byte-level BPE. In plain pre-tokens a whitespace run ends in a line
# feed, so `$` can replace the usual lookahead, which avoids backtracking.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?m:$)|\s+"
)
# Alphabets and punctuation whose character classes are stable across the Unicode versions in use.
_SAFE_CHAR_RANGES = r"!-~\x{a1}-\x{2af}\x{391}-\x{3a1}\x{3a3}-\x{4ff}\x{2010}-\x{2027}"
_PLAIN_PRE_TOKEN = rf"\A [\n{_SAFE_CHAR_RANGES}]*[{_SAFE_CHAR_RANGES}]\z"
_MAX_PLAIN_BYTES = 256
# SentencePiece is fastest on texts of about this many words.
_PRE_TOKENS_PER_GROUP = 32
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialized with the tasks so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> TokenizerFile:
        """Read a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file.

        A relative ``filename`` is resolved against ``directory``, which defaults to $TOKENIZER_DIR.
        """
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(path.suffix, path.read_bytes())

    def load(self, plain_specials: bool = False) -> Tokenizer:
        """Build the tokenizer and validate that its tokens do not span words.

        If ``plain_specials`` is set, special token strings in the input are encoded as ordinary
        text. SentencePiece always encodes them that way.
        """
        if self.suffix == ".model":
            tokenizer = _SentencePiece(self.content)
        else:
            tokenizer = _JsonTokenizer(self.content, plain_specials)
        if not tokenizer.stops_at_spaces():
            raise ValueError(
                "the tokenizer has tokens that span words, so texts cannot be cut"
            )
        return tokenizer

    @cached_property
    def loaded(self) -> Tokenizer:
        """The cached result of ``load``. For a broadcast file, all tasks of a worker share it."""
        return self.load()


class Tokenizer(ABC):
    """Base tokenizer that matches its library's full-text output, without BOS, EOS or padding."""

    # Prefix that the library prepends to every non-empty text.
    lead = ""

    @abstractmethod
    def stops_at_spaces(self) -> bool:
        """Return True if no token spans a visible character and a following space."""

    @abstractmethod
    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode_each(self, pre_tokens: list[str]) -> list[list[int]]: ...

    @abstractmethod
    def _in_a_row(self, pre_tokens: pa.Array) -> _Encoded:
        """Like ``encode``, but for plain pre-tokens, which can be batched into one library call."""

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        if self.lead:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.lead)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = utf8_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
        after_multibyte = np.flatnonzero(is_start[1:] & (data > 0x7F)) + 1
        for width in (2, 3):
            preceding = sum(
                data[after_multibyte - 1 - i].astype(int) << 8 * i for i in range(width)
            )
            spaces = [
                int.from_bytes(space)
                for space in _MULTIBYTE_SPACES
                if len(space) == width
            ]
            is_start[after_multibyte[np.isin(preceding, spaces)]] = False
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        return TokenizedTexts.at(data, offsets, bounds[:-1], bounds[1:])

    def encode(self, pre_tokens: pa.Array) -> _Encoded:
        """Return a flat array of token ids, plus each pre-token's start and length within it."""
        is_plain = self._are_plain(pre_tokens)
        starts, lengths = np.zeros((2, len(pre_tokens)), np.int64)
        plain_ids, starts[is_plain], lengths[is_plain] = self._in_a_row(
            pre_tokens.filter(is_plain)
        )
        other_ids, starts[~is_plain], lengths[~is_plain] = self._one_by_one(
            pre_tokens.filter(~is_plain)
        )
        starts[~is_plain] += len(plain_ids)
        return np.concatenate([plain_ids, other_ids]), starts, lengths

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return self.encode(pre_tokens)[2]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, including the end offset."""
        words = self.pre_tokens(texts)
        token_ids, starts, lengths = self.encode(words.vocabulary)
        lengths = lengths[words.codes]
        offsets = np.append(0, np.cumsum(lengths))[words.bounds]
        return token_ids[ranges(starts[words.codes], lengths)], offsets

    def _are_plain(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return a mask of the plain pre-tokens, which are safe to concatenate in any order.

        A plain pre-token is short, uses only safe characters, starts with a space and ends with
        a visible character.
        """
        is_short = pc.binary_length(pre_tokens).to_numpy() <= _MAX_PLAIN_BYTES
        return is_short & matches(pre_tokens, _PLAIN_PRE_TOKEN)

    def _one_by_one(self, pre_tokens: pa.Array) -> _Encoded:
        encoded = self._encode_each(pre_tokens.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())
        return token_ids, np.cumsum(lengths) - lengths, lengths


class _SentencePiece(Tokenizer):
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.lead = " " if self._model.normalize("a").startswith(_SPACE_MARK) else ""
        self._spelled = pa.array(self.spellings(), pa.large_binary()).view(
            pa.large_string()
        )

    def stops_at_spaces(self) -> bool:
        return not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces
        )

    def spellings(self) -> list[bytes]:
        # Byte-fallback pieces have the form <0x0A>.
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]

    def _encode_each(self, pre_tokens: list[str]) -> list[list[int]]:
        # A dummy word absorbs the automatic prefix space, which mid-text pre-tokens must not get.
        dummy_word = "a" if self.lead else ""
        n_skipped = len(self._model.encode(dummy_word))
        return [
            self._model.encode(dummy_word + pre_token)[n_skipped:]
            for pre_token in pre_tokens
        ]

    def _in_a_row(self, pre_tokens: pa.Array) -> _Encoded:
        group_offsets = np.append(
            np.arange(0, len(pre_tokens), _PRE_TOKENS_PER_GROUP), len(pre_tokens)
        )
        token_ids, _, _ = self._one_by_one(concat_by_offsets(pre_tokens, group_offsets))
        (decoded, token_offsets), (data, offsets) = utf8_buffers(
            self._spelled.take(token_ids)
        ), utf8_buffers(pre_tokens)
        # Aligning tokens by byte offset only works if the text round-trips unchanged.
        if not np.array_equal(decoded, data):
            return self._one_by_one(pre_tokens)
        bounds = np.searchsorted(token_offsets, offsets)
        return token_ids, bounds[:-1], np.diff(bounds)


class _JsonTokenizer(Tokenizer):
    def __init__(self, content: bytes, plain_specials: bool) -> None:
        self._spec = json.loads(content)
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_padding()
        self._model.no_truncation()
        self._model.encode_special_tokens = plain_specials
        self._ranked = _TiktokenEncoder.of(self._spec)

    def stops_at_spaces(self) -> bool:
        pre_tokenizer = self._model.pre_tokenizer
        splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b ! ! 1 1")) >= 6
        )
        return splits_words and not any(
            " " in added["content"] or added["rstrip"]
            for added in self._spec["added_tokens"]
        )

    def spellings(self) -> list[bytes]:
        if (self._spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "the tokenizer is not byte-level, so its tokens stand for no bytes"
            )
        bytes_by_id = {
            token_id: _decode_byte_level_token(token)
            for token, token_id in self._spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            added["id"]: added["content"].encode()
            for added in self._spec["added_tokens"]
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    def _encode_each(self, pre_tokens: list[str]) -> list[list[int]]:
        return [
            self._model.encode(pre_token, add_special_tokens=False).ids
            for pre_token in pre_tokens
        ]

    def _are_plain(self, pre_tokens: pa.Array) -> np.ndarray:
        is_plain = super()._are_plain(pre_tokens)
        for added in self._spec["added_tokens"]:
            has_added_token = pc.match_substring(pre_tokens, added["content"])
            is_plain &= ~has_added_token.to_numpy(zero_copy_only=False)
        return is_plain

    def _in_a_row(self, pre_tokens: pa.Array) -> _Encoded:
        return (
            self._ranked.encode(pre_tokens)
            if self._ranked
            else self._one_by_one(pre_tokens)
        )


class _TiktokenEncoder:
    """A tiktoken fast path for byte-level BPE models whose token ids follow merge order.

    It produces the same ids several times faster and encodes many pre-tokens per call.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding(
            "ranked",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = list(map(len, ranks))

    @classmethod
    def of(cls, spec: dict) -> _TiktokenEncoder | None:
        """Build an encoder from ``spec``, or return None if the tokenizer is not compatible."""
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            spec["normalizer"]
            or model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            return None
        merged = ("".join(pair).replace(" ", "") for pair in model["merges"])
        tokens = [*map(chr, [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTE_MAP]), *merged]
        ids = [model["vocab"].get(token) for token in tokens]
        if None in ids or (np.diff(ids[256:]) <= 0).any():
            return None
        return cls(dict(zip(map(_decode_byte_level_token, tokens), ids)))

    def encode(self, pre_tokens: pa.Array) -> _Encoded:
        """Like ``Tokenizer.encode``, but for plain pre-tokens only.

        Each pre-token must start with a space and end with a visible character.
        """
        data, offsets = utf8_buffers(pre_tokens)
        token_ids = self._encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        bounds = np.searchsorted(np.cumsum(self._widths[token_ids]), offsets, "right")
        return token_ids, bounds[:-1], np.diff(bounds)


def _decode_byte_level_token(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")
