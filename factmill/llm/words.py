"""Vectorized tokenization of Arrow text batches within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task tokenizes at once. Working memory is about 15 times this size.
BLOCK_BYTES = 8 << 20

_WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Scripts that are written without spaces.
_UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes (default ``BLOCK_BYTES``), never splitting a text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + (size or BLOCK_BYTES)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def map_text_blocks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to each block of texts and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[block]) for block in blocks(texts)] or [func(texts)]
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, including the final end offset."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def concat_by_offsets(strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between consecutive ``group_offsets`` without copying them."""
    data, offsets = utf8_buffers(strings)
    buffers = pa.py_buffer(offsets[group_offsets]), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(group_offsets) - 1, *buffers)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def sum_by_offsets(values: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``group_offsets``."""
    return np.diff(lengths_to_offsets(values)[group_offsets])


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    values = pa.array(values)
    value_set = pa.array(value_set)
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a text batch in order, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    # Index of each text's first word, followed by the total word count.
    bounds: np.ndarray
    # UTF-8 bytes of the texts, and the byte offsets of each text and each word.
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def at(
        cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        """Build an instance from the byte ranges of the words."""
        vocabulary, codes = _dictionary_encode_slices(data, starts, ends)
        return cls(
            vocabulary,
            codes,
            np.searchsorted(starts, offsets),
            data,
            offsets,
            starts,
            ends,
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, lowercasing only A-Z."""
        data, offsets = utf8_buffers(pc.ascii_lower(texts))
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        return cls.at(data, offsets, *runs(is_word_byte, offsets))

    @classmethod
    def between_marks(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on non-alphanumeric ASCII characters, lowercasing only A-Z."""
        data, offsets = utf8_buffers(pc.ascii_lower(texts))
        return cls.at(data, offsets, *runs(_WORD_BYTES[data], offsets))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> TokenizedTexts:
        """Split into lowercase alphanumeric runs, or single characters in unspaced scripts."""
        data, offsets = utf8_buffers(texts)
        is_word_byte = _WORD_BYTES[data]
        multibyte_starts = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[multibyte_starts] >= 0xE0)
            + (data[multibyte_starts] >= 0xF0).astype(np.int64)
        )
        characters, codes = _dictionary_encode_slices(
            data, multibyte_starts, multibyte_starts + widths
        )
        is_separator = ~matches(characters, _WORD_CHARACTER)[codes]
        is_word_byte[ranges(multibyte_starts[is_separator], widths[is_separator])] = (
            False
        )
        is_unspaced = matches(characters, _UNSPACED_CHARACTER)[codes]
        breaks = np.concatenate(
            [
                offsets,
                multibyte_starts[is_unspaced],
                multibyte_starts[is_unspaced] + widths[is_unspaced],
            ]
        )

        words = cls.at(data, offsets, *runs(is_word_byte, breaks))
        lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
        codes = lowercased.indices.to_numpy()[words.codes]
        return replace(words, vocabulary=lowercased.dictionary, codes=codes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes
        ]

    def spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each inclusive word range in its text."""
        text_starts = self.offsets[
            np.searchsorted(self.bounds, first_word, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self.starts[first_word], self.ends[last_word]]
        )
        text_starts, starts, ends = to_code_point_offsets(self.data, byte_offsets)
        return starts - text_starts, ends - text_starts


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive word hashes into an n-gram hash, ignoring text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return ngram_hashes


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each hash from ``hash_ngrams`` by one word."""
    return ngram_hashes * _ODD_MULTIPLIER + word_hashes


def matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the strings that contain a match for the regex ``pattern``."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, also splitting at ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def group_structs_by_text(
    text_indices: np.ndarray, n_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per text from ``fields``, which are sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def _dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings in the given slices of ``data`` and each slice's code."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = with_gaps.take(np.arange(1, len(offsets), 2)).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
