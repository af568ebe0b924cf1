"""Tokenization, feature extraction and tag encoding of statement batches for the list tagger."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa

from factmill.learning.chain_crf import SequenceBatch

# A list sentence consists of a lead-in, names separated by gaps, and a trailer.
OUTSIDE, LEAD_IN, BEGIN, INSIDE, GAP, TRAILER = range(6)
_ALLOWED_NEXT_TAGS = {
    OUTSIDE: [OUTSIDE],
    LEAD_IN: [LEAD_IN, BEGIN],
    BEGIN: [INSIDE, GAP, TRAILER],
    INSIDE: [INSIDE, GAP, TRAILER],
    GAP: [GAP, BEGIN],
    TRAILER: [TRAILER],
}
_FEATURE_BITS = 17
N_FEATURES = 1 << _FEATURE_BITS
# Feature ID used for masked features. Its weights stay 0.
NO_FEATURE = 0
# Cue level of a subject's head noun.
NOUN = 3

_TOKEN = re.compile(r"[\n\t]|\w+(?:['’&./-]\w+)*|\S")
# Words that structure a list like punctuation, and number words that state its length.
_CONNECTIVES = set("and or of the as which who that".split())
_NUMBER_WORDS = "one two three four five six seven eight nine".split()
_MARKS = set(",;:.()\n–—")
_SENTENCE_ENDS = set(".!?\n")
_ITEM_STARTS = set("\n\t•*-–—(),;")
# Context windows for word and word-shape features, as offsets from the current token.
_WORD_WINDOWS = [(0,), (-1,), (1,), (-2,), (-1, 0), (0, 1)]
_SHAPE_WINDOWS = [
    (),
    (0,),
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (-1, 0, 1),
    (0, 1, 2),
    (-2, -1, 0, 1, 2),
]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Start and end character offsets of a name within its statement.
Span = tuple[int, int]


def allowed_transitions() -> np.ndarray:
    """Return masks of valid tag transitions: within a sentence, and at a possible sentence start."""
    allowed = np.zeros((2, len(_ALLOWED_NEXT_TAGS), len(_ALLOWED_NEXT_TAGS)), bool)
    for tag, next_tags in _ALLOWED_NEXT_TAGS.items():
        allowed[:, tag, next_tags] = True
    allowed[1][np.ix_([OUTSIDE, TRAILER], [OUTSIDE, LEAD_IN, BEGIN])] = True
    return allowed


def build_cue_words(title: str, phrases: Iterable[str]) -> dict[str, int]:
    """Map stems to cue levels: ``NOUN`` for the last title stem, 2 for other title stems, else 1."""
    title_stems = list(map(_stem, _TOKEN.findall(title.lower())))
    phrase_stems = (
        _stem(word)
        for phrase in phrases
        for word in phrase.lower().split()
        if len(word) > 3
    )
    return (
        dict.fromkeys(phrase_stems, 1)
        | dict.fromkeys(title_stems, 2)
        | dict.fromkeys(title_stems[-1:], NOUN)
    )


def noun_feature() -> int:
    """Return the ID of the ``about_features`` feature shared by every subject's head noun."""
    return TokenizedStatements(["noun"]).about_features("", {"noun": NOUN})[0, 1]


def find_name_spans(statement: str, labels: Sequence[str]) -> list[Span]:
    """Return each label's first non-overlapping span, if any, sorted. Longer labels take priority."""
    spans: list[Span] = []
    for label in sorted(labels, key=len, reverse=True):
        pattern = r"\s+".join(map(re.escape, label.split()))
        candidates = (
            match.span()
            for match in re.finditer(rf"(?i)(?<!\w){pattern}(?!\w)", statement)
        )
        spans += [
            (a, b) for a, b in candidates if all(b < c or d < a for c, d in spans)
        ][:1]
    return sorted(spans)


class TokenizedStatements:
    """A batch of tokenized statements. A newline is appended to each so that none is empty."""

    def __init__(self, texts: Iterable[str]) -> None:
        self._texts = [f"{text}\n" for text in texts]
        tokens = list(map(_TOKEN.findall, self._texts))
        encoded = pa.array(
            chain.from_iterable(tokens), pa.large_string()
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        self._codes = encoded.indices.to_numpy()
        self._lowered = [token.lower() for token in vocabulary]
        self._words = self._each(crc32(word.encode()) for word in self._lowered)
        self._shapes = self._each(
            crc32(_word_shape(token).encode()) for token in vocabulary
        )
        self._is_capitalised = self._each(
            token != token.lower() for token in vocabulary
        )
        lengths = np.fromiter(map(len, tokens), np.int64)
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.chains = SequenceBatch(lengths, self._may_open_sentence().astype(np.int8))

    def listing_features(self, cue_levels: Mapping[str, int]) -> np.ndarray:
        """Return per-token feature IDs for detecting list sentences, given a subject's cue words."""
        # Replace names and the head noun with placeholders so that context features generalise.
        is_name = (self._is_capitalised > 0) & (self.chains.kinds == 0)
        words = np.where(is_name, self._shapes, self._words)
        words[self._cues(cue_levels) == NOUN] = NOUN
        prev_shape, next_shape, next2_shape = (
            self._shifted(self._shapes, offset) for offset in (-1, 1, 2)
        )
        shape_templates = (
            [prev_shape, words],
            [words, next_shape],
            [words, next_shape, next2_shape],
        )
        feature_ids = _hash_features(
            100, len(words), [words], [words, self._shifted(words, 1)], *shape_templates
        )
        # Mask names and separators so that list length and delimiter style do not affect the score.
        is_word = (
            self._each(word[0].isalpha() or word == ":" for word in self._lowered) > 0
        )
        feature_ids[is_name & (words != NOUN) | ~is_word | self._is({"and"})] = (
            NO_FEATURE
        )
        return feature_ids

    def about_features(
        self, variable: str, cue_levels: Mapping[str, int]
    ) -> np.ndarray:
        """Return per-token feature IDs for relevance to ``variable``. Only column 0 uses its name."""
        variable_hash = np.full(len(self._words), crc32(variable.encode()))
        cues = self._cues(cue_levels)
        feature_ids = _hash_features(
            200, len(cues), [variable_hash, self._words], [cues]
        )
        is_content_word = self._each(
            word[0].isalpha() and word not in _CONNECTIVES for word in self._lowered
        )
        feature_ids[is_content_word == 0] = NO_FEATURE
        feature_ids[cues == 0, 1] = NO_FEATURE
        return feature_ids

    def name_features(self, is_masked: np.ndarray | None = None) -> np.ndarray:
        """Return per-token feature IDs for tagging. Masking hides a token's word but not its shape."""
        words = {offset: self._shifted(self._words, offset) for offset in range(-2, 2)}
        shapes = {
            offset: self._shifted(self._shapes, offset) for offset in range(-2, 3)
        }
        feature_ids = _hash_features(
            0,
            len(self._words),
            *([words[offset] for offset in window] for window in _WORD_WINDOWS),
            *([shapes[offset] for offset in window] for window in _SHAPE_WINDOWS),
            *self._punctuation(shapes),
        )
        for column, window in enumerate(_WORD_WINDOWS if is_masked is not None else ()):
            has_masked_token = np.any(
                [self._shifted(is_masked, offset) for offset in window], axis=0
            )
            feature_ids[has_masked_token, column] = NO_FEATURE
        return feature_ids

    def tags(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Encode each statement's name ``spans``, if any, as the token tags of a single list."""
        tags = np.full(len(self._words), OUTSIDE)
        per_statement = (
            np.split(values, self.chains.starts[1:])
            for values in (tags, self.chains.kinds)
        )
        for statement_tags, is_boundary, text, name_spans in zip(
            *per_statement, self._texts, spans
        ):
            if name_spans:
                _tag_spans(statement_tags, is_boundary, text, name_spans)
        return tags

    def lists(self, tags: np.ndarray) -> Iterator[tuple[int, slice, list[str], str]]:
        """Yield the statement index, token slice, names and source text of each tagged list."""
        prev_tags = self.chains.before(tags, OUTSIDE)
        is_list_start = np.isin(tags, [LEAD_IN, BEGIN]) & np.isin(
            prev_tags, [OUTSIDE, TRAILER]
        )
        list_ids = np.cumsum(is_list_start) * (tags != OUTSIDE)
        matches = chain.from_iterable(map(_TOKEN.finditer, self._texts))
        for list_id, group in groupby(
            enumerate(matches), lambda pair: list_ids[pair[0]]
        ):
            if list_id:
                positions, tokens = zip(*group)
                token_slice = slice(positions[0], positions[-1] + 1)
                text = tokens[0].string
                source_text = text[tokens[0].start() : tokens[-1].end()].strip()
                if names := _names(text, tokens, tags[token_slice]):
                    yield self.owners[
                        token_slice.start
                    ], token_slice, names, source_text

    def _cues(self, cue_levels: Mapping[str, int]) -> np.ndarray:
        return self._each(cue_levels.get(_stem(word), 0) for word in self._lowered)

    def _punctuation(self, shapes: Mapping[int, np.ndarray]) -> list[list[np.ndarray]]:
        """Build punctuation feature templates, mainly to detect whether "and" separates two names."""
        positions = np.arange(len(self._words))
        is_and = self._is({"and"})
        starts = self.chains.starts
        lengths = self.chains.lengths
        is_punct = self._is(_MARKS)
        is_punct[starts] = is_punct[starts + lengths - 1] = True
        prev_punct = np.maximum.accumulate(np.where(is_punct, positions, 0))
        next_punct = np.minimum.accumulate(
            np.where(is_punct, positions, len(positions))[::-1]
        )[::-1]
        n_ands = np.cumsum(is_and)
        ands_before = np.minimum(n_ands - n_ands[prev_punct], 3)
        ands_after = np.minimum(n_ands[next_punct] - n_ands, 2)

        numbers = self._each(
            word in _NUMBER_WORDS and _NUMBER_WORDS.index(word) + 1
            for word in self._lowered
        )
        stated_length = np.maximum.reduceat(numbers, starts).astype(np.int64)
        n_segments = 1 + np.add.reduceat(
            is_and | self._is({",", ";"}), starts, dtype=np.int64
        )
        length_diff = np.where(
            stated_length > 0, np.clip(n_segments - stated_length, -1, 2) + 2, 0
        )[self.owners]
        return [
            [shapes[0], shapes[0][next_punct], ands_after],
            [shapes[0], shapes[0][prev_punct], ands_before],
            [shapes[0], shapes[0][prev_punct], shapes[1][prev_punct]],
            [
                shapes[0],
                shapes[0][prev_punct],
                shapes[0][next_punct],
                ands_before,
                ands_after,
            ],
            [shapes[0], length_diff * is_and],
        ]

    def _may_open_sentence(self) -> np.ndarray:
        is_number = (
            self._each(word.isdecimal() and len(word) < 3 for word in self._lowered) > 0
        )
        is_item_start = self._is(_ITEM_STARTS) | is_number
        follows_list_marker = self._shifted(self._is({":"}) | is_number, -2)
        is_boundary = (
            self._shifted(self._is(_SENTENCE_ENDS), -1)
            & ~is_item_start
            & ~follows_list_marker
        )
        return is_boundary | (np.diff(self.owners, prepend=-1) > 0)

    def _each(self, vocabulary_values: Iterable[int]) -> np.ndarray:
        return np.fromiter(vocabulary_values, np.uint64)[self._codes]

    def _is(self, words: set[str]) -> np.ndarray:
        return self._each(word in words for word in self._lowered) > 0

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at ``offset`` from each token, or 0 outside the token's statement."""
        padded = np.pad(values, 2), np.pad(self.owners, 2, constant_values=-1)
        shifted, statement_ids = (
            array[2 + offset :][: len(values)] for array in padded
        )
        return shifted * (statement_ids == self.owners)


def _tag_spans(
    tags: np.ndarray, is_boundary: np.ndarray, text: str, spans: Sequence[Span]
) -> None:
    """Tag the names at ``spans`` and their sentence in place, given the possible sentence starts."""
    starts, ends = np.array([token.span() for token in _TOKEN.finditer(text)]).T
    for start, end in spans:
        first = np.searchsorted(ends, start, "right")
        stop = np.searchsorted(starts, end)
        tags[first:stop], tags[first] = INSIDE, BEGIN
    first, last = np.flatnonzero(tags)[[0, -1]]
    boundaries = np.append(np.flatnonzero(is_boundary), len(tags) + 1)
    tags[first:last][tags[first:last] == OUTSIDE] = GAP
    tags[boundaries[boundaries <= first][-1] : first] = LEAD_IN
    tags[last + 1 : boundaries[boundaries > last + 1][0]] = TRAILER


def _names(text: str, tokens: Sequence[re.Match], tags: np.ndarray) -> list[str]:
    spans: list[Span] = []
    for token, tag in zip(tokens, tags):
        if tag in (BEGIN, INSIDE):
            spans.append(
                (token.start() if tag == BEGIN else spans.pop()[0], token.end())
            )
    return [" ".join(text[start:end].split()) for start, end in spans]


def _hash_features(
    base_seed: int, n_tokens: int, *templates: list[np.ndarray]
) -> np.ndarray:
    """Hash the template values into one feature ID per token and template."""
    feature_ids = np.empty((len(templates), n_tokens), np.int32)
    for i, values in enumerate(templates):
        hashes = np.full(n_tokens, base_seed + i + 1, np.uint64) * _HASH_MULTIPLIER
        for value in values:
            hashes ^= value.astype(np.uint64, copy=False)
            hashes *= _HASH_MULTIPLIER
        feature_ids[i] = hashes >> np.uint64(64 - _FEATURE_BITS)
    return feature_ids.T


def _word_shape(token: str) -> str:
    if token.lower() in _CONNECTIVES:
        return token.lower()
    # Distinguish very short words, which may be abbreviations.
    return "".join(
        char_class for char_class, _ in groupby(token, _char_class)
    ) + "+" * (len(token) > 3)


def _char_class(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "0" if character.isdigit() else character


def _stem(word: str) -> str:
    return word[:-3] + "y" if word.endswith("ies") else word.removesuffix("s")
