"""Data augmentation that helps the tagger generalize beyond the few labelled phrasings.

Mention replacement (Dai and Adel 2020) generates the same list with short, long and compound
names, so the tagger also learns when a phrasing is ambiguous.
"""

from __future__ import annotations

import re
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from factmill.learning.list_features import Span

# Probabilities of replacing a name with another name, one word, or two words joined by "and".
_OTHER_NAME = 0.45
_ONE_WORD = 0.25
_TWO_WORDS = 0.1
# Probabilities of lowercasing a list and of appending another statement to it.
_LOWER_CASE, _FOLLOWED = 0.15, 0.2
# Matches a list item after or just before a labelled name, which is masked as §.
_UNLABELLED_NAME_PATTERN = re.compile(
    r"§[^.\n]*(?:[,;] | and |\n[\t•*-] ?)[A-ZÀ-Þ]|[A-Z]\w*(?:,| and) §"
)


class Example(NamedTuple):
    """A training statement, the spans of its listed names, and whether they match the variable."""

    variable: str
    text: str
    spans: list[Span]
    is_own: bool

    def seems_complete(self) -> bool:
        """Return True if the list appears to contain no names that the annotator missed."""
        boundaries = [0, *chain.from_iterable(self.spans), None]
        masked_text = "§".join(
            self.text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return not _UNLABELLED_NAME_PATTERN.search(
            re.sub(r" ?\([^()]*\)", "", masked_text)
        )


class ListAugmenter:
    def __init__(self, examples: list[Example], rng: np.random.Generator) -> None:
        names = [
            example.text[start:end]
            for example in examples
            for start, end in example.spans
        ]
        self._names = [name for name in names if not name.islower()] or names
        self._others = [example.text for example in examples if not example.spans] or [
            ""
        ]
        self._draw = rng

    def renamed(self, example: Example) -> Example:
        """Return the example with its names randomly replaced."""
        text, spans = example.text, example.spans
        use_lowercase = (
            text[slice(*spans[0])].islower() or self._draw.random() < _LOWER_CASE
        )
        new_text, new_spans = text[: spans[0][0]], []
        for (start, end), (next_start, _) in pairwise([*spans, (None, None)]):
            name = self._name_for(text[start:end])
            name = name.lower() if use_lowercase else name
            new_spans.append((len(new_text), len(new_text) + len(name)))
            new_text += name + text[end:next_start]
        if self._draw.random() < _FOLLOWED:
            new_text += (" " if new_text.endswith(".") else "\n") + self._any(
                self._others
            )
        return example._replace(text=new_text, spans=new_spans)

    def shortened(self, example: Example) -> Example:
        """Return the example with a random interior word dropped from its lead-in."""
        candidates = list(
            re.finditer(r" [a-z]+(?= \w+\W+\w)", example.text[: example.spans[0][0]])
        )
        if not candidates:
            return example
        start, end = candidates[self._draw.integers(len(candidates))].span()
        new_spans = [
            (span_start - end + start, span_end - end + start)
            for span_start, span_end in example.spans
        ]
        return example._replace(
            text=example.text[:start] + example.text[end:], spans=new_spans
        )

    def look_alike(self, example: Example) -> Example:
        """Build a hard negative by appending the names to the start of an unrelated statement."""
        words = self._any(self._others).split()
        prefix = " ".join(words[: self._draw.integers(2, 9)]).rstrip(".")
        names = example.text[example.spans[0][0] :]
        return Example(example.variable, f"{prefix} {names}", [], False)

    def _name_for(self, original_name: str) -> str:
        random_value = self._draw.random()
        replacement = self._any(self._names)
        if random_value < _OTHER_NAME:
            return replacement
        if random_value < _OTHER_NAME + _ONE_WORD:
            return replacement.split()[-1]
        if random_value < _OTHER_NAME + _ONE_WORD + _TWO_WORDS:
            return f"{replacement.split()[-1]} and {self._any(self._names).split()[-1]}"
        return original_name

    def _any(self, texts: list[str]) -> str:
        return texts[self._draw.integers(len(texts))]
