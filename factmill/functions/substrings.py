"""Multi-pattern substring search over a batch of texts within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from ahocorasick import Automaton


def count_containing_texts(phrases: Sequence[str], texts: Iterable[str]) -> np.ndarray:
    """Count the texts that contain each phrase. Phrases must be distinct and non-empty.

    An Aho-Corasick automaton scans each text once, regardless of the number of phrases.
    """
    doc_freqs = np.zeros(len(phrases), dtype=np.int64)
    if not phrases:
        return doc_freqs
    automaton = Automaton()
    for phrase_id, phrase in enumerate(phrases):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()
    for text in texts:
        for phrase_id in {phrase_id for _, phrase_id in automaton.iter(text)}:
            doc_freqs[phrase_id] += 1
    return doc_freqs
