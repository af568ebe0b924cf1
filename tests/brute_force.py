"""Pure-Python reference implementation of TF-IDF, for testing jobs with no SQL equivalent."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping

Vector = dict[str, float]


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def l2_normalize(vector: Vector) -> Vector:
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items()} if norm else {}


def dot(left: Vector, right: Vector) -> float:
    return sum(weight * right.get(term, 0.0) for term, weight in left.items())


class TfidfCorpus:
    """L2-normalized TF-IDF ``vectors`` for a collection of texts."""

    def __init__(self, texts: Mapping[Hashable, str]) -> None:
        self.n = len(texts)
        self.df = Counter(term for text in texts.values() for term in set(words(text)))
        self.vectors = {key: self.vector(text) for key, text in texts.items()}

    @classmethod
    def of_passages(cls, passages: list[dict]) -> TfidfCorpus:
        return cls({(row["doc_id"], row["chunk_id"]): row["text"] for row in passages})

    @classmethod
    def of_documents(cls, passages: list[dict]) -> TfidfCorpus:
        texts: dict[int, str] = defaultdict(str)
        for row in passages:
            texts[row["doc_id"]] += f" {row['text']}"
        return cls(texts)

    def vector(self, text: str | None) -> Vector:
        counts = Counter(words(text)).items()
        return l2_normalize(
            {t: tf * math.log((self.n + 1) / (self.df[t] + 1)) for t, tf in counts}
        )
