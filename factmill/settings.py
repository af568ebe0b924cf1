"""Job settings. Each group validates its own values, so invalid config fails before a job runs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

# Fallback year for a filing or request that does not specify one.
DEFAULT_YEAR = 2006
# Number of years a report provides figures for, ending with the report year.
OBSERVATION_YEARS = 5
# Number of buckets for term hashing.
HASH_BUCKETS = 1 << 18
# Number of hash buckets in the trained models, which store a dense vector per bucket.
MODEL_BUCKETS = 1 << 15
# Number of hits returned when a search does not specify top_k.
DEFAULT_TOP_K = 5


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ChunkingSettings:
    """Maximum chunk ``size`` and ``overlap`` with the previous chunk, both in code points."""

    size: int = 2000
    overlap: int = 200

    def __post_init__(self) -> None:
        _require(self.size >= 1, f"chunk size must be positive, not {self.size}")
        _require(
            0 <= self.overlap <= self.size // 2,
            f"overlap must lie between 0 and half the size ({self.size // 2}), not {self.overlap}",
        )


@dataclass(frozen=True)
class RetrievalSettings:
    """Retrieve ``top_k`` hits per query and document; use the top ``context_chunks`` as context."""

    top_k: int = DEFAULT_TOP_K
    context_chunks: int = 2

    def __post_init__(self) -> None:
        _require(self.top_k >= 1, f"top_k must be positive, not {self.top_k}")
        _require(
            1 <= self.context_chunks <= self.merged_hits,
            f"context_chunks must lie between 1 and twice top_k, not {self.context_chunks}",
        )

    @property
    def merged_hits(self) -> int:
        """Number of hits kept per variable after merging the results of its queries."""
        return 2 * self.top_k


@dataclass(frozen=True)
class MatchThresholds:
    """Relative ``tolerance`` for numeric matches and Jaccard ``threshold`` for label sets."""

    tolerance: float = 0.01
    threshold: float = 0.5

    def __post_init__(self) -> None:
        _require(
            self.tolerance >= 0, f"tolerance must not be negative, not {self.tolerance}"
        )
        _require(
            0 <= self.threshold <= 1,
            f"threshold must lie in [0, 1], not {self.threshold}",
        )


@dataclass(frozen=True)
class CallPolicy:
    """Retry, rate limit and commit settings for LLM calls.

    Backoff is linear: n times ``wait_seconds`` after the nth failed attempt. ``max_in_flight`` and
    ``calls_per_minute`` are cluster-wide limits. Responses are committed roughly every
    ``tasks_per_commit`` tasks. Uncommitted responses go to a journal, which each Spark task flushes
    at most once every ``journal_seconds``: 0 flushes after every response, infinity disables it.
    """

    max_attempts: int = 3
    wait_seconds: float = 2.0
    max_in_flight: int = 8
    calls_per_minute: float | None = None
    tasks_per_commit: int = 10_000
    journal_seconds: float = 0.0

    def __post_init__(self) -> None:
        _require(self.max_attempts >= 1, "max_attempts must be positive")
        _require(self.wait_seconds >= 0, "wait_seconds must not be negative")
        _require(self.max_in_flight >= 1, "max_in_flight must be positive")
        _require(self.tasks_per_commit >= 1, "tasks_per_commit must be positive")
        _require(self.journal_seconds >= 0, "journal_seconds must not be negative")
        _require(
            self.calls_per_minute is None or self.calls_per_minute > 0,
            "calls_per_minute must be positive",
        )


@dataclass(frozen=True)
class RunSettings:
    """Full configuration of an extraction run. ``years`` restricts the observation years."""

    years: tuple[int, ...] | None = None
    chunking: ChunkingSettings = ChunkingSettings()
    retrieval: RetrievalSettings = RetrievalSettings()
    bounds: MatchThresholds = MatchThresholds()
    calls: CallPolicy = CallPolicy()

    def __post_init__(self) -> None:
        if self.years is not None:
            _require(len(self.years) > 0, "years must name at least one year")
            for year in self.years:
                _require(
                    isinstance(year, int) and 1000 <= year <= 9999,
                    f"not a year: {year!r}",
                )

    @classmethod
    def from_dict(cls, config: dict[str, Any]) -> RunSettings:
        """Build settings from a nested mapping, as loaded from a config file."""
        parsers = {
            "years": lambda years: None if years is None else tuple(years),
            "chunking": lambda section: ChunkingSettings(**section),
            "retrieval": lambda section: RetrievalSettings(**section),
            "bounds": lambda section: MatchThresholds(**section),
            "calls": lambda section: CallPolicy(**section),
        }
        unknown_keys = sorted(config.keys() - parsers.keys())
        _require(not unknown_keys, f"unknown settings: {', '.join(unknown_keys)}")
        return cls(**{name: parsers[name](value) for name, value in config.items()})
