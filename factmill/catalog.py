"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from factmill.plans import (
    companies,
    end_to_end,
    evaluation,
    extraction,
    indexing,
    ingest,
    learning,
    open_lists,
    retrieval,
    search,
)
from factmill.streaming import runs as streams

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = discover_jobs(
    end_to_end,
    ingest,
    indexing,
    search,
    retrieval,
    extraction,
    open_lists,
    evaluation,
    companies,
    learning,
    streams,
)
