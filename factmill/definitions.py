"""Reference implementations of the jobs in DuckDB SQL.

The statements live in the ``sql`` directories next to the jobs. They favour obvious correctness
over speed, share no code with the jobs, and provide the expected results for the tests.

A statement declares the statements it reads as tables in a ``-- uses: first, second`` line.
``first as name`` substitutes ``first`` for all subsequent references to ``name``. In a regex, the
``<space>`` placeholder matches any Unicode whitespace character.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("factmill.plans", "factmill.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").replace(
            "<space>", _SPACE
        )
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def has(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_statements()


def sql(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        if (alias or source) not in ctes:
            for line in _USES_PATTERN.findall(_load_sql_statements()[source]):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[alias or source] = _load_sql_statements()[source]

    add_cte(name)
    clauses = (
        f"{table} AS MATERIALIZED (\n{statement})" for table, statement in ctes.items()
    )
    return "WITH " + ",\n".join(clauses) + f"\nSELECT * FROM {name}"
