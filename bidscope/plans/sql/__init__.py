"""DuckDB statements that state what some reports return.

Each ``<name>.sql`` file computes the same rows as the report of that name,
written independently in plain SQL over views named after the stored tables.
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
