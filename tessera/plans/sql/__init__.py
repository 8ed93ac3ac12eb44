"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file computes the result of the query of the same name over
views named after the source tables. The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
