"""DuckDB statements that state the results of the jobs, for checking them.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over the
tables registered as views under their own names; they serve as independent
statements of what the jobs return.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
