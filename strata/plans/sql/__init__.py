"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the raw tables as views named after them and
gives the job's expected result; the test suite compares jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
