"""Reference SQL for the jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file states, in plain SQL over the source extracts
registered as views under their table names, what the job of the same name
returns. The test-suite runs these files in DuckDB and compares them with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("carryover.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("carryover.plans").joinpath("sql", f"{name}.sql").read_text()
