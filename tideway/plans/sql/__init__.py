"""Reference SQL stating what some jobs return, over the tables registered as views.

Each ``<job>.sql`` file is plain ANSI-style SQL (run by DuckDB in the tests)
written from the job's definition, independent of how the job computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
