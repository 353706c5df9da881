"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes one job's result from the raw tables, each
registered as a view under its data set name. The tests run the SQL with
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
