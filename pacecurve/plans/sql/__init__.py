"""Reference SQL of the jobs, one file per job, for DuckDB over the stored tables.

Each file is a single query over views named like the tables
(``vax_progress``, ``confirmed_wide``, ...).  The test suite runs it next to
the Spark job and compares the results; it states what the job returns in
plain set-based SQL, independent of how the Spark plan computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
