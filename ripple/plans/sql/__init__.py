"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

One file per job, ``<job>.sql``, over the input tables registered as views
under their own names. The tests run a job on Spark and the same statement on
DuckDB and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a reference statement."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
