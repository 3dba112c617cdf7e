"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the job's result directly in DuckDB
syntax over the stored tables registered as views under their own names. It
is an independent statement of the job, used to test the Spark operators.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference statement."""
    folder = resources.files("casework.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
