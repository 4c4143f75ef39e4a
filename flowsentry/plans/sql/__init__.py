"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file computes the same rows as the query of that name,
over the input tables registered as views under their table names.  The
test suite runs them with DuckDB and compares the results with Spark's.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
