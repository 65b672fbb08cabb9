"""Reference SQL (DuckDB dialect) stating what a query returns, for tests of the Spark plans.

Each statement sits in a ``<query>.sql`` file beside the module that implements
the query, and reads the input tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query that has reference SQL."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
