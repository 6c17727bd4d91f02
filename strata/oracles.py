"""Reference SQL for the queries whose result SQL can state, loaded from ``.sql`` files.

Each ``<query>.sql`` file beside the query's module is a DuckDB statement over the
input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "plans" / "sql"


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


ORACLES = load()
