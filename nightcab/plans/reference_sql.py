"""Reference SQL for the queries whose result plain SQL can state.

Each ``<name>.sql`` file beside this module computes, over tables registered
under their own names, what the job of that name returns.  The tests run
them on DuckDB and compare.  They are specifications, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
