"""Whole jobs: read the input tables from a folder and chain operators.

Beside some jobs lies a ``<name>.sql`` file: the job's result stated in
plain SQL over the input tables (as views of the same names), used by the
tests to check the Spark job against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
