"""Reference SQL for the queries, one file per query in ``sql/``, for DuckDB.

Each file states what its query returns over views named as the input tables.
It is written independently of the Spark plan -- neighbours by a self-join,
closed cells by a containment join, counts by joining two aggregates -- so that
comparing the two checks the plan rather than restating it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
