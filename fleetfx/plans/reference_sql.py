"""Reference SQL for the reports that plain SQL can state.

Each ``sql/<report>.sql`` file computes the same rows as the report of that
name, written independently in portable SQL over views named after the
tables.  Tests run them on DuckDB and compare the results with Spark's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
