"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file in ``sql/`` is named after the job it describes and reads
the input tables as views under their own names.  Tests compare the jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
