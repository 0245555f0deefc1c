"""Reference SQL for the named analyses, one DuckDB-dialect file per analysis in ``sql/``.

Each file states what its analysis returns over the landed tables registered
as views under their table names; tests run it and compare with the Spark
result.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Analysis name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
