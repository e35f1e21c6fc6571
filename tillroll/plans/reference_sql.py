"""DuckDB SQL that states what some jobs return, for comparison in tests.

Each ``sql/<name>.sql`` computes one job's result over the landed tables,
registered as views under their table names.  The files in ``sql/warehouse``
query the warehouse tables instead, which ``warehouse_tables.sql`` defines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
WAREHOUSE_TABLES = Path(__file__).with_name("warehouse_tables.sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, read from the .sql files."""
    tables = WAREHOUSE_TABLES.read_text()
    over_tables = {p.stem: tables + p.read_text() for p in sorted((SQL_DIR / "warehouse").glob("*.sql"))}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))} | over_tables
