"""Reference implementations of the queries in DuckDB SQL.

Each definition is stored as ``sql/<query>.sql`` in the query's package. It reads the five input
tables by name and may use the CTEs in ``common_tables.sql``.
The tests compare each query's output with its SQL definition, if it has one.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_TABLES_PATH = _PACKAGE_DIR / "common_tables.sql"


def load_sql_definitions() -> dict[str, str]:
    """Load each SQL definition as a complete statement, keyed by query name."""
    sql_paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {path.stem: with_common_ctes(path.read_text()) for path in sql_paths}


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_COMMON_TABLES_PATH.read_text()}SELECT * FROM (\n{query}\n)"
