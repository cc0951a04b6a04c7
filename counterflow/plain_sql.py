"""Independent reference implementations of the queries in DuckDB SQL, used for testing.

Each `<package>/sql/<query>.sql` defines a query's expected result, without regard for scalability. It may
reference the input tables by name and the shared CTEs defined in `terms.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_queries() -> dict[str, str]:
    """Load each reference query as a complete SQL statement, keyed by query name."""
    return {
        path.stem: prepend_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs from `terms.sql` to a query."""
    return f"{(_PACKAGE_DIR / 'terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
