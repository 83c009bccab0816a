"""DuckDB reference queries equivalent to the plans with their default settings.

Each is stored next to its plan as `<plan>.sql` and may use the views in `shared_views.sql`. They
are written for clarity, row by row and base by base, and validate the plans on small tables.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Map each plan name to its SQL statement, which reads views named after the input tables."""
    views_sql = (_SQL_DIR / "shared_views.sql").read_text()
    return {
        path.stem: f"{views_sql}SELECT * FROM (\n{path.read_text()})"
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
    }
