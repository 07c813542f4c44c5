"""Reference definitions of each plan in DuckDB SQL over the snapshot's tables.

The queries in ``sql/`` favour readability over scalability, and the tests validate the plans
against them. A ``-- uses:`` line lists the shared CTEs in ``sql/terms/`` that a query depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definition(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load the query in ``NAME.sql`` and prepend the CTEs it depends on."""
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in _parse_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _parse_ctes(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for cte_name in dependencies.split(", "):
            body = (SQL_DIR / "terms" / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes |= _parse_ctes(body) | {cte_name: body}
    return ctes
