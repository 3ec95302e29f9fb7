"""Load the DuckDB ``.sql`` files that define results independently of the Spark code.

Each file can select from the source tables and reference any other file by name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_standalone_sql(name: str) -> str:
    """Build a single query for the named SQL file that depends only on the source tables."""
    return with_dependency_ctes(f"SELECT * FROM {name}")


def with_dependency_ctes(query: str) -> str:
    """Return the query with the SQL files it depends on prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in SQL_FILES and name not in ctes:
                body = SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"
