"""DuckDB SQL reference implementations that the tests compare query results against.

The statements are intentionally brute force and only suitable for small tables. Each file can
select from the input tables and, by name, from any other SQL file in this package.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL in ``NAME.sql`` with its dependencies prepended as CTEs."""
    if not (files(__name__) / f"{name}.sql").is_file():
        raise KeyError(f"There is no SQL for {name}")
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(query: str) -> str:
    """Prepend a CTE for each SQL file that ``query`` references, directly or transitively."""
    sql_by_table: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            sql_file = files(__name__) / f"{table}.sql"
            if table not in sql_by_table and sql_file.is_file():
                dependency_sql = sql_file.read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                sql_by_table[table] = dependency_sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in sql_by_table.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
