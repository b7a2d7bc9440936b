"""Reference SQL, in DuckDB's dialect, that defines the expected query results.

The statements in `sql/` run over views named after the input tables and assume the default
settings. They are written for clarity, not speed, and the tests compare the queries against them.
A statement declares its dependencies on other statements in a `-- uses: name, name` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained statement with all dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements.update(_load_with_dependencies(dependency))
    return {**statements, name: sql}
