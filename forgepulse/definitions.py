"""Reference SQL definitions that the tests use to verify query results.

The files live in each package's ``sql`` folder and run on DuckDB, against views named after the
dataset's tables. A ``-- uses: a, b`` directive makes other SQL files available as CTEs.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name in sql_by_name:
        return
    sql = _FILES[name].read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql


def has_sql_definition(name: str) -> bool:
    return name in _FILES


def load_sql_definition(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
