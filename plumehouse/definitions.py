"""Reference SQL definitions, stored alongside the queries and run with DuckDB against the input tables.

NAME.sql defines the expected result of query NAME as simply as possible, without regard for scale. It documents the
query, and the tests compare the Spark job against it. A `-- uses: a, b` line declares other files that it reads as
tables; `a as b` substitutes file a for table b in the files listed after it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models have none."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Build a single SQL statement for the query, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], name: str, alias: str) -> None:
    if alias in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" as ")
            _add_cte(ctes, dependency_name, dependency_alias or dependency_name)
    ctes[alias] = sql
