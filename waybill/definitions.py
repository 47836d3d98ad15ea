"""Reference SQL definitions of the query results.

The ``sql`` folders contain one DuckDB statement per result, written for clarity rather than scale.
They document the business rules, and the tests validate the Spark jobs against them. A statement
declares its dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> list[str]:
    return list(_load_statements())


def sql_definition(name: str) -> str:
    """Return the named definition as self-contained SQL over the tables of a ``DataFolder``."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                collect_dependencies(_load_statements()[name])
                dependencies.setdefault(name, _load_statements()[name])

    collect_dependencies(statement)
    ctes = (
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"result": statement}).items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
