"""Reference SQL for cross-checking query results against a second engine (DuckDB).

Each package stores its statements in `sql/<name>.sql`. They implement the rules row by row, are not optimized, and
use the as-of dates in `submart.periods`. A statement can reference raw tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path

TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(?!raw_)(\w+)")


def build_crosscheck_sql(name: str) -> str | None:
    """Return the named statement with its dependencies as CTEs, or None if it does not exist."""
    statements = _load_statements()
    if name not in statements:
        return None
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in TABLE_NAME.findall(_load_statements()[name])
        if table in _load_statements()
    ]
    return [
        dep for table in direct_deps for dep in (*_resolve_dependencies(table), table)
    ]
