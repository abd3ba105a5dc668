"""Reference implementations of the queries in SQL (DuckDB dialect), over views named after the source tables.

The statements favour clear correctness over performance, and the tests compare the Spark results against them. Each
file contains one ``SELECT`` and may reference any other file as a table of the same name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def statement(name: str) -> str:
    """Return the named query as a self-contained SQL statement."""
    return prepend_dependencies(definitions()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions() and name not in dependencies:
                collect_dependencies(definitions()[name])
                dependencies[name] = definitions()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in {**dependencies, "result": query}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
