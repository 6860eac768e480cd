"""Reference SQL queries for validating the Spark jobs on small datasets.

Each job's query is stored next to its code as ``<job name>.sql``. Queries run in DuckDB against
views named after the input tables. A ``-- uses: a, b`` directive includes other queries as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_sql_query(name: str) -> str:
    """Return the query ``name`` with its dependencies inlined as CTEs."""
    query = sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if uses_match is None:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{get_sql_query(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
