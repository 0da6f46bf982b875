"""DuckDB reference SQL for cross-checking the Spark jobs on small datasets.

Each statement is named after its query and stored in the ``sql`` directory next to the query's code.
A statement may select from the input tables and from other statements.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def list_statement_names() -> list[str]:
    return list(_load_statements())


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
