"""Reference SQL statements for validating job results in DuckDB.

Each statement is stored next to its job in ``<package>/sql/<name>.sql``. It reads the source tables and may
reference any other statement by name as if it were a table. The jobs themselves never run these files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for ref in table_refs
        if ref in _load_sql_files()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def list_statement_names() -> list[str]:
    """Return the sorted names of all reference statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build statement ``name`` with its dependencies as CTEs, ready to run against views of the source tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]}\n)"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
