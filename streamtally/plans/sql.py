"""Load the reference SQL statements that tests use to validate query results."""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"


def equivalent_sql() -> dict[str, str]:
    """Return a complete DuckDB statement over the standard tables for each query that has one."""
    files = (
        file
        for file in sorted(_PLANS_DIR.glob("*/*.sql"))
        if file.parent != _SHARED_SQL_DIR
    )
    return {file.stem: with_shared_relations(file.read_text("utf-8")) for file in files}


def with_shared_relations(statement: str) -> str:
    """Prepend a CTE for each relation in the ``shared`` directory that ``statement`` references."""
    ctes = [
        f"{file.stem} AS (\n{with_shared_relations(file.read_text('utf-8'))})"
        for file in sorted(_SHARED_SQL_DIR.glob("*.sql"))
        if re.search(rf"\b{file.stem}\b", statement)
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
