"""Reference DuckDB SQL for independently verifying query results.

Each statement is stored in the ``sql`` directory next to the code it verifies. Its first line may declare dependencies
on other statements, e.g. ``-- uses: clean_messages, rides``; these are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses: "


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def sql(name: str) -> str:
    """Return the named statement with its dependencies inlined as CTEs. It expects one view per dataset table."""
    statements: dict[str, str] = {}
    _collect_sql_dependencies(name, statements)
    body = statements.pop(name)
    if not statements:
        return body
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _collect_sql_dependencies(name: str, statements: dict[str, str]) -> None:
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    if text.startswith(_DEPENDENCY_PREFIX):
        header, _, text = text.partition("\n")
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(", "):
            _collect_sql_dependencies(dependency, statements)
    statements.setdefault(name, text)
