"""Plain-SQL definitions of the jobs, in DuckDB's dialect.

Each ``<name>.sql`` file lies beside the code that it describes and states the same result without
regard for scale. The tests run both and compare. A first line such as ``-- uses: a, b`` names the
other definitions that a file reads as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES = "-- uses:"


def has_sql_definition(name: str) -> bool:
    return name in _definition_files()


def sql_definition(name: str) -> str:
    """One self-contained statement over the raw tables that computes ``name``."""
    return with_definitions(f"SELECT * FROM {name}", name)


def with_definitions(statement: str, *names: str) -> str:
    """Put the named definitions, and all that they use, in front of a ``SELECT`` statement."""
    parts: dict[str, str] = {}
    for name in names:
        _collect_definitions(name, parts)
    tables = ",\n".join(f"{part} AS (\n{body}\n)" for part, body in parts.items())
    return f"WITH {tables}\n{statement}"


def _collect_definitions(name: str, parts: dict[str, str]) -> None:
    if name in parts:
        return
    body = _definition_files()[name].read_text(encoding="utf-8").strip()
    if body.startswith(_USES):
        heading, body = body.split("\n", 1)
        for used in heading.removeprefix(_USES).split(","):
            _collect_definitions(used.strip(), parts)
    parts[name] = body


@cache
def _definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
