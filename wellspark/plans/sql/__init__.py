"""The jobs' results restated in DuckDB SQL, as an independent check on them.

Each file is one ``SELECT`` over the source tables and the other files, which it names like views.
The SQL adds in decimals and ranks with plain windows, so it shares no technique with the jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def definitions() -> dict[str, str]:
    """The text of every SQL file, by name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_dependencies(sql: str) -> list[str]:
    named = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in definitions()
    ]
    return [
        step
        for name in named
        for step in (*_resolve_dependencies(definitions()[name]), name)
    ]


def prepend_definitions(sql: str) -> str:
    """A statement that runs on the source tables alone: ``sql`` after the definitions it needs."""
    steps = [
        f"{name} AS (\n{definitions()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    return (
        "WITH "
        + ",\n".join([*steps, f"answer AS (\n{sql}\n)"])
        + "\nSELECT * FROM answer"
    )


def build_statement(name: str) -> str:
    """The self-contained statement for one definition."""
    return prepend_definitions(definitions()[name])
