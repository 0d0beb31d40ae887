"""DuckDB statements stating what each query returns, one ``<query>.sql`` file
per query, used to cross-check the Spark jobs over the same tables."""

from __future__ import annotations

from importlib import resources


def crosscheck_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every statement in this folder."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
