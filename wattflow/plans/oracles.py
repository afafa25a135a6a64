"""DuckDB SQL stating what the named queries return.

Each query with a DuckDB statement of its result has ``sql/<name>.sql``.  Statements
run after the shared ``current_observations.sql`` CTEs (typed readings,
usable readings, current observations, cleaned rows); one that starts with
a comma adds CTEs of its own.  Tables are DuckDB views named as the data
set's tables.  The tests compare every query with its statement.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result equals another query's statement.
SAME_AS = {
    "observation_stream": "observation_upsert",
    "stream_quarantine": "reading_quarantine",
}


def _read(name: str) -> str:
    return resources.files("wattflow.plans").joinpath("sql", f"{name}.sql").read_text()


def statement(name: str) -> str:
    """Full DuckDB statement of query ``name``."""
    body = _read(SAME_AS.get(name, name)).strip()
    prefix = _read("current_observations").strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return prefix + joiner + body


def names() -> list[str]:
    files = resources.files("wattflow.plans").joinpath("sql")
    found = sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))
    return [n for n in found if n != "current_observations"] + sorted(SAME_AS)


def all_sql() -> dict[str, str]:
    return {n: statement(n) for n in names()}
