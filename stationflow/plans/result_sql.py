"""DuckDB SQL stating what some jobs return.

Each ``<job>.sql`` file beside the job modules computes that job's result
over the stored tables, registered as views under their table names. The
tests run both engines on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
