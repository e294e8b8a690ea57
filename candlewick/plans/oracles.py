"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
reading the stored tables as views named after them. Files may use the
``clean_bars`` relation, defined once in ``sql/clean_bars.sql`` and prefixed
as a common table expression.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
SHARED = ("clean_bars",)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    clean = _read("clean_bars")
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        name, ext = os.path.splitext(fn)
        if ext != ".sql" or name in SHARED:
            continue
        body = _read(name)
        if body.lower().startswith("with "):
            body = body[5:]
            out[name] = f"WITH clean_bars AS ({clean}),\n{body}"
        else:
            out[name] = f"WITH clean_bars AS ({clean})\n{body}"
    return out
