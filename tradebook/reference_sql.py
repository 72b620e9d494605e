"""Reference results written as DuckDB SQL over the raw tables.

Some jobs have a second, independent statement of what they return, written in SQL and kept as
``<job name>.sql`` beside the job's code. The tests run the SQL in DuckDB over the same Parquet
files and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_path(name: str) -> Path:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0]


def reference_sql(name: str) -> str:
    return sql_path(name).read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
